SELECT t.hash AS transaction_hash, t.block_number,
    CASE
        WHEN c.id IS NULL THEN 'no top call'
        WHEN coalesce(t.value, 0) != coalesce(c.value, 0) THEN 'other value'
        WHEN lower(t.from_address) IS DISTINCT FROM lower(c.from_address) THEN 'other sender'
        WHEN lower(t.to_address) IS DISTINCT FROM lower(c.to_address) THEN 'other receiver'
    END AS problem,
    t.value, if(c.id IS NULL, NULL, coalesce(c.value, 0)) AS call_value
FROM transactions t LEFT JOIN traces c ON c.transaction_hash = t.hash AND trace_address = '[]'
WHERE t.to_address IS NOT NULL AND problem IS NOT NULL
