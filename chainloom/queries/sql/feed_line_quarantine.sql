SELECT line_id,
    CASE
        WHEN regexp_full_match(line, '[ \t-\r]*') THEN 'blank'
        WHEN json_valid(line) THEN 'no_message'
        ELSE 'malformed'
    END AS reason,
    line
FROM block_feed ANTI JOIN messages USING (line_id)
