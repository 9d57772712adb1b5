SELECT activity_date,
    CASE
        WHEN is_native THEN 'counted'
        WHEN lower(call_type) = 'call' THEN 'failed'
        ELSE 'not_a_call'
    END AS category,
    count(*) AS trace_count,
    try_cast(sum(value::VARCHAR::BIGNUM)::VARCHAR AS DECIMAL(38, 0)) AS total_value
FROM traces LEFT JOIN block_times USING (block_number) WHERE value > 0 GROUP BY ALL
