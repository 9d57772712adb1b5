WITH described AS (
    SELECT 'raw_blocks' AS table_name, *, row_number() OVER () AS place FROM (DESCRIBE raw_blocks)
    UNION ALL SELECT 'raw_transactions', *, row_number() OVER () FROM (DESCRIBE raw_transactions)
    UNION ALL SELECT 'raw_traces', *, row_number() OVER () FROM (DESCRIBE raw_traces)
    UNION ALL SELECT 'raw_logs', *, row_number() OVER () FROM (DESCRIBE raw_logs)
),
stored AS (
    SELECT 'raw_blocks' AS table_name, to_json(t) AS content FROM raw_blocks t
    UNION ALL SELECT 'raw_transactions', to_json(t) FROM raw_transactions t
    UNION ALL SELECT 'raw_traces', to_json(t) FROM raw_traces t
    UNION ALL SELECT 'raw_logs', to_json(t) FROM raw_logs t
)
SELECT table_name, column_name, place::INT AS position,
    replace(lower(column_type), 'varchar', 'string') AS data_type,
    count(content) AS row_count, count(content) - count(content ->> column_name) AS null_count
FROM described LEFT JOIN stored USING (table_name) GROUP BY ALL
