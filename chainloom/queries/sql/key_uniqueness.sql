WITH keyed AS (
    SELECT 'raw_blocks' AS table_name, [number::VARCHAR] AS key, to_json(t) AS content
    FROM (SELECT * EXCLUDE (id, run_id) FROM raw_blocks) t
    UNION ALL SELECT 'raw_transactions', [hash], to_json(t)
    FROM (SELECT * EXCLUDE (id, run_id) FROM raw_transactions) t
    UNION ALL SELECT 'raw_traces', [transaction_hash, trace_address], to_json(t)
    FROM (SELECT * EXCLUDE (id, run_id) FROM raw_traces) t
    UNION ALL SELECT 'raw_logs', [transaction_hash, log_index::VARCHAR], to_json(t)
    FROM (SELECT * EXCLUDE (id, run_id) FROM raw_logs) t
),
per_key AS (
    SELECT table_name, list_count(key) = len(key) AS complete, count(*) AS copies,
        count(DISTINCT content) AS contents
    FROM keyed GROUP BY table_name, key
)
SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS row_count,
    coalesce(sum(copies) FILTER (NOT complete), 0)::BIGINT AS null_key_rows,
    count(*) FILTER (complete) AS distinct_keys,
    count(*) FILTER (complete AND copies > 1) AS repeated_keys,
    count(*) FILTER (complete AND contents > 1) AS conflicting_keys,
    row_count - null_key_rows - distinct_keys AS surplus_rows
FROM (VALUES ('raw_blocks'), ('raw_transactions'), ('raw_traces'), ('raw_logs')) names(table_name)
LEFT JOIN per_key USING (table_name) GROUP BY table_name
