WITH offers AS (
    SELECT 'blocks' AS table_name, fed, number::VARCHAR AS key FROM block_rows
    UNION ALL SELECT 'transactions', fed, hash FROM transaction_rows
    UNION ALL SELECT 'traces', fed, to_json(copy_key)::VARCHAR FROM trace_rows
    UNION ALL SELECT 'logs', fed, to_json(copy_key)::VARCHAR FROM log_rows
)
SELECT table_name, count(DISTINCT key) FILTER (NOT fed) AS rows_before,
    count(*) FILTER (fed) AS rows_offered,
    count(DISTINCT key) - rows_before AS rows_inserted,
    count(key) FILTER (fed) - rows_inserted AS rows_skipped,
    count(*) FILTER (fed AND key IS NULL) AS rows_rejected,
    count(DISTINCT key) AS rows_after
FROM (VALUES ('blocks'), ('transactions'), ('traces'), ('logs')) names(table_name)
LEFT JOIN offers USING (table_name) GROUP BY table_name
