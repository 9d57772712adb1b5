WITH versions AS (
    SELECT DISTINCT ON (run_id, number) run_id, number AS block_number, hash,
        first_value(hash) OVER (PARTITION BY number ORDER BY id DESC) AS latest_hash
    FROM raw_blocks WHERE hash IS NOT NULL ORDER BY id DESC
)
SELECT table_name, block_number, latest_hash, count(*) AS superseded_rows
FROM (
    SELECT 'transactions' AS table_name, run_id, block_number FROM transactions
    UNION ALL SELECT 'traces', run_id, block_number FROM traces
    UNION ALL SELECT 'logs', run_id, block_number FROM logs
) JOIN versions USING (run_id, block_number)
WHERE hash != latest_hash GROUP BY ALL
