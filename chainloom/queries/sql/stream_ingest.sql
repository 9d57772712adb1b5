WITH offers AS (
    SELECT 'block' AS kind, fed, id, block_number, number::VARCHAR AS key, hash FROM block_rows
    UNION ALL SELECT 'transaction', fed, id, block_number, hash, NULL FROM transaction_rows
    UNION ALL
    SELECT 'trace', fed, id, block_number, to_json(copy_key)::VARCHAR, NULL FROM trace_rows
    UNION ALL SELECT 'log', fed, id, block_number, to_json(copy_key)::VARCHAR, NULL FROM log_rows
)
SELECT block_number, max(hash) AS block_hash,
    count(*) FILTER (kind = 'transaction') AS transaction_rows,
    count(*) FILTER (kind = 'trace') AS trace_rows, count(*) FILTER (kind = 'log') AS log_rows
FROM (SELECT DISTINCT ON (kind, key) * FROM offers WHERE fed AND key IS NOT NULL ORDER BY id)
GROUP BY block_number
