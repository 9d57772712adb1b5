WITH offers AS (
    SELECT 'block' AS kind, fed, id, block_number, number::VARCHAR AS key FROM block_rows
    UNION ALL SELECT 'transaction', fed, id, block_number, hash FROM transaction_rows
    UNION ALL SELECT 'trace', fed, id, block_number, to_json(copy_key)::VARCHAR FROM trace_rows
    UNION ALL SELECT 'log', fed, id, block_number, to_json(copy_key)::VARCHAR FROM log_rows
),
stored AS (
    SELECT kind, key, min(mark + 1 + (block_number - mark - 1) // 500 * 500) AS chunk_start
    FROM offers, main_mark WHERE fed AND block_number > mark AND key IS NOT NULL GROUP BY ALL
)
SELECT chunk_start, least(chunk_start + 499, (SELECT max(block_number) FROM messages)) AS chunk_end,
    count(*) FILTER (kind = 'block') AS block_rows,
    count(*) FILTER (kind = 'transaction') AS transaction_rows,
    count(*) FILTER (kind = 'trace') AS trace_rows,
    count(*) FILTER (kind = 'log') AS log_rows
FROM stored GROUP BY chunk_start
