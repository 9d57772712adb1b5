SELECT table_name, c.block_number,
    count(*) FILTER (b.number IS NULL) AS without_block,
    count(*) FILTER (t.hash IS NULL) AS without_transaction,
    count(*) FILTER (t.block_number != c.block_number) AS misplaced
FROM (
    SELECT 'raw_traces' AS table_name, transaction_hash, block_number FROM traces
    UNION ALL SELECT 'raw_logs', transaction_hash, block_number FROM logs
    UNION ALL SELECT 'raw_transactions', hash, block_number FROM transactions
) c
LEFT JOIN blocks b ON b.number = c.block_number
LEFT JOIN transactions t ON t.hash = c.transaction_hash
GROUP BY ALL HAVING without_block + without_transaction + misplaced > 0
