WITH landed_logs AS (
    SELECT DISTINCT ON (copy_key) * FROM log_rows, main_mark
    WHERE NOT fed OR block_number > mark ORDER BY fed, id
),
landed_blocks AS (
    SELECT DISTINCT ON (number) block_number, activity_date FROM block_rows, main_mark
    WHERE NOT fed OR number > mark ORDER BY fed, id
)
SELECT activity_date, address AS token_address, symbol,
    count(DISTINCT transaction_hash) AS total_transfers,
    count(DISTINCT sender) AS unique_senders,
    count(DISTINCT receiver) AS unique_receivers
FROM landed_logs
LEFT JOIN landed_blocks USING (block_number)
LEFT JOIN (FROM token_metadata UNION ALL FROM new_tokens) m ON m.token_address = address
WHERE has_prefix GROUP BY ALL
