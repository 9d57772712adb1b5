SELECT activity_date, address AS token_address, symbol,
    count(DISTINCT transaction_hash) AS total_transfers,
    count(DISTINCT sender) AS unique_senders,
    count(DISTINCT receiver) AS unique_receivers
FROM logs
LEFT JOIN block_times USING (block_number)
LEFT JOIN token_metadata m ON m.token_address = address
WHERE has_prefix GROUP BY ALL
