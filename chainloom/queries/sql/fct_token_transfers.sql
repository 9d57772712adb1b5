SELECT id AS log_id, transaction_hash, block_number, block_timestamp, sender AS from_address,
    receiver AS to_address, address AS token_address, data AS raw_amount, symbol, decimals
FROM logs
LEFT JOIN block_times USING (block_number)
LEFT JOIN token_metadata m ON m.token_address = address
WHERE has_prefix
