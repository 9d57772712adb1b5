SELECT id AS log_id, transaction_hash, block_number, log_index, address AS token_address,
    sender AS from_address, receiver AS to_address, data AS raw_amount, symbol, decimals
FROM logs LEFT JOIN token_metadata m ON m.token_address = address WHERE has_prefix
