SELECT id AS log_id, transaction_hash, block_number, log_index, address AS contract_address,
    data, topics
FROM logs
