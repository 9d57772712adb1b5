SELECT id AS trace_id, transaction_hash, block_number, from_address, to_address, value AS eth_value
FROM traces WHERE value > 0
