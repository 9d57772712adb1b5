SELECT id AS trace_id, transaction_hash, block_number, block_timestamp, from_address, to_address,
    value AS eth_value
FROM traces LEFT JOIN block_times USING (block_number) WHERE value > 0
