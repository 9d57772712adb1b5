SELECT id AS trace_id, transaction_hash, block_number, trace_address, call_type,
    error AS trace_error, from_address, to_address, value AS eth_value
FROM traces
