SELECT transaction_hash, block_number, trace_address, lower(call_type) AS call_type, error,
    from_address, to_address, coalesce(value, 0) AS value
FROM traces
