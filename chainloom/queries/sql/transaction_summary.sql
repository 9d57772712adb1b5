SELECT hash AS transaction_hash, block_number, trace_count, log_count, max_depth,
    top_failed AS failed, native_transfer_count, token_transfer_count, token_count
FROM transactions,
    (SELECT count(*) AS trace_count, max(len(path))::INT AS max_depth,
        bool_or(failed) FILTER (trace_address = '[]') AS top_failed,
        count(*) FILTER (is_native) AS native_transfer_count
    FROM traces WHERE transaction_hash = hash),
    (SELECT count(*) AS log_count FROM logs WHERE transaction_hash = hash),
    (SELECT count(*) AS token_transfer_count, count(DISTINCT token_address) AS token_count
    FROM token_transfers WHERE transaction_hash = hash)
