SELECT line_id, message_index, block_number, message ->> '$.header.hash' AS block_hash,
    coalesce(json_array_length(message, 'transactions'), 0)::INT AS transaction_count,
    coalesce(json_array_length(message, 'traces'), 0)::INT AS trace_count,
    coalesce(json_array_length(message, 'logs'), 0)::INT AS log_count
FROM messages
