SELECT id AS log_id, transaction_hash, block_number, log_index, token_address, from_address,
    to_address, value, symbol, decimals,
    value::DOUBLE / pow(10, decimals) AS transfer_value_normalized
FROM token_transfers LEFT JOIN token_metadata USING (token_address)
