SELECT id AS log_id, token_address, value, symbol, decimals,
    value::DOUBLE / pow(10, decimals) AS transfer_value_normalized
FROM token_transfers JOIN new_tokens USING (token_address)
