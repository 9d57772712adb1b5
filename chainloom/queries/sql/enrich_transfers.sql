SELECT transaction_hash, block_number, log_index, token_address, from_address, to_address, value,
    token_name, symbol, decimals, total_supply, supply_source,
    value::DOUBLE / pow(10, decimals) AS transfer_value_normalized
FROM token_transfers LEFT JOIN token_metadata USING (token_address)
