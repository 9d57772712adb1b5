SELECT token_address, token_name, symbol, decimals, total_supply, supply_source FROM token_metadata
