SELECT transaction_hash, block_number, log_index, token_address, from_address, to_address, value
FROM token_transfers
