SELECT hash, block_number, transaction_index, from_address, to_address, value, gas, gas_price
FROM transactions
