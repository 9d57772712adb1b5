SELECT hash AS transaction_hash, block_number, transaction_index, from_address, to_address,
    value AS eth_value, gas AS gas_provided, gas_price
FROM transactions
