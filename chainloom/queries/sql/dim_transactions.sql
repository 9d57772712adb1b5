SELECT t.hash, block_number, transaction_index, from_address, to_address, value, gas, gas_price,
    gas_used, block_timestamp, gas_used / nullif(gas, 0) AS gas_efficiency
FROM transactions t LEFT JOIN blocks USING (block_number)
