SELECT block_number, block_timestamp, hash AS block_hash, gas_used, gas_limit FROM blocks
