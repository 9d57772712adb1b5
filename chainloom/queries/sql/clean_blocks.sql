SELECT DISTINCT ON (hash) number, timestamp, hash, gas_used, gas_limit
FROM block_rows WHERE NOT fed AND hash IS NOT NULL ORDER BY id
