SELECT address, count(*) FILTER (address = from_address) AS sent_count,
    count(*) FILTER (address = to_address) AS received_count,
    count(DISTINCT if(address = to_address, nullif(from_address, address), to_address))
        AS counterparties,
    count(DISTINCT asset) FILTER (asset != 'ETH') AS token_count,
    try_cast(sum(if(asset = 'ETH' AND address = from_address, big, 0::BIGNUM))::VARCHAR
        AS DECIMAL(38, 0)) AS native_sent,
    try_cast(sum(if(asset = 'ETH' AND address = to_address, big, 0::BIGNUM))::VARCHAR
        AS DECIMAL(38, 0)) AS native_received,
    min(block_number) AS first_block, max(block_number) AS last_block,
    count(DISTINCT activity_date) AS active_days
FROM transfers LEFT JOIN block_times USING (block_number),
    unnest(list_distinct([from_address, to_address])) parties(address)
WHERE from_address IS NOT NULL AND to_address IS NOT NULL GROUP BY address
