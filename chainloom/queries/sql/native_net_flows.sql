SELECT address,
    try_cast(sum(if(address = to_address, value, 0)::VARCHAR::BIGNUM)::VARCHAR AS DECIMAL(38, 0))
        AS received,
    try_cast(sum(if(address = from_address, value, 0)::VARCHAR::BIGNUM)::VARCHAR AS DECIMAL(38, 0))
        AS sent,
    received - sent AS net_flow, count(*) AS transfer_count, max(block_number) AS last_block
FROM settled_payments, unnest(list_distinct([from_address, to_address])) parties(address)
WHERE address IS NOT NULL GROUP BY address
