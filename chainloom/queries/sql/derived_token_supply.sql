WITH issued AS (
    SELECT token_address, (sum(big) FILTER (from_address = zero_address))::VARCHAR AS mints,
        (sum(big) FILTER (to_address = zero_address))::VARCHAR AS burns
    FROM token_transfers, constants WHERE value > 0 GROUP BY ALL
)
SELECT token_address, try_cast(coalesce(mints, '0') AS DECIMAL(38, 0)) AS minted,
    try_cast(coalesce(burns, '0') AS DECIMAL(38, 0)) AS burned,
    coalesce(m.total_supply, if(minted > 0 AND minted >= burned, (minted - burned)::VARCHAR, NULL))
        AS total_supply,
    if(m.total_supply IS NULL, 'derived', 'onchain') AS supply_source
FROM token_metadata m LEFT JOIN issued USING (token_address)
