SELECT activity_date, asset, count(*) AS transfer_count, sum(units) AS volume,
    max(units) AS largest_transfer,
    (row_number() OVER (PARTITION BY activity_date ORDER BY count(*) DESC, asset))::INT AS day_rank
FROM (
    SELECT activity_date, asset, value::DOUBLE / pow(10, if(asset = 'ETH', 18, decimals)) AS units
    FROM transfers
    LEFT JOIN block_times USING (block_number)
    LEFT JOIN token_metadata ON token_address = asset
    WHERE value > 0 AND asset IS NOT NULL
)
GROUP BY activity_date, asset
