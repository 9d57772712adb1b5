SELECT activity_date, token_address, symbol, count(*) AS swap_count, sum(coins) AS coin_volume,
    sum(coins) / sum(amount / pow(10, decimals)) AS average_price,
    min(coins / (amount / pow(10, decimals))) AS lowest_price,
    max(coins / (amount / pow(10, decimals))) AS highest_price
FROM (
    SELECT block_number, bought_asset AS token_address, bought_amount AS amount,
        sold_amount / 1e18 AS coins
    FROM swaps WHERE sold_asset = 'ETH'
    UNION ALL
    SELECT block_number, sold_asset, sold_amount, bought_amount / 1e18
    FROM swaps WHERE bought_asset = 'ETH'
)
JOIN block_times USING (block_number) LEFT JOIN token_metadata USING (token_address)
WHERE activity_date IS NOT NULL GROUP BY ALL
