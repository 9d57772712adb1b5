WITH ranged AS (
    SELECT c.* EXCLUDE (transfer_value_normalized)
            REPLACE (coalesce(n.symbol, c.symbol) AS symbol,
                coalesce(n.decimals, c.decimals) AS decimals),
        mark + 1 + (block_number - mark - 1) // 1000 * 1000 AS range_start
    FROM main_mark, fact_candidates c LEFT JOIN new_tokens n USING (token_address)
    WHERE fed AND block_number > mark
    QUALIFY counts AND id = min(id) OVER (PARTITION BY range_start, transfer_type, copy_key)
),
feed_times AS (
    SELECT DISTINCT ON (number) block_number, block_timestamp FROM block_rows WHERE fed ORDER BY id
)
SELECT transaction_hash, block_number, from_address, to_address, value, token_address, symbol,
    decimals, transfer_type, value::DOUBLE / pow(10, decimals) AS transfer_value_normalized,
    block_timestamp, range_start
FROM ranged LEFT JOIN feed_times USING (block_number)
QUALIFY 0 = count(*) FILTER (transaction_hash IS NULL OR transfer_value_normalized < 0)
    OVER (PARTITION BY range_start)
