WITH RECURSIVE watched AS (
    SELECT lower(address) AS address FROM address_labels WHERE label = 'watch'
),
trails AS (
    SELECT address, 0 AS steps, NULL::BIGINT AS reached_in FROM watched
    UNION
    SELECT to_address, steps + 1, block_number FROM trails JOIN transfers ON from_address = address
    WHERE asset = 'ETH' AND to_address IS NOT NULL AND steps < 6
        AND block_number >= coalesce(reached_in, block_number)
)
SELECT address, min(steps) AS hops, min(reached_in) AS first_block
FROM trails ANTI JOIN watched USING (address) WHERE steps > 0 GROUP BY address
