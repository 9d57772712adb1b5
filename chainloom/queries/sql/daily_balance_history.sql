WITH moves AS (
    FROM token_moves JOIN block_times USING (block_number) WHERE activity_date IS NOT NULL
),
tokens AS (SELECT token_address FROM moves GROUP BY ALL HAVING len(sum(big)::VARCHAR) <= 38),
changes AS (
    SELECT token_address, holder, activity_date, sum(change) AS net_change
    FROM constants, moves SEMI JOIN tokens USING (token_address),
        (VALUES (to_address, value), (from_address, -value)) parties(holder, change)
    WHERE holder != zero_address GROUP BY ALL
)
SELECT *, sum(net_change) OVER days AS closing_balance, lead(activity_date) OVER days AS next_date
FROM changes WINDOW days AS (PARTITION BY token_address, holder ORDER BY activity_date)
