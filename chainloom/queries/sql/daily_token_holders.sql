WITH moves AS (
    FROM token_moves JOIN block_times USING (block_number) WHERE activity_date IS NOT NULL
),
tokens AS (SELECT token_address FROM moves GROUP BY ALL HAVING len(sum(big)::VARCHAR) <= 38),
balances AS (
    SELECT token_address, days.activity_date, holder, sum(change) > 0 AS holds,
        sum(if(m.activity_date < days.activity_date, change, 0)) > 0 AS held
    FROM constants,
        (SELECT DISTINCT token_address, activity_date FROM moves) days
        SEMI JOIN tokens USING (token_address) JOIN moves m USING (token_address),
        (VALUES (to_address, value), (from_address, -value)) parties(holder, change)
    WHERE holder != zero_address AND m.activity_date <= days.activity_date GROUP BY ALL
)
SELECT token_address, activity_date, count(*) FILTER (holds AND NOT held) AS holders_gained,
    count(*) FILTER (held AND NOT holds) AS holders_lost, count(*) FILTER (holds) AS holder_count
FROM balances GROUP BY ALL
