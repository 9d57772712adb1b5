WITH tokens AS (
    SELECT token_address FROM token_moves GROUP BY ALL HAVING len(sum(big)::VARCHAR) <= 38
)
SELECT token_address,
    (row_number() OVER (token ORDER BY received - sent DESC, holder))::INT AS holder_rank,
    holder, received - sent AS balance, balance::DOUBLE / sum(balance) OVER token AS share,
    count(*) OVER token AS holder_count
FROM holdings SEMI JOIN tokens USING (token_address) WHERE received > sent
WINDOW token AS (PARTITION BY token_address) QUALIFY holder_rank <= 10
