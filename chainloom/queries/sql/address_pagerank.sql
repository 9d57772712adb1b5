WITH RECURSIVE edges AS (
    SELECT from_address AS a, to_address AS b,
        count(*) / sum(count(*)) OVER (PARTITION BY from_address) AS share
    FROM transfers, constants
    WHERE from_address != to_address AND zero_address NOT IN (from_address, to_address)
    GROUP BY from_address, to_address
),
nodes AS (
    SELECT address, address NOT IN (SELECT a FROM edges) AS is_sink, count(*) OVER () AS n
    FROM (SELECT a AS address FROM edges UNION SELECT b FROM edges)
),
scores AS (
    SELECT 0 AS step, address, is_sink, 1 / n AS score FROM nodes
    UNION ALL
    SELECT done + 1, address, is_sink, 0.15 / n + 0.85 * (coalesce(got, 0) + spread / n)
    FROM (SELECT max(step) AS done, sum(if(is_sink, score, 0)) AS spread FROM scores), nodes
    LEFT JOIN (
        SELECT b AS address, sum(score * share) AS got
        FROM scores JOIN edges ON a = scores.address GROUP BY b
    ) USING (address)
    WHERE done < 20
)
SELECT address, score FROM scores WHERE step = 20
