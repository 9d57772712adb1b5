WITH emitters AS (
    SELECT lower(words[1]) AS signature, len(words)::INT AS topic_count,
        nullif(token_address, '') AS contract, count(*) AS n
    FROM logs GROUP BY ALL
)
SELECT signature, topic_count, sum(n)::BIGINT AS log_count, count(contract) AS contract_count,
    any_value(contract ORDER BY n DESC, contract) AS top_contract,
    max(if(contract IS NULL, 0, n)) AS top_contract_logs
FROM emitters GROUP BY ALL
