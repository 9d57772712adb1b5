WITH calls AS (
    SELECT lower(to_address) AS callee, lower(from_address) AS caller, failed, error,
        count(*) OVER (PARTITION BY lower(to_address), error) AS alike
    FROM traces WHERE to_address IS NOT NULL
)
SELECT callee AS to_address, count(*) AS call_count, count(DISTINCT caller) AS caller_count,
    count(*) FILTER (failed) AS failed_count, failed_count / call_count AS failure_rate,
    first(error ORDER BY alike DESC, error) FILTER (failed) AS top_error
FROM calls GROUP BY callee
