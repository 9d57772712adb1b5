SELECT *, failing_rows = 0 AS passed FROM (
    SELECT 'no negative transfer values' AS check_name, count(*) AS checked_rows,
        count(*) FILTER (transfer_value_normalized < 0) AS failing_rows
    FROM facts
    UNION ALL
    SELECT 'no null transaction hashes', count(*), count(*) FILTER (transaction_hash IS NULL)
    FROM facts
)
