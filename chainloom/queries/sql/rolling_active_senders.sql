WITH sent AS (
    SELECT DISTINCT lower(from_address) AS sender, activity_date AS day,
        min(activity_date) OVER (PARTITION BY lower(from_address)) AS first_day
    FROM transactions JOIN block_times USING (block_number)
)
SELECT activity_date, count(DISTINCT sender) FILTER (day = activity_date) AS active_1d,
    count(DISTINCT sender) FILTER (day > activity_date - 7) AS active_7d,
    count(DISTINCT sender) AS active_30d,
    count(DISTINCT sender) FILTER (first_day = activity_date) AS new_senders
FROM (SELECT DISTINCT activity_date FROM blocks WHERE activity_date IS NOT NULL)
LEFT JOIN sent ON day BETWEEN activity_date - 29 AND activity_date GROUP BY activity_date
