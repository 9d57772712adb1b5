WITH weeks AS (
    SELECT lower(from_address) AS sender, date_trunc('week', activity_date)::DATE AS week
    FROM transactions JOIN block_times USING (block_number)
    WHERE from_address IS NOT NULL AND activity_date IS NOT NULL
),
cohorts AS (
    SELECT sender, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM weeks GROUP BY sender
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS week_offset,
    count(DISTINCT sender) AS active_senders, cohort_size, active_senders / cohort_size AS retention
FROM weeks JOIN cohorts USING (sender) GROUP BY cohort_week, week, cohort_size
