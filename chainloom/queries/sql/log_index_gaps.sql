SELECT block_number, list_max(landed) AS last_index, len(landed) AS logs_landed,
    len([i FOR i IN range(last_index) IF i NOT IN landed]) AS logs_missing
FROM (
    SELECT block_number, list(DISTINCT log_index) AS landed FROM raw_logs
    WHERE block_number IS NOT NULL AND log_index >= 0 GROUP BY ALL
)
WHERE logs_missing > 0
