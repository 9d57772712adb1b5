SELECT *, last_block + 1 AS next_start, last_block + 500 AS next_end FROM (
    SELECT job_name,
        coalesce(arg_max(last_block, (updated_at, run_id)) FILTER (updated_at IS NOT NULL),
            19000000) AS last_block,
        max(updated_at) AS updated_at
    FROM extract_runs GROUP BY job_name
)
