WITH jobs AS (
    SELECT job_name,
        coalesce(arg_max(last_block, (updated_at, run_id)) FILTER (updated_at IS NOT NULL),
            19000000) AS mark_before
    FROM extract_runs GROUP BY job_name
),
fed AS (
    SELECT 'blocks' AS kind, block_number FROM messages
    UNION ALL SELECT kind, block_number FROM list_items
)
SELECT job_name, mark_before, coalesce(max(block_number), mark_before) AS mark_after,
    count(DISTINCT (block_number - mark_before - 1) // 500) AS filled_ranges,
    count(*) FILTER (kind = 'blocks') AS block_rows,
    count(*) FILTER (kind = 'transactions') AS transaction_rows,
    count(*) FILTER (kind = 'traces') AS trace_rows,
    count(*) FILTER (kind = 'logs') AS log_rows
FROM jobs LEFT JOIN fed ON block_number > mark_before GROUP BY job_name, mark_before
