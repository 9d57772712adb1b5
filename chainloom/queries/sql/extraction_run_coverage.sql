SELECT run_id, job_name, updated_at IS NOT NULL AS finished,
    len(generate_series(first_block, last_block)) AS blocks_asked,
    blocks_asked - count(DISTINCT number)
        FILTER (is_block AND number BETWEEN first_block AND last_block) AS blocks_missing,
    count(is_block) AS rows_landed,
    rows_landed - count(*) FILTER (number BETWEEN first_block AND last_block) AS stray_rows
FROM extract_runs LEFT JOIN (
    SELECT run_id, number, true AS is_block FROM raw_blocks
    UNION ALL SELECT run_id, block_number, false FROM raw_transactions
    UNION ALL SELECT run_id, block_number, false FROM raw_traces
    UNION ALL SELECT run_id, block_number, false FROM raw_logs
) USING (run_id)
GROUP BY run_id, job_name, updated_at, first_block, last_block
