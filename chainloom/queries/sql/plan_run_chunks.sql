SELECT run_id, job_name, chunk_start, least(chunk_start + 499, last_block) AS chunk_end,
    chunk_end - chunk_start + 1 AS block_count
FROM extract_runs, generate_series(first_block, last_block, 500) starts(chunk_start)
