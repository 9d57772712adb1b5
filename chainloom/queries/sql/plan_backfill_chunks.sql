SELECT chunk_start, least(chunk_start + 499, gap_end) AS chunk_end,
    chunk_end - chunk_start + 1 AS block_count, gap_start, gap_end
FROM (SELECT number + 1 AS gap_start, lead(number) OVER (ORDER BY number) - 1 AS gap_end
    FROM blocks), generate_series(gap_start, gap_end, 500) starts(chunk_start)
