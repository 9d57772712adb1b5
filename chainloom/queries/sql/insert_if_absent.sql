WITH offers AS (
    SELECT run_id, (block_number, call_type, error, from_address, to_address, value) AS content,
        transaction_hash IS NULL OR trace_address IS NULL OR row_number() OVER copies = 1 AS fresh,
        content IS DISTINCT FROM first_value(content) OVER copies AS differs
    FROM raw_traces
    WINDOW copies AS (PARTITION BY transaction_hash, trace_address ORDER BY run_id, id)
)
SELECT run_id, count(*) AS rows_offered, count(*) FILTER (fresh) AS rows_inserted,
    count(*) FILTER (NOT fresh) AS rows_skipped,
    count(*) FILTER (NOT fresh AND differs) AS rows_conflicting,
    (sum(rows_inserted) OVER (ORDER BY run_id))::BIGINT AS rows_after
FROM offers GROUP BY run_id
