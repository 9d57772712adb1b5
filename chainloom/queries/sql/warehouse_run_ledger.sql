WITH added AS (
    SELECT run_id, count(*) AS tokens_added FROM (
        SELECT min(run_id) AS run_id
        FROM run_facts SEMI JOIN extract_runs USING (run_id) JOIN new_tokens USING (token_address)
        WHERE transfer_type = 'erc20' AND token_address != '' GROUP BY token_address
    ) GROUP BY run_id
),
negatives AS (
    SELECT run_id, count(*) AS negative FROM run_facts f LEFT JOIN new_tokens n
        ON n.token_address = f.token_address AND n.token_address != ''
    WHERE value::DOUBLE / pow(10, coalesce(f.decimals, n.decimals)) < 0 GROUP BY run_id
),
outcomes AS (
    SELECT * REPLACE (if(status = 'loaded' AND negative > 0, 'failed', status) AS status)
    FROM run_outcomes LEFT JOIN negatives USING (run_id)
),
loaded AS (FROM outcomes WHERE status = 'loaded'),
deleted AS (
    SELECT deleted_by AS run_id, count(*) AS deletions FROM (
        SELECT (
            SELECT min(l.run_id) FROM loaded l
            WHERE l.run_id > f.run_id AND f.block_number BETWEEN first_block AND last_block
        ) AS deleted_by
        FROM run_facts f SEMI JOIN loaded USING (run_id)
    ) GROUP BY deleted_by
)
SELECT run_id, coalesce(tokens_added, 0) AS tokens_added, status,
    CASE WHEN status != 'failed' THEN NULL WHEN negative > 0 THEN 'no negative transfer values'
        ELSE 'no null transaction hashes' END AS failed_check,
    if(status = 'failed', coalesce(negative, null_hashes), 0) AS failing_rows,
    coalesce(deletions, 0) AS facts_deleted, if(status = 'loaded', fact_count, 0) AS facts_added,
    (sum(facts_added - facts_deleted) OVER (ORDER BY run_id))::BIGINT AS facts_after
FROM outcomes LEFT JOIN added USING (run_id) LEFT JOIN deleted USING (run_id)
