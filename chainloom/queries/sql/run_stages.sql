WITH loaded AS (FROM run_outcomes WHERE status = 'loaded'),
run_times AS (
    SELECT DISTINCT ON (run_id, number) run_id, block_number, block_timestamp
    FROM block_rows WHERE NOT fed ORDER BY id
)
SELECT f.* EXCLUDE (run_id), block_timestamp, run_id
FROM run_facts f SEMI JOIN loaded USING (run_id) LEFT JOIN run_times USING (run_id, block_number)
WHERE NOT EXISTS (
    FROM loaded l WHERE l.run_id > f.run_id AND f.block_number BETWEEN first_block AND last_block
)
