WITH batches AS (
    SELECT DISTINCT ON (run_id, hash)
        id, run_id, hash, block_number, from_address, to_address, value
    FROM transaction_rows SEMI JOIN extract_runs USING (run_id) WHERE hash IS NOT NULL ORDER BY id
)
SELECT * FROM batches b
WHERE NOT EXISTS (
    FROM extract_runs r SEMI JOIN batches USING (run_id)
    WHERE r.run_id > b.run_id AND b.block_number BETWEEN first_block AND last_block
)
