WITH loaded AS (FROM run_outcomes WHERE status = 'loaded'),
staged AS (
    SELECT block_number, transaction_hash, token_address, from_address, to_address, value
    FROM run_facts f SEMI JOIN loaded USING (run_id)
    WHERE transfer_type = 'erc20' AND NOT EXISTS (
        FROM loaded l
        WHERE l.run_id > f.run_id AND f.block_number BETWEEN first_block AND last_block
    )
),
modelled AS (
    SELECT block_number, transaction_hash, token_address, lower(sender), lower(receiver), value
    FROM logs WHERE has_prefix
),
per_block AS (
    SELECT block_number, count(*) FILTER (side = 'both') AS matched_rows,
        count(*) FILTER (side = 'staged') AS staged_only,
        count(*) FILTER (side = 'modelled') AS modelled_only
    FROM (
        SELECT block_number, 'both' AS side FROM (FROM staged INTERSECT ALL FROM modelled)
        UNION ALL SELECT block_number, 'staged' FROM (FROM staged EXCEPT ALL FROM modelled)
        UNION ALL SELECT block_number, 'modelled' FROM (FROM modelled EXCEPT ALL FROM staged)
    ) GROUP BY block_number HAVING staged_only + modelled_only > 0
)
SELECT per_block.*, count(*) FILTER (status = 'loaded') AS loaded_runs,
    count(*) FILTER (status = 'failed') AS failed_runs,
    count(*) FILTER (status = 'skipped') AS skipped_runs
FROM per_block LEFT JOIN run_outcomes ON block_number BETWEEN first_block AND last_block
GROUP BY ALL
