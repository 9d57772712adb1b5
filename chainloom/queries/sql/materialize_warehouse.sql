SELECT run_id, status,
    if(status = 'skipped', 0, negative_values) AS negative_values,
    if(status = 'skipped', 0, null_hashes) AS null_hashes,
    if(status = 'loaded', fact_count, 0) AS fact_rows,
    (SELECT count(DISTINCT hash) FROM raw_transactions t
        WHERE t.run_id = r.run_id AND status = 'loaded') AS transaction_rows
FROM run_outcomes r
