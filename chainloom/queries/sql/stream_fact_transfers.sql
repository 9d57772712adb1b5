SELECT * EXCLUDE (fed, id, run_id, sent_time, copy_key, counts), sent_time AS block_timestamp
FROM fact_candidates WHERE fed
QUALIFY counts AND id = min(id) OVER (PARTITION BY transfer_type, copy_key)
    AND transaction_hash IS NOT NULL AND (transfer_value_normalized < 0) IS NOT TRUE
