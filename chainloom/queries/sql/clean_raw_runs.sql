WITH marked AS (
    SELECT run_id, 'blocks' AS table_name, gas_used IS NULL AS empty,
        hash IS NOT NULL AND id = min(id) OVER (PARTITION BY run_id, hash) AS kept
    FROM block_rows WHERE NOT fed
    UNION ALL
    SELECT run_id, 'transactions', value IS NULL,
        hash IS NOT NULL AND id = min(id) OVER (PARTITION BY run_id, hash)
    FROM transaction_rows WHERE NOT fed
    UNION ALL
    SELECT run_id, 'traces', value IS NULL, id = min(id) OVER (PARTITION BY run_id, copy_key)
    FROM trace_rows WHERE NOT fed
    UNION ALL
    SELECT run_id, 'token_transfers', value IS NULL,
        is_transfer AND id = min(id) OVER (PARTITION BY run_id, copy_key, is_transfer)
    FROM log_rows WHERE NOT fed
)
SELECT run_id, table_name, count(*) AS rows_in, count(*) FILTER (kept) AS rows_out,
    count(*) FILTER (kept AND empty) AS rows_without_value
FROM marked GROUP BY ALL
