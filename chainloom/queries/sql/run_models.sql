WITH token_facts AS (FROM logs LEFT JOIN block_times USING (block_number) WHERE has_prefix)
SELECT 'stg_blocks' AS model_name, 'view' AS materialized, count(*) AS row_count FROM blocks
UNION ALL SELECT 'stg_transactions', 'view', count(*) FROM transactions
UNION ALL SELECT 'stg_traces', 'view', count(*) FROM traces
UNION ALL SELECT 'stg_logs', 'view', count(*) FROM logs
UNION ALL SELECT 'stg_token_metadata', 'view', count(*) FROM token_metadata
UNION ALL SELECT 'dim_tokens', 'table', count(*) FROM token_metadata
UNION ALL SELECT 'fct_native_transfers', 'table', count(*) FROM traces WHERE value > 0
UNION ALL SELECT 'fct_token_transfers', 'table', count(*) FROM token_facts
UNION ALL SELECT 'mart_daily_network_activity', 'table', count(DISTINCT [activity_date]) FROM blocks
UNION ALL SELECT 'mart_daily_token_activity', 'table', count(DISTINCT (activity_date, address))
    FROM token_facts
