WITH cells(table_name, column_name, id, text) AS (
    SELECT 'raw_blocks', 'gas_used', id, gas_used FROM raw_blocks
    UNION ALL SELECT 'raw_blocks', 'gas_limit', id, gas_limit FROM raw_blocks
    UNION ALL SELECT 'raw_transactions', 'gas', id, gas FROM raw_transactions
    UNION ALL SELECT 'raw_transactions', 'gas_price', id, gas_price FROM raw_transactions
    UNION ALL SELECT 'raw_transactions', 'value', id, value FROM raw_transactions
    UNION ALL SELECT 'raw_traces', 'value', id, value FROM raw_traces
    UNION ALL SELECT 'raw_logs', 'data', id, data FROM raw_logs
)
SELECT table_name, column_name,
    CASE
        WHEN text IS NULL OR bare IN ('', '0x') THEN 'missing'
        WHEN NOT (is_hex OR is_decimal) THEN 'unreadable'
        WHEN if(column_name LIKE 'gas%', whole, amount) IS NULL THEN 'overflow'
        WHEN is_hex THEN 'hex'
        ELSE 'decimal'
    END AS form,
    count(*) AS row_count, min(id) AS first_id
FROM cells LEFT JOIN quantities USING (text) GROUP BY ALL
