WITH live_blocks AS (
    SELECT DISTINCT ON (number) * FROM block_rows WHERE fed AND number IS NOT NULL ORDER BY id
),
live_transactions AS (
    SELECT DISTINCT ON (hash) * FROM transaction_rows WHERE fed AND hash IS NOT NULL ORDER BY id
)
SELECT activity_date, count(DISTINCT block_number) AS total_blocks,
    count(t.hash) AS total_transactions, count(DISTINCT from_address) AS unique_active_users,
    sum(gas)::DECIMAL(38, 0) AS total_gas_provided
FROM live_blocks LEFT JOIN live_transactions t USING (block_number) GROUP BY ALL
