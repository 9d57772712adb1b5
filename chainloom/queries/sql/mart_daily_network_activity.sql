SELECT activity_date, count(DISTINCT block_number) AS total_blocks,
    count(t.hash) AS total_transactions, count(DISTINCT from_address) AS unique_active_users,
    sum(gas)::DECIMAL(38, 0) AS total_gas_provided
FROM blocks LEFT JOIN transactions t USING (block_number) GROUP BY ALL
