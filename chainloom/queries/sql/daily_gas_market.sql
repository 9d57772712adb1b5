WITH offers AS (
    SELECT activity_date, count(*) AS n, list(gas_price ORDER BY gas_price) AS prices
    FROM transactions JOIN block_times USING (block_number) WHERE gas_price > 0 GROUP BY ALL
),
days AS (
    SELECT activity_date, sum(gas_used) FILTER (gas_used >= 0 AND gas_limit > 0)
        / sum(gas_limit) FILTER (gas_used >= 0 AND gas_limit > 0) AS utilization
    FROM blocks WHERE activity_date IS NOT NULL GROUP BY activity_date
)
SELECT activity_date, coalesce(n, 0) AS priced_transactions,
    prices[ceil(0.1 * n)::BIGINT] AS gas_price_p10, prices[ceil(0.5 * n)::BIGINT] AS gas_price_p50,
    prices[ceil(0.9 * n)::BIGINT] AS gas_price_p90, utilization
FROM days LEFT JOIN offers USING (activity_date)
