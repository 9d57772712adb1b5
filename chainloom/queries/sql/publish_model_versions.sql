WITH builds(is_new) AS (VALUES (false), (true)),
tokens AS (
    FROM builds, token_metadata
    UNION ALL
    SELECT true, * FROM new_tokens WHERE token_address != '' AND token_address IN (
        SELECT token_address FROM (SELECT DISTINCT ON (copy_key) * FROM log_rows ORDER BY fed, id)
        WHERE has_prefix
    )
),
times AS (
    SELECT DISTINCT ON (is_new, number) is_new, block_number, block_timestamp, activity_date
    FROM builds, block_rows WHERE number IS NOT NULL AND (is_new OR NOT fed) ORDER BY fed, id
),
sent AS (
    SELECT DISTINCT ON (is_new, hash) * FROM builds, transaction_rows
    WHERE hash IS NOT NULL AND (is_new OR NOT fed) ORDER BY fed, id
),
payments AS (
    FROM (
        SELECT DISTINCT ON (is_new, copy_key) * FROM builds, trace_rows
        WHERE is_new OR NOT fed ORDER BY fed, id
    ) LEFT JOIN times USING (is_new, block_number) WHERE value > 0
),
moves AS (
    FROM (
        SELECT DISTINCT ON (is_new, copy_key) * REPLACE (address AS token_address)
        FROM builds, log_rows WHERE is_new OR NOT fed ORDER BY fed, id
    ) LEFT JOIN times USING (is_new, block_number) LEFT JOIN tokens USING (is_new, token_address)
    WHERE has_prefix
),
-- A landed trace or log never changes, so only what is joined to it can.
versions(is_new, model_name, row_key, day, content) AS (
    SELECT is_new, 'dim_tokens', json_array(token_address), NULL::DATE,
        json_array(token_name, symbol, decimals, total_supply, supply_source) FROM tokens
    UNION ALL
    SELECT is_new, 'fct_native_transfers', json_array(fed, id), activity_date,
        json_array(block_timestamp) FROM payments
    UNION ALL
    SELECT is_new, 'fct_token_transfers', json_array(fed, id), activity_date,
        json_array(block_timestamp, symbol, decimals) FROM moves
    UNION ALL
    SELECT is_new, 'mart_daily_network_activity', json_array(activity_date), activity_date,
        json_array(count(DISTINCT block_number), count(hash), count(DISTINCT from_address),
            sum(gas)::VARCHAR)
    FROM times LEFT JOIN sent USING (is_new, block_number) GROUP BY is_new, activity_date
    UNION ALL
    SELECT is_new, 'mart_daily_token_activity', json_array(activity_date, token_address),
        activity_date, json_array(symbol, count(DISTINCT transaction_hash), count(DISTINCT sender),
            count(DISTINCT receiver))
    FROM moves GROUP BY is_new, activity_date, token_address, symbol
)
SELECT model_name, if(n.is_new, n.day, o.day) AS activity_date,
    count(*) FILTER (o.content IS NULL) AS rows_added,
    count(*) FILTER (n.content IS NULL) AS rows_removed,
    count(*) FILTER (o.content != n.content) AS rows_changed,
    count(*) FILTER (o.content = n.content) AS rows_unchanged
FROM (FROM versions WHERE NOT is_new) o
FULL JOIN (FROM versions WHERE is_new) n USING (model_name, row_key)
GROUP BY ALL
