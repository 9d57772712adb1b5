SELECT token_address, bool_or(asked) AS requested, bool_or(NOT asked) AS in_logs,
    min(block_number) AS first_block
FROM (
    SELECT token_address, false AS asked, block_number FROM log_rows WHERE NOT fed AND has_prefix
    UNION ALL SELECT lower(token_address), true, NULL FROM token_requests
) ANTI JOIN known_tokens USING (token_address)
WHERE token_address != '' GROUP BY ALL
