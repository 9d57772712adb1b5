SELECT *, false AS is_new FROM token_metadata
UNION ALL
SELECT *, true FROM new_tokens
WHERE token_address != '' AND token_address IN (
    SELECT token_address FROM token_transfers UNION SELECT lower(token_address) FROM token_requests
)
