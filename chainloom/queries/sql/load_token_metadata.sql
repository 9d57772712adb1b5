SELECT * FROM new_tokens
WHERE token_address != '' AND token_address IN (SELECT token_address FROM logs WHERE has_prefix)
