SELECT d.token_address, field, stored, answered
FROM token_metadata m JOIN decoded_tokens d ON d.token_address = lower(m.token_address),
    (VALUES ('token_name', m.token_name, d.token_name), ('symbol', m.symbol, d.symbol),
        ('decimals', m.decimals::VARCHAR, d.decimals::VARCHAR),
        ('total_supply', m.total_supply, d.total_supply)) fields(field, stored, answered)
WHERE answered IS NOT NULL AND stored IS DISTINCT FROM answered
    AND (field != 'decimals'
        OR d.token_address IN (SELECT token FROM answers WHERE call_name = 'decimals' AND success))
