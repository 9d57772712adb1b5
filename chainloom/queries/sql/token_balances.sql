SELECT token_address, holder, received, sent, received - sent AS balance,
    balance::DOUBLE / pow(10, decimals) AS balance_normalized
FROM holdings LEFT JOIN token_metadata USING (token_address)
