SELECT id AS log_id, token_address, number AS amount_text, len(number) > 38 AS overflows,
    regexp_replace(padded[:cut] || '.' || padded[cut + 1:], '\.?0*$', '') AS units_text
FROM (
    SELECT id, token_address, number, if(decimals BETWEEN 0 AND 255, decimals, NULL) AS places,
        repeat('0', places + 1 - len(number)) || number AS padded, len(padded) - places AS cut
    FROM token_transfers
    LEFT JOIN token_metadata USING (token_address)
    LEFT JOIN hex_numbers ON text = if(regexp_full_match(data, '0x[0-9a-fA-F]+'), data[:66], NULL)
)
