SELECT DISTINCT ON (token_address) token_address, line_id, block_number, transaction_hash
FROM log_rows ANTI JOIN known_tokens USING (token_address)
WHERE fed AND has_prefix AND token_address != '' ORDER BY id
