SELECT * FROM decoded_tokens
