SELECT token_address, lower(words[4]) AS item_id,
    last(to_address ORDER BY block_number, log_index, id) AS owner,
    owner = any_value(zero_address) AS burned, min(block_number) AS first_block,
    max(block_number) AS last_block, count(*) AS transfer_count
FROM token_transfers, constants
WHERE len(words) = 4 AND list_count(words) = 4 AND token_address IS NOT NULL
    AND block_number IS NOT NULL AND log_index IS NOT NULL
GROUP BY token_address, item_id
