WITH versions AS (
    SELECT DISTINCT ON (number, hash) * FROM feed_blocks
    WHERE number IS NOT NULL AND hash IS NOT NULL ORDER BY id
),
newest AS (
    SELECT line_id, message_index, hash AS block_hash,
        count(*) OVER (PARTITION BY number) AS version_count
    FROM versions QUALIFY id = max(id) OVER (PARTITION BY number)
)
SELECT block_number, block_hash, version_count, transaction_hash, 'internal' AS transfer_type,
    'ETH' AS token_address, from_address, to_address, value
FROM trace_rows JOIN newest USING (line_id, message_index)
QUALIFY is_native AND id = min(id) OVER (PARTITION BY block_number, copy_key)
UNION ALL
SELECT block_number, block_hash, version_count, transaction_hash, 'erc20',
    token_address, from_address, to_address, value
FROM log_rows JOIN newest USING (line_id, message_index) WHERE is_transfer
QUALIFY id = min(id) OVER (PARTITION BY block_number, copy_key)
