SELECT table_name, 19000001 + 500 * floor((block_number - 19000001) / 500)::BIGINT AS chunk_start,
    chunk_start + 499 AS chunk_end, count(*) AS row_count,
    min(block_number) AS min_block, max(block_number) AS max_block
FROM (
    SELECT 'blocks' AS table_name, block_number FROM messages
    UNION ALL SELECT kind, block_number FROM items
)
WHERE block_number IS NOT NULL GROUP BY table_name, chunk_start
