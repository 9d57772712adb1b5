SELECT number AS block_number, count(DISTINCT hash) AS hash_count,
    arg_min(hash, id) AS first_hash, arg_max(hash, id) AS latest_hash,
    (SELECT count(DISTINCT here.hash) FROM raw_transactions here JOIN raw_transactions other
        ON here.hash = other.hash AND here.block_number != other.block_number
        WHERE here.block_number = number) AS moved_transactions
FROM raw_blocks WHERE number IS NOT NULL AND hash IS NOT NULL
GROUP BY number HAVING hash_count > 1
