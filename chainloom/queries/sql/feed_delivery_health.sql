SELECT received_at::DATE AS received_date, count(*) AS messages,
    count(*) FILTER (of_number = 1) AS new_blocks,
    count(*) FILTER (of_number > 1 AND of_hash = 1) AS rival_blocks,
    count(*) FILTER (of_hash > 1) AS repeats,
    count(*) FILTER (of_number = 1 AND delay > 3600) AS late_blocks,
    max(delay) FILTER (of_number = 1) AS max_delay_seconds
FROM (
    SELECT received_at,
        if(sent_at BETWEEN 0 AND 253402300799, epoch_us(received_at) // 1000000 - sent_at, NULL)
            AS delay,
        row_number() OVER (PARTITION BY block_number ORDER BY line_id, message_index) AS of_number,
        row_number() OVER (
            PARTITION BY block_number, message ->> '$.header.hash' ORDER BY line_id, message_index
        ) AS of_hash
    FROM messages JOIN block_feed USING (line_id) WHERE block_number IS NOT NULL
)
GROUP BY ALL
