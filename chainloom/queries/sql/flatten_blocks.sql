SELECT * EXCLUDE (id) FROM feed_blocks
