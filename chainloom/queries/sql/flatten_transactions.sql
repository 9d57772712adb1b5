SELECT * EXCLUDE (id) FROM feed_transactions
