SELECT * EXCLUDE (id, sent_time) FROM feed_logs
