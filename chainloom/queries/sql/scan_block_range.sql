SELECT * EXCLUDE (run_id) FROM raw_logs
WHERE block_number > (SELECT max(block_number) - 1000 FROM raw_logs)
