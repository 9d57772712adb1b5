SELECT facts.*, block_timestamp FROM facts LEFT JOIN block_times USING (block_number)
