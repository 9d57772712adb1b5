SELECT * FROM facts WHERE transfer_type = 'internal'
