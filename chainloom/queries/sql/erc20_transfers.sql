SELECT * EXCLUDE (transfer_type), transfer_type FROM facts WHERE transfer_type = 'erc20'
