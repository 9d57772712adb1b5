SELECT token_address, holder, received - sent AS balance, transfer_count, last_block FROM holdings
