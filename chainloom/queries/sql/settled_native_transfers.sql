SELECT * FROM settled_payments
