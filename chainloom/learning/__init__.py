"""ML models on ledger data: spam tokens, address segments, gas prices and transfer anomalies."""
