"""Data quality checks that run before a load, and audits that profile ingested data."""
