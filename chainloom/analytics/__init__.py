"""Analytical reports built on the `Ledger` tables."""
