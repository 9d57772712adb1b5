"""Plain Parquet and CSV tables, written so that an interrupted job can be safely rerun.

Each table supports a single writer at a time.
"""
