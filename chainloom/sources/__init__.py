"""Input sources: explicit schemas, Parquet table directories and the block feed."""
