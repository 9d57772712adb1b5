"""Batch and streaming Spark jobs that turn a block feed into transfer facts, marts and reports."""

__version__ = "0.1.0"
