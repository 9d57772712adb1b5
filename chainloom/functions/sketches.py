"""Mergeable HyperLogLog sketches for approximate distinct counts."""

from __future__ import annotations

# 2^14 registers give a standard error of 0.8%. A sketch starts at a few bytes, is nearly exact
# at low cardinality and never grows beyond 16 kB.
_REGISTER_BITS = 14


def build_hll_sketch(column: str) -> str:
    """Aggregate a string column's distinct non-null values into a sketch."""
    return f"hll_sketch_agg({column}, {_REGISTER_BITS})"


def merge_hll_sketches(sketch: str) -> str:
    """Aggregate a column of sketches into their union."""
    return f"hll_union_agg({sketch})"


def estimate_distinct_count(sketch: str) -> str:
    """Estimate the number of distinct values in a sketch."""
    return f"hll_sketch_estimate({sketch})"
