"""Comparisons between model builds, and between the staged and modelled fact tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from chainloom.execution import checkpointed
from chainloom.functions.quantities import to_decimal
from chainloom.functions.sql import digest, aliased_columns
from chainloom.functions.times import utc_day
from chainloom.operators.ordering import with_running_total
from chainloom.plans.models import MODELS

_STATUSES = ("loaded", "failed", "skipped")


def diff_models(
    old: Mapping[str, DataFrame], new: Mapping[str, DataFrame]
) -> DataFrame:
    """Count added, removed, changed and unchanged keys per table-materialized model and day."""
    table_models = [name for name in new if MODELS[name].materialized == "table"]
    return reduce(
        DataFrame.union,
        (_diff_model(name, old[name], new[name]) for name in table_models),
    )


def _diff_model(name: str, old: DataFrame, new: DataFrame) -> DataFrame:
    day_exprs = {
        "activity_date": "activity_date",
        "block_timestamp": utc_day("block_timestamp"),
    }
    day = next(
        (day_exprs[col] for col in new.columns if col in day_exprs),
        "CAST(NULL AS DATE)",
    )

    def hash_rows(df: DataFrame, is_new: bool) -> DataFrame:
        row_hash = f"{digest(df.columns)} AS content"
        return df.selectExpr(
            *MODELS[name].key, f"{is_new} AS is_new", f"{day} AS day", row_hash
        )

    change = """CASE
        WHEN bool_and(is_new) THEN 'added'
        WHEN NOT bool_or(is_new) THEN 'removed'
        WHEN min(content) != max(content) THEN 'changed'
        ELSE 'unchanged'
    END"""
    change_types = ("added", "removed", "changed", "unchanged")
    return (
        hash_rows(old, False)
        .union(hash_rows(new, True))
        .groupBy(*MODELS[name].key)
        .agg(*aliased_columns(newest_day="max_by(day, is_new)", change=change))
        .groupBy(*aliased_columns(activity_date="newest_day"))
        .agg(
            *aliased_columns(
                **{f"rows_{t}": f"count_if(change = '{t}')" for t in change_types}
            )
        )
        .selectExpr(f"'{name}' AS model_name", "*")
    )


def reconcile_token_facts(
    staged: DataFrame, modelled: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return blocks whose token transfers differ between fact_transfers and fct_token_transfers.

    Identical rows are matched one-to-one. To help diagnose a mismatch, each block also includes
    the number of `runs` whose range covers it, by status.
    """

    def hash_transfers(df: DataFrame, value_expr: str, is_staged: bool) -> DataFrame:
        addresses = ("token_address", "from_address", "to_address")
        row_hash = digest(
            ["transaction_hash", *(f"lower({c}) AS {c}" for c in addresses), value_expr]
        )
        return df.selectExpr(
            "block_number", f"{row_hash} AS content", f"{is_staged} AS is_staged"
        )

    mismatches = checkpointed(
        hash_transfers(staged.filter("transfer_type = 'erc20'"), "value", True)
        .union(hash_transfers(modelled, f"{to_decimal('raw_amount')} AS value", False))
        .groupBy("block_number", "content")
        .agg(
            *aliased_columns(
                staged="count_if(is_staged)", modelled="count_if(NOT is_staged)"
            )
        )
        .groupBy("block_number")
        .agg(
            *aliased_columns(
                matched_rows="sum(least(staged, modelled))",
                staged_only="sum(staged) - matched_rows",
                modelled_only="sum(modelled) - matched_rows",
            )
        )
        .filter("staged_only + modelled_only > 0")
    )
    run_counts = _count_covering_runs(mismatches, runs)
    return mismatches.join(run_counts, "block_number", "left").fillna(
        0, run_counts.columns[1:]
    )


def _count_covering_runs(blocks: DataFrame, runs: DataFrame) -> DataFrame:
    """Count the runs covering each block, by status, using a sweep line.

    Each run adds 1 before its first block and -1 after its last, so the running total at a block
    is the number of runs that cover it.
    """
    boundaries = runs.filter("first_block <= last_block").selectExpr(
        "status", "stack(2, first_block, 1, last_block, -1) AS (block_number, step)"
    )
    query_points = blocks.filter("block_number IS NOT NULL").selectExpr(
        f"explode(array{_STATUSES})", "block_number", "0"
    )
    events = (
        boundaries.union(query_points).groupBy("status", "block_number", "step").count()
    )
    counts = {
        f"{s}_runs": f"sum(running_total) FILTER (WHERE status = '{s}')"
        for s in _STATUSES
    }
    return (
        with_running_total(
            events, ["status"], ["block_number", "-step"], "step * count"
        )
        .filter("step = 0")
        .groupBy("block_number")
        .agg(*aliased_columns(**counts))
    )
