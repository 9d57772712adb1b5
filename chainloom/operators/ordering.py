"""Ranks, running totals and percentiles for groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.execution import checkpointed
from chainloom.functions.sql import aliased_columns


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: str, count: int, rank: str
) -> DataFrame:
    """Return the top `count` rows of each group, numbered from 1 in the column `rank`.

    Spark applies a limit on `row_number` within each task before the shuffle, so each task
    shuffles at most `count` rows per group, regardless of group size.
    """
    row_number = (
        f"row_number() OVER (PARTITION BY {', '.join(group_by)} ORDER BY {order_by})"
    )
    return df.selectExpr("*", f"{row_number} AS {rank}").filter(f"{rank} <= {count}")


def with_running_total(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], value: str
) -> DataFrame:
    """Add `running_total`, the cumulative sum of `value` within each group, and `group_total`.

    `order_by` is ascending and must be unique within a group. Rows are range-partitioned evenly.
    Each partition computes its own cumulative sum, offset by the total of the preceding
    partitions, so the window over a whole group only processes one row per partition.
    """
    partitioned = checkpointed(
        df.repartitionByRange(*map(F.expr, [*group_by, *order_by])).selectExpr(
            "*",
            f"struct({', '.join(group_by) or 'true'}) AS _group",
            "spark_partition_id() AS _slice",
        )
    )
    offsets = (
        partitioned.groupBy("_group", "_slice")
        .agg(*aliased_columns(_total=f"sum({value})"))
        .selectExpr(
            "_group",
            "_slice",
            "sum(_total) OVER (PARTITION BY _group ORDER BY _slice) - _total AS _start",
            "sum(_total) OVER (PARTITION BY _group) AS group_total",
        )
    )
    window = f"PARTITION BY _group, _slice ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING"
    return partitioned.join(offsets, ["_group", "_slice"]).selectExpr(
        *df.columns,
        f"_start + sum({value}) OVER ({window}) AS running_total",
        "group_total",
    )


def exact_percentiles(
    df: DataFrame, group_by: Sequence[str], value: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute `value_count` and the named nearest-rank `percentiles` of `value` for each group."""
    counts = df.groupBy(*group_by, value).agg(*aliased_columns(_count="count(*)"))
    percentile_exprs = {
        name: f"min({value}) FILTER (WHERE running_total * 100 >= group_total * {percent})"
        for name, percent in percentiles.items()
    }
    return (
        with_running_total(counts, group_by, [value], "_count")
        .groupBy(*group_by)
        .agg(*aliased_columns(value_count="sum(_count)", **percentile_exprs))
    )
