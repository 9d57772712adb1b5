"""Approximate reports using bounded-size sketches, for data too large to aggregate exactly."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from chainloom.execution import checkpointed
from chainloom.functions.sketches import (
    build_hll_sketch,
    estimate_distinct_count,
    merge_hll_sketches,
)
from chainloom.functions.sql import aliased_columns
from chainloom.functions.times import week_start
from chainloom.plans.ledger import (
    IS_ASSET_TRANSFER,
    join_timestamped_blocks,
    explode_transfer_legs,
)
from chainloom.plans.models import TOKEN_ACTIVITY_COUNTS, with_symbol

_QUANTILE_ACCURACY = 2_000
_MERGE_GROUPS = 512


def approx_daily_token_activity(transfers: DataFrame, metadata: DataFrame) -> DataFrame:
    """Build the daily token activity mart from dated transfers.

    Transfer counts are exact; distinct counts are HyperLogLog (HLL) estimates.
    """
    distinct_count_aggs = {
        name: estimate_distinct_count(build_hll_sketch(column))
        for name, column in TOKEN_ACTIVITY_COUNTS.items()
    }
    activity = transfers.groupBy("activity_date", "token_address").agg(
        *aliased_columns(transfer_events="count(*)", **distinct_count_aggs)
    )
    return with_symbol(activity, metadata)


def daily_address_sketches(transfers: DataFrame, blocks: DataFrame) -> DataFrame:
    """Build a mergeable HLL sketch of sender and receiver addresses for each day."""
    return (
        explode_transfer_legs(join_timestamped_blocks(transfers, blocks))
        .filter("address IS NOT NULL")
        .groupBy("activity_date")
        .agg(*aliased_columns(addresses=build_hll_sketch("address")))
    )


def active_address_rollup(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and all-time active addresses by merging the daily sketches."""
    periods = f"'day', activity_date, 'week', {week_start('activity_date')}, 'all', date(NULL)"
    return (
        daily_sketches.selectExpr("*", f"stack(3, {periods}) AS (period, start)")
        .groupBy("period", "start")
        .agg(
            *aliased_columns(
                period_start="coalesce(start, min(activity_date))",
                active_addresses=estimate_distinct_count(
                    merge_hll_sketches("addresses")
                ),
            )
        )
        .drop("start")
    )


def approx_transfer_quantiles(transfers: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 transfer values per asset, within 0.05% rank error."""
    quantiles_expr = (
        f"percentile_approx(double(value), array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})"
    )
    return (
        transfers.filter(IS_ASSET_TRANSFER)
        .groupBy("asset")
        .agg(*aliased_columns(transfer_count="count(*)", found=quantiles_expr))
        .selectExpr(
            "asset",
            "transfer_count",
            "found[0] AS p50",
            "found[1] AS p90",
            "found[2] AS p99",
        )
    )


def approx_heavy_receivers(transfers: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find heavy hitters: every address that receives at least `min_share` of all transfers.

    Addresses below half of `min_share` are never returned.

    Each task builds one frequent-items sketch. Sketches are merged in groups so that no task reads
    all of them, then the groups' top-k counts are summed. The sketch sizes bound the error of each
    sum to `min_share / 5` of the total transfer count.
    """
    max_items_tracked = math.ceil(40 / min_share)
    top_k = math.ceil(8 / min_share)
    top_k_by_group = checkpointed(
        transfers.filter("to_address IS NOT NULL")
        .selectExpr(
            "to_address", f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group"
        )
        .groupBy("merge_group")
        .agg(
            *aliased_columns(
                top=f"approx_top_k(to_address, {top_k}, {max_items_tracked})",
                transfers="count(*)",
            )
        )
    )
    return (
        top_k_by_group.selectExpr("inline(top) AS (address, received)")
        .groupBy("address")
        .agg(*aliased_columns(estimated_transfers="sum(received)"))
        .withColumn(
            "total_transfers", top_k_by_group.selectExpr("sum(transfers)").scalar()
        )
        .filter(f"estimated_transfers >= {0.75 * min_share}D * total_transfers")
    )
