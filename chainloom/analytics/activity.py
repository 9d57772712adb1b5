"""Asset, address and network activity metrics over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chainloom.chain import NATIVE_ASSET
from chainloom.execution import ScratchSpace, checkpointed
from chainloom.functions.quantities import to_whole_units
from chainloom.functions.sql import exact_sum, aliased_columns
from chainloom.functions.times import week_start
from chainloom.operators.ordering import exact_percentiles, with_running_total
from chainloom.plans.ledger import (
    HAS_PARTIES,
    IS_ASSET_TRANSFER,
    join_timestamped_blocks,
    explode_transfer_legs,
    with_asset_units,
    with_block_columns,
)

# Aggregate expressions over an address's transfer legs.
TRAFFIC_AGGREGATES = {
    "sent_count": "count_if(outgoing)",
    "received_count": "count_if(NOT outgoing)",
    "counterparties": "count(DISTINCT nullif(counterparty, address))",
}


def daily_asset_volume(
    transfers: DataFrame, blocks: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Return each asset's daily transfer count, volume in whole units and rank by count."""
    daily_totals = (
        with_block_columns(transfers.filter(IS_ASSET_TRANSFER), blocks)
        .groupBy("activity_date", "asset")
        .agg(
            *aliased_columns(
                transfer_count="count(*)",
                total="sum(double(value))",
                largest="max(double(value))",
            )
        )
    )
    ranked = with_running_total(
        daily_totals, ["activity_date"], ["-transfer_count", "asset"], "1"
    )
    return with_asset_units(ranked, metadata).selectExpr(
        "activity_date",
        "asset",
        "transfer_count",
        f"{to_whole_units('total', 'decimals')} AS volume",
        f"{to_whole_units('largest', 'decimals')} AS largest_transfer",
        "int(running_total) AS day_rank",
    )


def address_activity_profile(transfers: DataFrame, blocks: DataFrame) -> DataFrame:
    """Summarize transfer activity with one row per address.

    Three distinct counts in one aggregation would expand each transfer into eight full-width rows,
    so each address's dates, tokens and counterparties are deduplicated separately, then counted.
    """
    input_cols = (
        "from_address",
        "to_address",
        "asset",
        "value",
        "block_number",
        "activity_date",
    )
    # A daily sum is null on overflow; propagate that null to the total.
    amount_aggs = {
        name: f"IF(count({name}) = count(sent_count), try_sum({name}), NULL)"
        for name in ("native_sent", "native_received")
    }
    profile_aggs = aliased_columns(
        sent_count="sum(sent_count)",
        received_count="sum(received_count)",
        counterparties="count(is_counterparty)",
        token_count="count(is_token)",
        **amount_aggs,
        first_block="min(first_block)",
        last_block="max(last_block)",
        active_days="count(activity_date)",
    )
    dated_transfers = with_block_columns(transfers.filter(HAS_PARTIES), blocks).select(
        *input_cols
    )
    with ScratchSpace(transfers.sparkSession) as scratch:
        pre_aggregated = _pre_aggregate_address_activity(
            scratch.keep("moves", dated_transfers)
        )
        return checkpointed(pre_aggregated.groupBy("address").agg(*profile_aggs))


def _pre_aggregate_address_activity(transfers: DataFrame) -> DataFrame:
    """Union each address's daily totals with a marker row per distinct token and counterparty."""
    is_native = f"asset = '{NATIVE_ASSET}'"
    daily_aggs = aliased_columns(
        sent_count=TRAFFIC_AGGREGATES["sent_count"],
        received_count=TRAFFIC_AGGREGATES["received_count"],
        native_sent=exact_sum("value", f"{is_native} AND outgoing"),
        native_received=exact_sum("value", f"{is_native} AND NOT outgoing"),
        first_block="min(block_number)",
        last_block="max(block_number)",
    )
    tokens = (
        explode_transfer_legs(transfers.filter(f"NOT {is_native}"))
        .select("address", "asset")
        .distinct()
    )
    address_cols = "from_address, to_address"
    counterparties = (
        transfers.filter("from_address != to_address")
        .selectExpr(
            f"least({address_cols}) AS low", f"greatest({address_cols}) AS high"
        )
        .distinct()
        .selectExpr("explode(array(low, high)) AS address", "true AS is_counterparty")
    )
    return (
        explode_transfer_legs(transfers)
        .groupBy("address", "activity_date")
        .agg(*daily_aggs)
        .unionByName(
            tokens.selectExpr("address", "true AS is_token"), allowMissingColumns=True
        )
        .unionByName(counterparties, allowMissingColumns=True)
    )


def _distinct_sender_periods(
    transactions: DataFrame, blocks: DataFrame, period_expr: str
) -> DataFrame:
    """Deduplicate by sender and period, so per-sender windows hold at most one row per period."""
    dated_transactions = join_timestamped_blocks(
        transactions.filter("from_address IS NOT NULL"), blocks
    )
    return dated_transactions.selectExpr(
        "lower(from_address) AS sender", f"{period_expr} AS period"
    ).distinct()


def weekly_sender_retention(transactions: DataFrame, blocks: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of senders grouped by their first active week."""
    return (
        _distinct_sender_periods(transactions, blocks, week_start("activity_date"))
        .selectExpr("period", "min(period) OVER (PARTITION BY sender) AS cohort_week")
        .groupBy(
            "cohort_week",
            *aliased_columns(week_offset="int(datediff(period, cohort_week) DIV 7)"),
        )
        .agg(*aliased_columns(active_senders="count(*)"))
        .selectExpr(
            "*", "max(active_senders) OVER (PARTITION BY cohort_week) AS cohort_size"
        )
        .selectExpr("*", "active_senders / cohort_size AS retention")
    )


def rolling_active_senders(
    transactions: DataFrame, blocks: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Return exact rolling distinct sender counts and new sender counts for each day with a block.

    Each active day covers the interval up to that sender's next active day, so the counts can be
    summed without double counting. Rows are aggregated by day and gap before being exploded over
    the following days.
    """
    sender_window = "(PARTITION BY sender ORDER BY period)"
    activity_intervals = (
        _distinct_sender_periods(transactions, blocks, "activity_date")
        .selectExpr(
            "period",
            f"least(datediff(lead(period) OVER {sender_window}, period), {max(window_days)}) AS gap",
            f"lag(period) OVER {sender_window} IS NULL AS is_new",
        )
        .groupBy("period", "gap")
        .agg(*aliased_columns(senders="count(*)", newcomers="count_if(is_new)"))
    )
    rolling_aggs = {
        f"active_{days}d": f"sum(senders) FILTER (WHERE age < {days})"
        for days in window_days
    }
    sender_counts = (
        activity_intervals.selectExpr("*", "explode(sequence(0, gap - 1)) AS age")
        .groupBy(*aliased_columns(activity_date="date_add(period, age)"))
        .agg(
            *aliased_columns(
                **rolling_aggs, new_senders="sum(newcomers) FILTER (WHERE age = 0)"
            )
        )
    )
    block_dates = blocks.select("activity_date").dropna().distinct()
    return block_dates.join(sender_counts, "activity_date", "left").fillna(0)


def get_priced_transactions(transactions: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return transactions with a block timestamp and a positive gas price."""
    return join_timestamped_blocks(transactions.filter("gas_price > 0"), blocks)


def daily_gas_market(transactions: DataFrame, blocks: DataFrame) -> DataFrame:
    """Compute exact gas price percentiles and gas utilization for each day with a block."""
    percentiles = {
        f"gas_price_p{percentile}": percentile for percentile in (10, 50, 90)
    }
    gas_prices = exact_percentiles(
        get_priced_transactions(transactions, blocks),
        ["activity_date"],
        "gas_price",
        percentiles,
    )
    valid_gas_filter = "FILTER (WHERE gas_used >= 0 AND gas_limit > 0)"
    utilization = f"sum(double(gas_used)) {valid_gas_filter} / sum(double(gas_limit)) {valid_gas_filter}"
    return (
        blocks.filter("activity_date IS NOT NULL")
        .groupBy("activity_date")
        .agg(*aliased_columns(utilization=utilization))
        .join(gas_prices, "activity_date", "left")
        .selectExpr(
            "activity_date",
            "coalesce(value_count, 0) AS priced_transactions",
            *percentiles,
            "utilization",
        )
    )
