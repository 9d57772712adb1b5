"""Completeness checks: extraction run coverage, log index gaps and feed delivery health."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chainloom.execution import checkpointed
from chainloom.functions.sql import aliased_columns
from chainloom.operators.joins import lookup
from chainloom.plans.inventory import count_rows_by_group
from chainloom.sources.feed import parse_messages
from chainloom.sources.schemas import RawRows

LATE_AFTER_SECONDS = 3_600


def extraction_run_coverage(runs: DataFrame, raw: RawRows) -> DataFrame:
    """Report each run's requested and missing blocks, and its landed and out-of-range rows."""
    row_counts = count_rows_by_group(
        raw, run_id="run_id", block_number="block_number"
    ).selectExpr(
        "*", "block_rows + transaction_rows + trace_rows + log_rows AS row_count"
    )
    in_range = "block_number BETWEEN first_block AND last_block"
    run_totals = (
        lookup(row_counts, runs, ["run_id"], "inner")
        .groupBy("run_id")
        .agg(
            *aliased_columns(
                blocks_landed=f"count_if({in_range} AND block_rows > 0)",
                rows_landed="sum(row_count)",
                stray_rows=f"sum(IF({in_range}, 0, row_count))",
            )
        )
    )
    return (
        runs.join(run_totals, "run_id", "left")
        .fillna(0)
        .selectExpr(
            "run_id",
            "job_name",
            "updated_at IS NOT NULL AS finished",
            "greatest(last_block - first_block + 1, 0) AS blocks_asked",
            "blocks_asked - blocks_landed AS blocks_missing",
            "rows_landed",
            "stray_rows",
        )
    )


def log_index_gaps(logs: DataFrame) -> DataFrame:
    """Find blocks with missing logs, given that a block's log indexes are contiguous from 0."""
    return (
        logs.filter("block_number IS NOT NULL AND log_index >= 0")
        .groupBy("block_number")
        .agg(
            *aliased_columns(
                last_index="max(log_index)", logs_landed="count(DISTINCT log_index)"
            )
        )
        .selectExpr("*", "last_index - logs_landed + 1 AS logs_missing")
        .filter("logs_missing > 0")
    )


def feed_delivery_health(lines: DataFrame) -> DataFrame:
    """Report new, competing and duplicate block messages and their latency by received date.

    Messages without a block number are ignored. A message is new if it is the first with its block
    number, and competing (`rival_blocks`) if that number was seen before, but not with this hash.
    A new block's latency is measured from its block timestamp to the time it was received.
    """
    received_seconds = "timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', received_at)"
    deliveries = checkpointed(
        parse_messages(lines, carry=["received_at"])
        .filter("block_number IS NOT NULL")
        .selectExpr(
            "block_number",
            "header.hash",
            "struct(line_id, message_index, date(received_at) AS received_date, "
            f"{received_seconds} - unix_seconds(block_timestamp) AS delay) AS delivery",
        )
    )
    first_delivery = aliased_columns(delivery="min(delivery)")
    first_per_hash = deliveries.groupBy("block_number", "hash").agg(*first_delivery)
    first_per_number = deliveries.groupBy("block_number").agg(*first_delivery)
    return (
        deliveries.selectExpr("delivery.*", "'message' AS first_of")
        .union(first_per_hash.selectExpr("delivery.*", "'hash'"))
        .union(first_per_number.selectExpr("delivery.*", "'number'"))
        .groupBy("received_date")
        .agg(
            *aliased_columns(
                messages="count_if(first_of = 'message')",
                new_blocks="count_if(first_of = 'number')",
                rival_blocks="count_if(first_of = 'hash') - new_blocks",
                repeats="messages - new_blocks - rival_blocks",
                late_blocks=f"count_if(first_of = 'number' AND delay > {LATE_AFTER_SECONDS})",
                max_delay_seconds="max(delay) FILTER (WHERE first_of = 'number')",
            )
        )
    )
