"""Queries that parse the block feed and extract it into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainloom.chain import CHUNK_BLOCKS
from chainloom.jobs import extraction
from chainloom.operators.ranges import chunk_start
from chainloom.plans.inventory import chunk_inventory, count_rows_by_group
from chainloom.sources.feed import flatten_messages, parse_messages
from chainloom.sources.feed_files import read_feed_files, write_feed_files
from chainloom.sources.inputs import Inputs
from chainloom.sources.schemas import BLOCKS, LOGS, TRACES, TRANSACTIONS, RawTable
from chainloom.storage.lake import Lake


def ndjson_block_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each block message in the feed with its transaction, trace and log counts."""
    return parse_messages(Inputs(spark, data_dir).table("block_feed")).selectExpr(
        "line_id",
        "message_index",
        "block_number",
        "header.hash AS block_hash",
        "coalesce(array_size(transactions), 0) AS transaction_count",
        "coalesce(array_size(traces), 0) AS trace_count",
        "coalesce(array_size(logs), 0) AS log_count",
    )


def feed_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine feed lines that contain no message, recording the reason."""
    lines = Inputs(spark, data_dir).table("block_feed")
    return extraction.quarantine_lines(Lake.fresh(spark), lines)


def _flatten_feed(spark: SparkSession, data_dir: str, table: RawTable) -> DataFrame:
    messages = parse_messages(Inputs(spark, data_dir).table("block_feed"))
    return flatten_messages(messages, table).selectExpr("id.*", "* EXCEPT (id)")


def flatten_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each message's header into a raw block row."""
    return _flatten_feed(spark, data_dir, BLOCKS)


def flatten_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each message's transactions into raw rows, with amounts as decimal strings."""
    return _flatten_feed(spark, data_dir, TRANSACTIONS)


def flatten_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each message's traces into raw rows, including the transaction hash."""
    return _flatten_feed(spark, data_dir, TRACES)


def flatten_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each message's logs into raw rows, including the transaction hash."""
    return _flatten_feed(spark, data_dir, LOGS)


def _round_trip_feed_files(
    lake: Lake, inputs: Inputs, in_order: bool = True
) -> DataFrame:
    """Write the feed in its delivery format, newline-delimited JSON, and read the lines back."""
    write_feed_files(inputs.table("block_feed"), lake.path("inbox/feed"), in_order)
    return read_feed_files(lake.spark, lake.path("inbox/feed"))


def extract_to_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed to four raw tables partitioned by chunk and return the chunk inventory."""
    lake = Lake.fresh(spark)
    lines = _round_trip_feed_files(lake, Inputs(spark, data_dir), in_order=False)
    extraction.extract_to_raw_files(lake, lines)
    return chunk_inventory(lake.read_raw())


def catch_up_extraction_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all jobs together, each from its watermark to the feed's head, and return row counts."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.fresh(spark)
    lake.marks.record_runs(inputs.table("extract_runs"))
    return extraction.catch_up_jobs(lake, inputs.table("block_feed"))


def extract_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into landing tables seeded from the raw tables and report row counts."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.fresh(spark)
    extraction.bootstrap_landing(lake, inputs.all_raw())
    return extraction.extract_to_landing(lake, _round_trip_feed_files(lake, inputs))


def resume_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume extraction after the main job's watermark and count the stored rows per chunk."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.fresh(spark)
    lake.marks.record_runs(inputs.table("extract_runs"))
    bounds = extraction.resume_extraction(lake, inputs.table("block_feed"))
    start = chunk_start("block_number", origin=bounds.first)
    end = f"least({start} + {CHUNK_BLOCKS - 1}, {bounds.last if bounds.is_closed else 'NULL'})"
    return count_rows_by_group(lake.read_landing(), chunk_start=start, chunk_end=end)
