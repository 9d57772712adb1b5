"""Queries for loading by key or block range, and for extraction planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainloom.chain import SCHEDULED_RUN_BLOCKS, BlockRange
from chainloom.execution import ScratchSpace, run_concurrently
from chainloom.jobs.compaction import compact_landing
from chainloom.jobs.loading import insert_runs, land_in_loads, replace_run_ranges
from chainloom.jobs.warehouse import BY_RUN
from chainloom.operators.ranges import find_gaps, split_into_chunks
from chainloom.plans.cleaning import clean_transactions
from chainloom.sources.inputs import Inputs
from chainloom.sources.schemas import (
    BLOCKS,
    LOGS,
    RAW_TABLES,
    TRACES,
    TRANSACTIONS,
    RawTable,
)
from chainloom.storage.keys import new_first_copies
from chainloom.storage.lake import Lake


def scan_block_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw logs partitioned by chunk and read back only the latest 1,000 blocks."""
    logs = Inputs(spark, data_dir).raw(LOGS)
    table = Lake.fresh(spark).raw(LOGS)
    table.replace_range(logs)
    latest = logs.selectExpr("coalesce(max(block_number), 0)").first()[0]
    return table.read_range(BlockRange(latest - SCHEDULED_RUN_BLOCKS + 1, latest)).drop(
        "run_id"
    )


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert each run's traces with new keys into a keyed table and report the skipped rows."""
    traces = Inputs(spark, data_dir).raw(TRACES)
    return insert_runs(Lake.fresh(spark), TRACES, traces, load="initial")


def compact_landing_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land deduplicated rows in ten loads, compact the files and summarize the resulting tables."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.fresh(spark)
    with ScratchSpace(spark) as scratch:

        def deduplicate(table: RawTable) -> DataFrame:
            with new_first_copies(inputs.raw(table), table.key) as df:
                return scratch.keep(table.name, df)

        deduplicated = run_concurrently(spark, deduplicate, RAW_TABLES)
        land_in_loads(lake, dict(zip(RAW_TABLES, deduplicated)), loads=10)
    return compact_landing(lake)


def replace_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each run's block range with its transactions and return the final table."""
    inputs = Inputs(spark, data_dir)
    table = Lake.fresh(spark).cleaned("transactions")
    batches = clean_transactions(inputs.raw(TRANSACTIONS), BY_RUN)
    replace_run_ranges(table, batches, inputs.table("extract_runs"))
    return table.read().drop("transaction_index", "gas", "gas_price")


def watermark_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each job's latest watermark and return its next block range."""
    watermarks = Lake.fresh(spark).marks
    watermarks.record_runs(Inputs(spark, data_dir).table("extract_runs"))
    return watermarks.next_ranges()


def plan_run_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each extraction run's range into chunks of at most 500 blocks."""
    runs = Inputs(spark, data_dir).table("extract_runs")
    return split_into_chunks(runs, "first_block", "last_block").selectExpr(
        "run_id", "job_name", "chunk_start", "chunk_end", "block_count"
    )


def plan_backfill_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split missing block ranges into backfill chunks of at most 500 blocks."""
    gaps = find_gaps(Inputs(spark, data_dir).raw(BLOCKS), "number")
    return split_into_chunks(gaps, "gap_start", "gap_end")
