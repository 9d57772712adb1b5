"""Streaming jobs, backfilled from the stored feed or logs in multiple micro-batches."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chainloom.plans.inventory import count_rows_by_group
from chainloom.sources.inputs import Inputs
from chainloom.sources.schemas import BLOCKS, LOGS
from chainloom.storage.lake import Lake
from chainloom.streaming import ingest, marts, reorgs, transfers
from chainloom.streaming.batches import replay_feed_files, replay_table


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the landing tables and return row counts per block."""
    lake = Lake.fresh(spark)
    lines = Inputs(spark, data_dir).table("block_feed")
    replay_feed_files(lake, lines, partial(ingest.stream_ingest, lake))
    landing_tables = lake.read_landing()
    block_hashes = landing_tables[BLOCKS].selectExpr(
        "number AS block_number", "hash AS block_hash"
    )
    row_counts = count_rows_by_group(landing_tables, block_number="block_number").drop(
        "block_rows"
    )
    return block_hashes.join(row_counts, "block_number", "right")


def stream_new_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue each token without metadata on its first transfer in the feed."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.fresh(spark)
    job = partial(
        ingest.stream_new_tokens, lake, metadata=inputs.table("token_metadata")
    )
    replay_table(lake, inputs.table("block_feed"), "line_id", job)
    return lake.token_queue.read().drop("source")


def stream_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the logs into a table of enriched token transfers."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.fresh(spark)
    job = partial(
        transfers.stream_enrich, lake, metadata=inputs.table("token_metadata")
    )
    replay_table(lake, inputs.raw(LOGS), "id", job)
    return transfers.enriched_transfers(lake).read()


def stream_fact_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the transfer fact table, quarantining rows that fail validation."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.fresh(spark)
    job = partial(
        transfers.stream_fact_transfers, lake, metadata=inputs.table("token_metadata")
    )
    replay_table(lake, inputs.table("block_feed"), "line_id", job)
    return transfers.valid_facts_table(lake).read()


def stream_token_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the logs into running token balances."""
    lake = Lake.fresh(spark)
    logs = Inputs(spark, data_dir).raw(LOGS)
    replay_table(lake, logs, "id", partial(transfers.stream_token_balances, lake))
    return transfers.read_balances(lake)


def stream_daily_network_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the daily network mart, with exact aggregates."""
    lake = Lake.fresh(spark)
    lines = Inputs(spark, data_dir).table("block_feed")
    replay_table(
        lake, lines, "line_id", partial(marts.stream_daily_network_activity, lake)
    )
    return marts.read_network_activity(lake)


def stream_daily_token_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the daily token mart, with approximate distinct counts."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.fresh(spark)
    job = partial(
        marts.stream_daily_token_activity, lake, metadata=inputs.table("token_metadata")
    )
    replay_table(lake, inputs.table("block_feed"), "line_id", job)
    return marts.read_token_activity(lake)


def stream_reorg_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed with reorg handling and return transfers from the latest block versions."""
    lake = Lake.fresh(spark)
    lines = Inputs(spark, data_dir).table("block_feed")
    replay_table(lake, lines, "line_id", partial(reorgs.stream_reorg_rollback, lake))
    return reorgs.read_current_transfers(lake)
