"""Analytics models: staging views, fact tables, the token dimension and the daily marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainloom.jobs import extraction, scheduled
from chainloom.jobs.incremental import IncrementalTokenActivity
from chainloom.jobs.metadata import load_token_table
from chainloom.jobs.models import build_models, build_model_report
from chainloom.quality.comparisons import diff_models
from chainloom.sources.inputs import Inputs
from chainloom.sources.schemas import BLOCKS, LOGS
from chainloom.storage.lake import Lake
from chainloom.streaming.batches import estimate_replay_batches, build_range_predicates


def _build_model(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return build_models(Lake.fresh(spark), Inputs(spark, data_dir).landed, [name])[name]


def stg_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the blocks staging view, with one row per block number."""
    return _build_model(spark, data_dir, "stg_blocks")


def stg_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the transactions staging view, with one row per hash."""
    return _build_model(spark, data_dir, "stg_transactions")


def stg_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the traces staging view, with one row per call."""
    return _build_model(spark, data_dir, "stg_traces")


def stg_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the logs staging view, with one row per event."""
    return _build_model(spark, data_dir, "stg_logs")


def stg_token_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the token metadata staging view."""
    return _build_model(spark, data_dir, "stg_token_metadata")


def int_native_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traces with native coin value, before block timestamps are joined."""
    return _build_model(spark, data_dir, "int_native_transfers")


def int_token_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Transfer logs with parties and token metadata, before block timestamps are joined."""
    return _build_model(spark, data_dir, "int_token_transfers")


def dim_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the dimension table of all known tokens."""
    return _build_model(spark, data_dir, "dim_tokens")


def fct_native_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize traces with native coin value, including failed ones, with block timestamps."""
    return _build_model(spark, data_dir, "fct_native_transfers")


def fct_token_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize every Transfer log with its raw amount, token metadata and block timestamp."""
    return _build_model(spark, data_dir, "fct_token_transfers")


def mart_daily_network_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize daily metrics for blocks, transactions, senders and offered gas."""
    return _build_model(spark, data_dir, "mart_daily_network_activity")


def mart_daily_token_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize daily transaction, sender and receiver counts per token."""
    return _build_model(spark, data_dir, "mart_daily_token_activity")


def run_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all models in dependency order and return their row counts."""
    return build_model_report(
        build_models(Lake.fresh(spark), Inputs(spark, data_dir).landed)
    )


def _create_landed_lake(inputs: Inputs) -> Lake:
    lake = Lake.fresh(inputs.spark)
    extraction.bootstrap_landing(lake, inputs.all_raw())
    lake.token_table.write("initial", inputs.table("token_metadata"))
    return lake


def publish_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the models before and after landing the feed, and count the changes per day."""
    inputs = Inputs(spark, data_dir)
    lake = _create_landed_lake(inputs)
    baseline_models = build_models(lake)
    extraction.extract_to_landing(lake, inputs.table("block_feed"))
    load_token_table(lake, inputs.table("metadata_calls"), lake.landing(LOGS).read())
    return diff_models(baseline_models, build_models(lake))


def scheduled_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the new blocks, fetch missing tokens, rebuild all models and return the token mart."""
    inputs = Inputs(spark, data_dir)
    lake = _create_landed_lake(inputs)
    lake.marks.record_runs(inputs.table("extract_runs"))
    refreshed_models = scheduled.scheduled_model_refresh(
        lake, inputs.table("block_feed"), inputs.table("metadata_calls")
    )
    return refreshed_models["mart_daily_token_activity"]


def incremental_daily_token_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the runs in batches, updating the affected days of the token mart after each batch."""
    inputs = Inputs(spark, data_dir)
    activity = IncrementalTokenActivity(Lake.fresh(spark))
    blocks = inputs.raw(BLOCKS)
    logs = inputs.raw(LOGS)
    metadata = inputs.table("token_metadata")
    for predicate in build_range_predicates(
        logs, "run_id", estimate_replay_batches(logs)
    ):
        activity.update(blocks.filter(predicate), logs.filter(predicate), metadata)
    return activity.mart.read()
