"""Queries for the staged pipeline and its intermediate tables, from raw rows to transfer facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainloom.jobs import scheduled, stages
from chainloom.jobs.models import build_models
from chainloom.jobs.run_ledger import run_with_ledger
from chainloom.jobs.warehouse import with_completeness
from chainloom.plans import cleaning, transfers
from chainloom.plans.ledger import Ledger
from chainloom.quality.checks import FACT_CHECKS, build_check_report
from chainloom.quality.comparisons import reconcile_token_facts
from chainloom.sources.inputs import Inputs
from chainloom.sources.schemas import BLOCKS, TRACES, TRANSACTIONS
from chainloom.storage.lake import Lake


def clean_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed blocks, deduplicated by hash."""
    return cleaning.clean_blocks(Inputs(spark, data_dir).raw(BLOCKS)).selectExpr(
        *BLOCKS.columns
    )


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed transactions, deduplicated by hash, with amounts exact to 38 digits."""
    return Ledger.read(spark, data_dir).transactions.selectExpr(*TRANSACTIONS.columns)


def clean_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed traces, deduplicated to one row per call."""
    return Ledger.read(spark, data_dir).traces.selectExpr(*TRACES.columns)


def erc20_transfers_from_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode token transfers from Transfer logs."""
    return Ledger.read(spark, data_dir).token_transfers.drop("id", "run_id", "item_id")


def clean_raw_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned tables for every run and count the retained rows."""
    return stages.clean_stage(
        Lake.fresh(spark), Inputs(spark, data_dir).all_raw(required=False)
    )


def _create_lake_with_token_file(inputs: Inputs) -> Lake:
    lake = Lake.fresh(inputs.spark)
    lake.token_file.write(inputs.table("token_metadata"))
    return lake


def enrich_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token transfers enriched with token metadata and decimal-adjusted amounts."""
    lake = _create_lake_with_token_file(Inputs(spark, data_dir))
    stages.enrich_stage(lake, Ledger.read(spark, data_dir).token_transfers)
    return lake.enriched_transfers.read().drop("id", "run_id")


def internal_eth_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful calls that transfer native coin."""
    return transfers.internal_transfers(Ledger.read(spark, data_dir).paying_traces)


def _build_enriched_transfers(inputs: Inputs) -> DataFrame:
    token_transfers = Ledger(inputs.raw).token_transfers
    return transfers.enrich_transfers(token_transfers, inputs.table("token_metadata"))


def _build_unified_transfers(inputs: Inputs) -> DataFrame:
    return transfers.unify_transfers(
        Ledger(inputs.raw).paying_traces, _build_enriched_transfers(inputs)
    )


def erc20_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enriched token transfers prepared for the unified table."""
    return transfers.erc20_transfers(_build_enriched_transfers(Inputs(spark, data_dir)))


def unified_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write native and token transfers to a single table."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.fresh(spark)
    stages.unify_stage(
        lake, Ledger(inputs.raw).paying_traces, _build_enriched_transfers(inputs)
    )
    return lake.unified_transfers.read().drop("run_id")


def dim_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its block timestamp and gas efficiency."""
    blocks = Inputs(spark, data_dir).raw(BLOCKS)
    return transfers.dim_transactions(clean_transactions(spark, data_dir), blocks)


def fact_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all native and token transfers with their block timestamps."""
    inputs = Inputs(spark, data_dir)
    return transfers.fact_transfers(
        _build_unified_transfers(inputs), inputs.raw(BLOCKS)
    )


def validate_fact_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transfer facts that fail each data quality check."""
    return build_check_report(
        _build_unified_transfers(Inputs(spark, data_dir)), FACT_CHECKS
    )


def materialize_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and load every extraction run, and report each run's status."""
    inputs = Inputs(spark, data_dir)
    raw = inputs.all_raw()
    runs = with_completeness(inputs.table("extract_runs"), raw)
    load_result = stages.run_stages(
        Lake.fresh(spark), raw, runs, inputs.table("token_metadata")
    )
    return load_result.report.drop("first_block", "last_block", "checked_at")


def run_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process every extraction run through all stages and return the transfer fact table."""
    inputs = Inputs(spark, data_dir)
    lake = _create_lake_with_token_file(inputs)
    raw = inputs.all_raw()
    runs = with_completeness(inputs.table("extract_runs"), raw)
    stages.run_stages(lake, raw, runs, lake.token_file.read(required=True))
    return lake.fact_transfers.read()


def warehouse_run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each extraction run with any missing token metadata and report fact table changes."""
    inputs = Inputs(spark, data_dir)
    lake = _create_lake_with_token_file(inputs)
    raw = inputs.all_raw()
    runs = with_completeness(inputs.table("extract_runs"), raw)
    load_result = run_with_ledger(lake, raw, runs, inputs.table("metadata_calls"))
    return load_result.report.drop("checked_at")


def reconcile_warehouses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find blocks whose token facts differ between the staged warehouse and the landing models."""
    inputs = Inputs(spark, data_dir)
    lake, raw = Lake.fresh(spark), inputs.all_raw()
    runs = with_completeness(inputs.table("extract_runs"), raw)
    report = stages.run_stages(lake, raw, runs, inputs.table("token_metadata")).report
    (modelled,) = build_models(lake, inputs.landed, ["fct_token_transfers"]).values()
    return reconcile_token_facts(lake.fact_transfers.read(), modelled, report)


def scheduled_range_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into the warehouse from the main job's watermark and return the fact table."""
    inputs = Inputs(spark, data_dir)
    lake = _create_lake_with_token_file(inputs)
    lake.marks.record_runs(inputs.table("extract_runs"))
    scheduled.scheduled_range_load(
        lake, inputs.table("block_feed"), inputs.table("metadata_calls")
    )
    return lake.fact_transfers.read().withColumnRenamed("run_id", "range_start")
