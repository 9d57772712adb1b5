"""Audits of the raw tables, the feed and the token metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainloom.plans.ledger import Ledger
from chainloom.quality import audits, completeness, consistency
from chainloom.sources.inputs import Inputs
from chainloom.sources.schemas import BLOCKS, LOGS, RAW_TABLES, TRACES, TRANSACTIONS


def schema_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns in each raw table's files with their null counts."""
    inputs = Inputs(spark, data_dir)
    table_names = [f"raw_{table.name}" for table in RAW_TABLES]
    return audits.schema_audit(spark, {name: inputs.path(name) for name in table_names})


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incomplete, duplicate and conflicting keys in each raw table."""
    return audits.key_uniqueness(Inputs(spark, data_dir).all_raw())


def quantity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the formats of raw numeric values and count the values lost in conversion."""
    return audits.quantity_audit(Inputs(spark, data_dir).all_raw())


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find blocks to re-extract because rows are missing their parent block or transaction."""
    ledger = Ledger.read(spark, data_dir)
    return consistency.orphan_rows(
        ledger.blocks, ledger.transactions, ledger.traces, ledger.logs
    )


def competing_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find block numbers with multiple hashes due to a chain reorg."""
    inputs = Inputs(spark, data_dir)
    return consistency.competing_blocks(inputs.raw(BLOCKS), inputs.raw(TRANSACTIONS))


def native_transfer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain, per day, why fct_native_transfers has more native transfers than fact_transfers."""
    ledger = Ledger.read(spark, data_dir)
    return consistency.native_transfer_reconciliation(ledger.traces, ledger.blocks)


def superseded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find blocks whose landed rows come from a version superseded by a chain reorg."""
    inputs = Inputs(spark, data_dir)
    landed_rows = {
        table: inputs.landed(table.name) for table in (TRANSACTIONS, TRACES, LOGS)
    }
    return consistency.superseded_rows(inputs.raw(BLOCKS), landed_rows)


def top_call_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions with a missing or mismatched top-level call trace."""
    ledger = Ledger.read(spark, data_dir)
    return consistency.top_call_mismatches(ledger.transactions, ledger.traces)


def token_metadata_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored token metadata fields that differ from the latest contract call results."""
    inputs = Inputs(spark, data_dir)
    metadata = inputs.table("token_metadata")
    metadata_calls = inputs.table("metadata_calls")
    return consistency.token_metadata_drift(metadata, metadata_calls)


def extraction_run_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each extraction run's coverage of its requested block range."""
    inputs = Inputs(spark, data_dir)
    return completeness.extraction_run_coverage(
        inputs.table("extract_runs"), inputs.all_raw()
    )


def log_index_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find blocks with gaps in their log indexes."""
    return completeness.log_index_gaps(Inputs(spark, data_dir).raw(LOGS))


def feed_delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, competing, duplicate and late block messages per day."""
    return completeness.feed_delivery_health(
        Inputs(spark, data_dir).table("block_feed")
    )
