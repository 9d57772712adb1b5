"""Reports based on approximate aggregations or machine learning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainloom.analytics import estimates
from chainloom.learning import anomalies, gas_prices, segments, spam
from chainloom.plans.ledger import Ledger, with_block_columns
from chainloom.plans.models import with_parties
from chainloom.plans.tokens import filter_transfer_logs
from chainloom.sources.inputs import Inputs
from chainloom.storage.lake import Lake


def approx_daily_token_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily token mart with approximate distinct counts."""
    ledger = Ledger.read(spark, data_dir)
    metadata = Inputs(spark, data_dir).table("token_metadata")
    transfers = with_parties(filter_transfer_logs(ledger.logs_with_transfer_prefix))
    return estimates.approx_daily_token_activity(
        with_block_columns(transfers, ledger.blocks), metadata
    )


def approx_active_address_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches of active addresses and merge them into weekly and overall rollups."""
    ledger = Ledger.read(spark, data_dir)
    sketches = estimates.daily_address_sketches(ledger.transfers, ledger.blocks)
    stored_sketches = Lake.fresh(spark).replace_table(
        "summaries/daily_addresses", sketches
    )
    return estimates.active_address_rollup(stored_sketches)


def approx_transfer_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate transfer amount quantiles for each asset."""
    return estimates.approx_transfer_quantiles(Ledger.read(spark, data_dir).transfers)


def approx_heavy_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: addresses that receive about 0.2% or more of all transfers."""
    return estimates.approx_heavy_receivers(Ledger.read(spark, data_dir).transfers)


def spam_token_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a spam classifier on labelled tokens and score every transferred token."""
    inputs = Inputs(spark, data_dir)
    return spam.spam_scores(
        Ledger(inputs.raw).token_transfers,
        inputs.table("token_metadata"),
        inputs.table("address_labels"),
    )


def address_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster addresses into eight segments and return each address's activity and segment."""
    return segments.address_segments(Ledger.read(spark, data_dir).transfers)


def gas_price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted hourly median gas prices for the last week."""
    ledger = Ledger.read(spark, data_dir)
    return gas_prices.gas_price_forecast(ledger.transactions, ledger.blocks)


def transfer_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each transfer amount is for its sender and asset."""
    ledger = Ledger.read(spark, data_dir)
    metadata = Inputs(spark, data_dir).table("token_metadata")
    return anomalies.transfer_anomaly_scores(ledger.transfers, ledger.blocks, metadata)
