"""Exact reports on holdings, activity, calls and the address graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainloom.analytics import activity, calls, holdings, network, swaps
from chainloom.plans.ledger import Ledger
from chainloom.sources.inputs import Inputs


def token_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the net balance per holder and token."""
    metadata = Inputs(spark, data_dir).table("token_metadata")
    return holdings.token_balances(
        Ledger.read(spark, data_dir).token_transfers, metadata
    )


def daily_balance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each holder's closing balance for each day with transfer activity."""
    ledger = Ledger.read(spark, data_dir)
    return holdings.daily_balance_history(ledger.token_transfers, ledger.blocks)


def daily_token_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each token's holders at the end of each day with transfer activity."""
    return holdings.daily_token_holders(daily_balance_history(spark, data_dir))


def native_net_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute native coin inflows and outflows per address from settled transfers."""
    return holdings.native_net_flows(settled_native_transfers(spark, data_dir))


def top_token_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest holders of each token."""
    return holdings.top_token_holders(Ledger.read(spark, data_dir).token_transfers)


def derived_token_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known token's supply, using mints and burns if its contract reported none."""
    metadata = Inputs(spark, data_dir).table("token_metadata")
    return holdings.derived_token_supply(
        Ledger.read(spark, data_dir).token_transfers, metadata
    )


def nft_current_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current owner of each NFT."""
    return holdings.nft_current_owners(Ledger.read(spark, data_dir).token_transfers)


def daily_asset_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's decimal-adjusted daily volume, ranked by transfer count."""
    ledger = Ledger.read(spark, data_dir)
    metadata = Inputs(spark, data_dir).table("token_metadata")
    return activity.daily_asset_volume(ledger.transfers, ledger.blocks, metadata)


def address_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each address's transfers, counterparties, tokens and active days."""
    ledger = Ledger.read(spark, data_dir)
    return activity.address_activity_profile(ledger.transfers, ledger.blocks)


def weekly_sender_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for weekly cohorts of new senders."""
    ledger = Ledger.read(spark, data_dir)
    return activity.weekly_sender_retention(ledger.transactions, ledger.blocks)


def rolling_active_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct senders over rolling 1-, 7- and 30-day windows, and new senders per day."""
    ledger = Ledger.read(spark, data_dir)
    return activity.rolling_active_senders(ledger.transactions, ledger.blocks)


def daily_gas_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily gas price percentiles and block utilization."""
    ledger = Ledger.read(spark, data_dir)
    return activity.daily_gas_market(ledger.transactions, ledger.blocks)


def settled_native_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return native transfers that were not reverted by a failed ancestor call."""
    return calls.settled_native_transfers(Ledger.read(spark, data_dir).traces)


def transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's outcome with its call, log and transfer counts."""
    ledger = Ledger.read(spark, data_dir)
    logs = Inputs(spark, data_dir).table("raw_logs")
    return calls.transaction_summary(ledger.transactions, ledger.traces, logs)


def token_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions in which the sender swapped one asset for another."""
    ledger = Ledger.read(spark, data_dir)
    return swaps.token_swaps(ledger.transactions, ledger.transfers)


def daily_swap_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each token's daily price in native coin from swaps between the two."""
    ledger = Ledger.read(spark, data_dir)
    metadata = Inputs(spark, data_dir).table("token_metadata")
    return swaps.daily_swap_prices(
        token_swaps(spark, data_dir), ledger.blocks, metadata
    )


def event_signature_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event signature's frequency and the contract that emits it most often."""
    return calls.event_signature_usage(Ledger.read(spark, data_dir).logs)


def contract_call_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure rate and most common error for each called address."""
    return calls.contract_call_failures(Ledger.read(spark, data_dir).traces)


def address_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of addresses in the native transfer graph."""
    return network.address_components(Ledger.read(spark, data_dir).native_transfers)


def address_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each address's PageRank in the graph of all transfers."""
    return network.address_pagerank(Ledger.read(spark, data_dir).transfers)


def fund_tracing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace possible native coin flows from watchlisted addresses, up to six hops."""
    labels = Inputs(spark, data_dir).table("address_labels")
    return network.fund_tracing(Ledger.read(spark, data_dir).native_transfers, labels)
