"""Holdings reports: balances, balance history, top holders, token supply and NFT ownership.

Sums are exact and overflow to null at 10^38. Balances can be negative if the history is incomplete.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chainloom.chain import ZERO_ADDRESS
from chainloom.execution import checkpointed
from chainloom.functions.quantities import to_whole_units
from chainloom.functions.sql import exact_sum, aliased_columns
from chainloom.operators.joins import lookup
from chainloom.operators.ordering import top_n_per_group
from chainloom.plans.ledger import (
    HAS_PARTIES,
    join_timestamped_blocks,
    explode_transfer_legs,
)

IS_HOLDER = f"holder != '{ZERO_ADDRESS}'"
_VOLUME_OVERFLOWS = "count(received) < count(*) OR try_sum(received) IS NULL"
# Aggregate expressions over an address's transfer legs; self-transfers are counted once.
_TOTALS = {
    "received": exact_sum("value", "NOT outgoing"),
    "sent": exact_sum("value", "outgoing"),
    "transfer_count": "count_if(outgoing OR NOT address <=> counterparty)",
    "last_block": "max(block_number)",
}


def holder_totals(
    transfers: DataFrame, extra_group_cols: Sequence[str] = ()
) -> DataFrame:
    """Sum the amounts received and sent per token and address, including the zero address."""
    token_transfers = transfers.filter(
        f"value > 0 AND token_address IS NOT NULL AND {HAS_PARTIES}"
    )
    grouped_legs = explode_transfer_legs(token_transfers).groupBy(
        "token_address", *aliased_columns(holder="address"), *extra_group_cols
    )
    return grouped_legs.agg(*aliased_columns(**_TOTALS))


def token_balances(transfers: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return the net balance per token and holder, in base units and in whole tokens."""
    totals = holder_totals(transfers).filter(IS_HOLDER)
    return lookup(totals, metadata, ["token_address"]).selectExpr(
        "token_address",
        "holder",
        "received",
        "sent",
        "received - sent AS balance",
        f"{to_whole_units('balance', 'decimals')} AS balance_normalized",
    )


def native_net_flows(native_transfers: DataFrame) -> DataFrame:
    """Return the native coin inflow, outflow and net flow per address, excluding fees.

    A transfer with one null address still counts toward the other address.
    """
    totals = (
        explode_transfer_legs(native_transfers)
        .filter("address IS NOT NULL")
        .groupBy("address")
        .agg(*aliased_columns(**_TOTALS))
    )
    return totals.selectExpr(
        "address",
        "received",
        "sent",
        "received - sent AS net_flow",
        "transfer_count",
        "last_block",
    )


def daily_balance_history(transfers: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return each holder's closing balance per day with transfers, valid until `next_date`.

    Tokens whose total volume reaches 10^38 are excluded. Transfers are pre-aggregated so that each
    window partition holds one row per day.
    """
    totals = holder_totals(
        join_timestamped_blocks(transfers, blocks), ["activity_date"]
    )
    daily_totals = checkpointed(totals.drop("transfer_count", "last_block"))
    overflow_flags = daily_totals.groupBy("token_address").agg(
        *aliased_columns(overflows=_VOLUME_OVERFLOWS)
    )
    holder_window = "(PARTITION BY token_address, holder ORDER BY activity_date)"
    return (
        lookup(
            daily_totals.filter(IS_HOLDER),
            overflow_flags.filter("overflows"),
            ["token_address"],
            "left_anti",
        )
        .selectExpr(
            "token_address", "holder", "activity_date", "received - sent AS net_change"
        )
        .selectExpr(
            "*",
            f"sum(net_change) OVER {holder_window} AS closing_balance",
            f"lead(activity_date) OVER {holder_window} AS next_date",
        )
    )


def daily_token_holders(balance_history: DataFrame) -> DataFrame:
    """Derive each token's holder count per day with transfers from the balance history."""
    had_balance = "closing_balance > net_change"
    has_balance = "closing_balance > 0"
    cumulative_window = "OVER (PARTITION BY token_address ORDER BY activity_date)"
    return (
        balance_history.groupBy("token_address", "activity_date")
        .agg(
            *aliased_columns(
                holders_gained=f"count_if({has_balance} AND NOT {had_balance})",
                holders_lost=f"count_if({had_balance} AND NOT {has_balance})",
            )
        )
        .selectExpr(
            "*",
            f"sum(holders_gained - holders_lost) {cumulative_window} AS holder_count",
        )
    )


def top_token_holders(transfers: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each token's largest holders and their share of all positive balances.

    Tokens whose total volume reaches 10^38 are excluded.
    """
    balances = checkpointed(
        holder_totals(transfers).selectExpr(
            "token_address",
            "holder",
            "received",
            f"IF({IS_HOLDER} AND received > sent, received - sent, NULL) AS balance",
        )
    )
    token_stats = balances.groupBy("token_address").agg(
        *aliased_columns(
            overflows=_VOLUME_OVERFLOWS,
            held="try_sum(balance)",
            holder_count="count(balance)",
        )
    )
    holders = balances.filter("balance IS NOT NULL")
    top_holders = top_n_per_group(
        holders, ["token_address"], "balance DESC, holder", top_n, "holder_rank"
    )
    return top_holders.join(
        token_stats.filter("NOT overflows"), "token_address"
    ).selectExpr(
        "token_address",
        "holder_rank",
        "holder",
        "balance",
        "double(balance) / double(held) AS share",
        "holder_count",
    )


def derived_token_supply(transfers: DataFrame, metadata: DataFrame) -> DataFrame:
    """Sum mints and burns per token in `metadata`, and derive any unreported supply from them."""
    is_mint = f"from_address = '{ZERO_ADDRESS}'"
    is_burn = f"to_address = '{ZERO_ADDRESS}'"
    mint_burn_totals = (
        transfers.filter(f"value > 0 AND ({is_mint} OR {is_burn})")
        .groupBy("token_address")
        .agg(
            *aliased_columns(
                mints=exact_sum("value", is_mint),
                burns=exact_sum("value", is_burn),
                moved="true",
            )
        )
    )
    derived_supply = (
        "IF(minted > 0 AND minted >= burned, CAST(minted - burned AS STRING), NULL)"
    )
    return metadata.join(mint_burn_totals, "token_address", "left").selectExpr(
        "token_address",
        "IF(moved, mints, 0) AS minted",
        "IF(moved, burns, 0) AS burned",
        f"coalesce(total_supply, {derived_supply}) AS total_supply",
        "IF(total_supply IS NULL, 'derived', 'onchain') AS supply_source",
    )


def nft_current_owners(transfers: DataFrame) -> DataFrame:
    """Return each NFT's current owner, based on its latest transfer in chain order."""
    return (
        transfers.dropna(
            subset=["token_address", "item_id", "block_number", "log_index"]
        )
        .filter(HAS_PARTIES)
        .groupBy("token_address", "item_id")
        .agg(
            *aliased_columns(
                owner="max_by(to_address, struct(block_number, log_index, id))",
                burned=f"owner = '{ZERO_ADDRESS}'",
                first_block="min(block_number)",
                last_block="max(block_number)",
                transfer_count="count(*)",
            )
        )
    )
