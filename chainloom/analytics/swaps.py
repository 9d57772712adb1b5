"""Swap detection and token prices derived from swaps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chainloom.chain import NATIVE_ASSET, NATIVE_DECIMALS
from chainloom.functions.quantities import to_whole_units
from chainloom.functions.sql import exact_sum, aliased_columns
from chainloom.operators.joins import lookup
from chainloom.plans.ledger import (
    IS_ASSET_TRANSFER,
    join_timestamped_blocks,
    with_asset_units,
)


def token_swaps(transactions: DataFrame, transfers: DataFrame) -> DataFrame:
    """Find transactions whose sender, net, sold exactly one asset and bought exactly one."""
    traders = transactions.selectExpr(
        "hash AS transaction_hash", "block_number", "lower(from_address) AS trader"
    )
    asset_transfers = transfers.filter(IS_ASSET_TRANSFER).drop("block_number")
    trade_keys = ("transaction_hash", "block_number", "trader")
    sold_filter = "FILTER (WHERE sent > received)"
    bought_filter = "FILTER (WHERE received > sent)"
    return (
        lookup(asset_transfers, traders, ["transaction_hash"], "inner")
        .filter("trader IN (from_address, to_address)")
        .groupBy(*trade_keys, "asset")
        .agg(
            *aliased_columns(
                received=exact_sum("value", "to_address = trader"),
                sent=exact_sum("value", "from_address = trader"),
            )
        )
        .groupBy(*trade_keys)
        .agg(
            *aliased_columns(
                sold_asset=f"max(asset) {sold_filter}",
                sold_amount=f"max(sent - received) {sold_filter}",
                bought_asset=f"max(asset) {bought_filter}",
                bought_amount=f"max(received - sent) {bought_filter}",
                is_swap=f"count(*) {sold_filter} = 1 AND count(*) {bought_filter} = 1 "
                "AND count(received, sent) = count(*)",
            )
        )
        .filter("is_swap")
        .drop("is_swap")
    )


def daily_swap_prices(
    swaps: DataFrame, blocks: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Compute daily prices in native coin per whole token from swaps against the native coin.

    `average_price` is volume-weighted (VWAP). Prices are null for tokens with unknown decimals.
    """
    is_token_buy = f"sold_asset = '{NATIVE_ASSET}'"
    native_swaps = swaps.filter(
        f"'{NATIVE_ASSET}' IN (sold_asset, bought_asset)"
    ).selectExpr(
        "block_number",
        f"IF({is_token_buy}, bought_asset, sold_asset) AS asset",
        f"double(IF({is_token_buy}, bought_amount, sold_amount)) AS amount",
        f"IF({is_token_buy}, sold_amount, bought_amount) AS cost",
        f"{to_whole_units('cost', str(NATIVE_DECIMALS))} AS coins",
    )
    daily_prices = (
        join_timestamped_blocks(native_swaps, blocks)
        .groupBy("activity_date", "asset")
        .agg(
            *aliased_columns(
                swap_count="count(*)",
                coin_volume="sum(coins)",
                average="sum(coins) / sum(amount)",
                lowest="min(coins / amount)",
                highest="max(coins / amount)",
            )
        )
    )
    price_cols = ("average", "lowest", "highest")
    return with_asset_units(daily_prices, metadata).selectExpr(
        "activity_date",
        "asset AS token_address",
        "symbol",
        "swap_count",
        "coin_volume",
        *(f"{column} * pow(10D, decimals) AS {column}_price" for column in price_cols),
    )
