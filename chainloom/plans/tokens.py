"""Finding tokens with missing metadata and decoding their contract call results."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chainloom.functions.answers import (
    decode_decimals,
    decode_total_supply,
    decode_abi_string,
    payload,
)
from chainloom.functions.events import has_transfer_prefix
from chainloom.functions.sql import aliased_columns
from chainloom.functions.words import first_word, shift_decimal_point, word_to_text
from chainloom.operators.joins import lookup
from chainloom.plans.cleaning import token_transfers

# The contract calls that return token metadata, and the fallback if the decimals call fails.
_METADATA_CALLS = ("name", "symbol", "decimals", "totalSupply")
DEFAULT_DECIMALS = 18


def filter_transfer_logs(logs: DataFrame) -> DataFrame:
    """Keep logs whose topics start with the Transfer signature; rename address to token_address."""
    return logs.filter(has_transfer_prefix("topics")).withColumnRenamed(
        "address", "token_address"
    )


def filter_unknown_tokens(df: DataFrame, metadata: DataFrame) -> DataFrame:
    """Keep rows whose token_address, which must be lowercase, isn't in `metadata` in any casing."""
    known_tokens = metadata.selectExpr("lower(token_address) AS token_address")
    return lookup(df, known_tokens, ["token_address"], "left_anti")


def find_missing_tokens(
    observed_tokens: DataFrame, metadata: DataFrame, requests: DataFrame | None = None
) -> DataFrame:
    """Return one row per token that was observed in a block or requested but has no metadata."""
    candidates = observed_tokens.selectExpr(
        "token_address", "false AS requested", "block_number"
    )
    if requests is not None:
        candidates = candidates.union(
            requests.selectExpr("token_address", "true", "NULL")
        )
    tokens = (
        candidates.filter("token_address != ''")
        .groupBy(*aliased_columns(token_address="lower(token_address)"))
        .agg(
            *aliased_columns(
                requested="bool_or(requested)",
                in_logs="bool_or(NOT requested)",
                first_block="min(block_number)",
            )
        )
    )
    return filter_unknown_tokens(tokens, metadata)


def decode_token_metadata(
    calls: DataFrame,
    tokens: DataFrame | None = None,
    default_decimals: int | None = DEFAULT_DECIMALS,
) -> DataFrame:
    """Decode the latest call results into one metadata row per token, limited to `tokens` if given.

    A failed or missing call leaves its field null; decimals falls back to `default_decimals`.
    """
    calls = calls.selectExpr(
        "lower(token_address) AS token_address", "* EXCEPT (token_address)"
    )
    if tokens is not None:
        calls = lookup(
            calls, tokens.select("token_address"), ["token_address"], "left_semi"
        )
    latest_result = "max_by(IF(success, return_data, NULL), call_id)"
    fallback_decimals = "NULL" if default_decimals is None else default_decimals
    return (
        calls.groupBy("token_address")
        .agg(
            *aliased_columns(
                **{
                    call: f"{latest_result} FILTER (WHERE call_name = '{call}')"
                    for call in _METADATA_CALLS
                }
            )
        )
        .selectExpr(
            "token_address",
            "decimals IS NULL AS no_decimals",
            *(f"{payload(call)} AS {call}" for call in _METADATA_CALLS),
        )
        .selectExpr(
            "token_address",
            f"{decode_abi_string('name')} AS token_name",
            f"{decode_abi_string('symbol')} AS symbol",
            f"IF(no_decimals, {fallback_decimals}, {decode_decimals('decimals')}) AS decimals",
            f"{decode_total_supply('totalSupply')} AS total_supply",
            "IF(totalSupply IS NULL, 'derived', 'onchain') AS supply_source",
        )
    )


def exact_transfer_amounts(logs: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return each token transfer's exact amount as a string, even if it overflows 38 digits."""
    word = rf"IF(data RLIKE r'^0x[0-9a-fA-F]++\z', {first_word('substr(data, 3, 64)')}, NULL)"
    amount_expr = f"coalesce(CAST(value AS STRING), {word_to_text('word')})"
    amounts = token_transfers(logs.selectExpr("*", f"{word} AS word")).selectExpr(
        "id AS log_id",
        "token_address",
        f"IF(word IS NULL, NULL, {amount_expr}) AS amount_text",
    )
    units_expr = shift_decimal_point("amount_text", "decimals")
    return lookup(amounts, metadata, ["token_address"]).selectExpr(
        *amounts.columns,
        "length(amount_text) > 38 AS overflows",
        f"IF(decimals BETWEEN 0 AND 255, {units_expr}, NULL) AS units_text",
    )
