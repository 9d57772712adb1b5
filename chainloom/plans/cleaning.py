"""Type casting and deduplication of raw rows.

Invalid values become null and never cause a row to be dropped. Other columns pass through.
Deduplication is scoped by the `within` columns: rows that differ in, say, run_id aren't duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chainloom.chain import TRANSFER_SIGNATURE
from chainloom.functions.events import decode_topic_address, has_failed, parse_topics
from chainloom.functions.quantities import to_decimal, to_long
from chainloom.functions.sql import with_column_no_pushdown, with_columns
from chainloom.operators.dedup import Key, deduplicate, deduplicate_and_filter
from chainloom.sources.schemas import LOGS, TRACES, TRANSACTIONS

IS_NATIVE_TRANSFER = f"(call_type = 'call' AND value > 0 AND NOT {has_failed('error')})"


def clean_blocks(blocks: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Cast blocks and deduplicate by hash; forked blocks with the same number are all kept."""
    typed = with_columns(
        blocks, gas_used=to_long("gas_used"), gas_limit=to_long("gas_limit")
    )
    return deduplicate(typed, Key(("hash",)), within=within)


def clean_transactions(
    transactions: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Cast transactions and deduplicate by hash."""
    typed = with_columns(
        transactions,
        value=to_decimal("value"),
        gas=to_long("gas"),
        gas_price=to_long("gas_price"),
    )
    return deduplicate(typed, TRANSACTIONS.key, within=within)


def cast_traces(traces: DataFrame) -> DataFrame:
    """Lowercase call_type and cast value to decimal; nulls become 0 and set `value_missing`."""
    typed = with_columns(
        traces, call_type="lower(call_type)", value=to_decimal("value")
    )
    return with_columns(
        typed, value="coalesce(value, 0)", value_missing="value IS NULL"
    )


def clean_traces(traces: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Cast traces and deduplicate to one row per call in a transaction, including failed calls."""
    return deduplicate(cast_traces(traces), TRACES.key, within=within)


def paying_traces(traces: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the cleaned traces that are native transfers: successful calls with a positive value."""
    return deduplicate_and_filter(
        cast_traces(traces), TRACES.key, IS_NATIVE_TRANSFER, within
    )


def decode_transfer_logs(logs: DataFrame) -> DataFrame:
    """Decode token, sender, recipient and value from logs whose first topic is the Transfer signature.

    NFT transfers share the signature. They have no value, and their fourth topic is `item_id`.
    """
    # Only parse topics that contain the signature or a Unicode escape that might encode it.
    candidates = logs.filter(
        rf"contains(topics, '{TRANSFER_SIGNATURE}') OR contains(topics, r'\u')"
    )
    return (
        with_column_no_pushdown(candidates, "words", parse_topics("topics"))
        .filter(f"get(words, 0) = '{TRANSFER_SIGNATURE}'")
        .selectExpr(
            "* EXCEPT (address, data, topics, words)",
            "lower(address) AS token_address",
            f"{decode_topic_address('get(words, 1)')} AS from_address",
            f"{decode_topic_address('get(words, 2)')} AS to_address",
            f"{to_decimal('data')} AS value",
            "IF(size(words) = 4, lower(words[3]), NULL) AS item_id",
        )
    )


def token_transfers(logs: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the first occurrence of each Transfer log, decoded beforehand to reduce shuffle size."""
    return deduplicate(decode_transfer_logs(logs), LOGS.key, within=within)
