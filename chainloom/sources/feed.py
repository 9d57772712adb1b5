"""Parse block feed lines into block messages and flatten them into raw table rows.

Input rows have `line_id` and `line` columns. `line_id` is only used as a sort key, so it may be a
number or a file position. All transformations are shuffle-free and support streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chainloom.chain import BlockRange
from chainloom.functions.json_text import (
    to_json_array,
    extract_json_objects,
    parse_strict_json,
)
from chainloom.functions.sql import with_column_no_pushdown, let
from chainloom.functions.times import header_time
from chainloom.functions.words import hex_amount_to_text
from chainloom.sources.schemas import (
    BLOCK_MESSAGE_SCHEMA,
    BLOCKS,
    LOGS,
    TRACES,
    TRANSACTIONS,
    RawTable,
)

_FIELDS_BY_TABLE = {
    BLOCKS: [
        "header.number",
        "header.timestamp",
        "header.hash",
        "header.gasUsed AS gas_used",
        "header.gasLimit AS gas_limit",
    ],
    TRANSACTIONS: [
        "item.hash",
        "block_number",
        "item.transactionIndex AS transaction_index",
        "item.`from` AS from_address",
        "item.`to` AS to_address",
        f"{hex_amount_to_text('item.value')} AS value",
        f"{hex_amount_to_text('item.gas')} AS gas",
        f"{hex_amount_to_text('item.gasPrice')} AS gas_price",
    ],
    TRACES: [
        "transaction_hash",
        "block_number",
        f"{to_json_array('item.traceAddress')} AS trace_address",
        "item.callType AS call_type",
        "item.error",
        "item.callFrom AS from_address",
        "item.callTo AS to_address",
        f"{hex_amount_to_text('item.callValue')} AS value",
    ],
    LOGS: [
        "transaction_hash",
        "block_number",
        "item.logIndex AS log_index",
        "item.address",
        "item.data",
        f"{to_json_array('item.topics')} AS topics",
    ],
}

_MESSAGE_ARRAY_SCHEMA = f"ARRAY<{BLOCK_MESSAGE_SCHEMA}>"


def _parse_line_sql(line: str) -> str:
    """Build SQL that parses a line into a message array, or null unless it is one valid JSON value.

    A regular line is parsed against the schema in a single pass. If that fails, its objects are
    parsed individually, which tolerates non-object values between the messages of an array.
    """
    is_array = rf"{line} RLIKE r'^\s*+\['"
    json_array = f"IF({is_array}, {line}, concat('[', {line}, ']'))"
    fallback = f"transform({extract_json_objects(json_array)}, one -> from_json(one, '{BLOCK_MESSAGE_SCHEMA}'))"
    parsed = (
        f"coalesce({parse_strict_json(json_array, _MESSAGE_ARRAY_SCHEMA)}, {fallback})"
    )
    return let(
        "found",
        parsed,
        f"IF({is_array} OR size(found) = 1, array_compact(found), NULL)",
    )


def parse_messages(lines: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return one row per top-level JSON object, or per object in a line's top-level array.

    Blank lines and lines with malformed JSON are dropped; see `find_rejected_lines`.
    """
    explode_expr = f"posexplode({_parse_line_sql('line')}) AS (message_index, message)"
    return lines.selectExpr("line_id", *carry, explode_expr).selectExpr(
        "* EXCEPT (message)",
        "message.header.number AS block_number",
        f"{header_time('message.header.timestamp')} AS block_timestamp",
        "message.*",
    )


def parse_messages_in_range(lines: DataFrame, block_range: BlockRange) -> DataFrame:
    """Parse the messages in a block range, preserving the order of `lines`.

    Lines with no block number in the range are filtered out before sorting or parsing, unless
    they contain a Unicode escape that could encode the field name.
    """
    if not block_range.is_everything:
        in_range = f"exists({_extract_block_numbers_sql('line')}, number -> {block_range.covers('number')})"
        lines = lines.filter(rf"{in_range} OR contains(line, r'\u')")
    return parse_messages(lines).filter(block_range.covers("block_number"))


def _extract_block_numbers_sql(line: str) -> str:
    matches = rf"""regexp_extract_all({line}, r'"number"\s*+:\s*+(-?\d++)')"""
    return f"transform({matches}, digits -> try_cast(digits AS BIGINT))"


def block_number_upper_bound_sql(line: str) -> str:
    """Build SQL for a line's block number upper bound, parsing only lines with Unicode escapes."""
    parsed_numbers = f"({_parse_line_sql(line)}).header.number"
    return rf"array_max(IF(contains({line}, r'\u'), {parsed_numbers}, {_extract_block_numbers_sql(line)}))"


def find_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return lines without a message, with a rejection reason: blank, malformed or no_message."""
    reason = r"""CASE
        WHEN line RLIKE r'^\s*+\z' THEN 'blank'
        WHEN message_count IS NULL THEN 'malformed'
        ELSE 'no_message'
    END"""
    return (
        with_column_no_pushdown(
            lines, "message_count", f"array_size({_parse_line_sql('line')})"
        )
        .filter("coalesce(message_count, 0) = 0")
        .selectExpr("line_id", f"{reason} AS reason", "line")
    )


def flatten_messages(
    messages: DataFrame, table: RawTable, carry: Sequence[str] = ()
) -> DataFrame:
    """Flatten messages into rows for one raw table, passing through the `carry` columns.

    `id` is the row's feed position: line_id, message_index and, except for blocks, item_index.
    """
    if table is BLOCKS:
        return messages.selectExpr(
            "struct(line_id, message_index) AS id", *carry, *_FIELDS_BY_TABLE[table]
        )
    if table is TRANSACTIONS:
        items = messages.selectExpr(
            "*", "posexplode(transactions) AS (item_index, item)"
        )
    else:
        items = _explode_with_transaction_hash(messages, table.name)
    id_expr = "struct(line_id, message_index, item_index) AS id"
    return items.selectExpr(id_expr, *carry, *_FIELDS_BY_TABLE[table])


def _explode_with_transaction_hash(messages: DataFrame, array_column: str) -> DataFrame:
    """Explode traces or logs, adding the hash of the last transaction with a matching index.

    Transactions are sorted once per message and looked up by binary search. Spark's map lookups
    are linear scans, so using a map would be quadratic in the block size.
    """
    sorted_transactions = """sort_array(transform(
        filter(transactions, entry -> entry.transactionIndex IS NOT NULL),
        (entry, place) -> struct(entry.transactionIndex, place, entry.hash)))"""
    transaction_hash = """aggregate(
        steps,
        -1,
        (found, step) -> found
            + IF(get(by_index, found + step).transactionIndex <= item.transactionIndex, step, 0),
        found -> IF(
            get(by_index, found).transactionIndex = item.transactionIndex,
            by_index[found].hash,
            NULL))"""
    item_struct = f"struct(place AS item_index, item AS item, {transaction_hash} AS transaction_hash)"
    return messages.selectExpr(
        "*",
        f"{sorted_transactions} AS by_index",
        "transform(sequence(length(bin(size(transactions))) - 1, 0), bit -> 1 << bit) AS steps",
    ).selectExpr(
        "*", f"inline(transform({array_column}, (item, place) -> {item_struct}))"
    )
