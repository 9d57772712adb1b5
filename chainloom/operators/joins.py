"""Joins between a large table and a lookup table that handle any table size and key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.functions.sql import aliased_columns

# Size limit for broadcasting a batch's keys, and the history size up to which prefiltering is skipped.
BROADCAST_KEY_BYTES = 128 * 2**20
SMALL_HISTORY_BYTES = 64 * 2**20
# Size limit for broadcasting a lookup table.
BROADCAST_TABLE_BYTES = 128 * 2**20
_BYTES_PER_HASHED_ROW = 64
_FIXED_WIDTH_TYPES = ("int", "bigint", "date", "timestamp")


def lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows`, whose keys may be skewed, with a lookup `table` that has few rows per key.

    No join hint is used: Spark broadcasts `table` if it is under the session's threshold and
    shuffles otherwise. Adaptive query execution then splits skewed partitions, but only if the
    join's shuffles aren't shared with an upstream or downstream operator. Adding a hash of the key
    to the join keys guarantees that. Keys of different types are cast to a common type for hashing.
    """
    key_exprs = list(on)
    key_dfs = [df.selectExpr(*on) for df in (rows, table)]
    if key_dfs[0].dtypes != key_dfs[1].dtypes:
        key_exprs = [
            f"CAST({key} AS {dtype})" for key, dtype in DataFrame.union(*key_dfs).dtypes
        ]
    key_hash = f"xxhash64({', '.join(key_exprs)}) AS _key_hash"
    left = rows.selectExpr("*", key_hash)
    right = table.selectExpr("*", key_hash)
    return left.join(right, ["_key_hash", *on], how).drop("_key_hash")


def lookup_in_place(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Left or inner join with a narrow `table`, broadcasting it to avoid shuffling wide `rows`.

    The size of `table` is estimated eagerly, so select only the required columns first. If it
    exceeds the broadcast limit, this falls back to a plain `lookup`.
    """
    has_bigint_key = (
        rows.select(*on).dtypes == table.select(*on).dtypes == [(on[0], "bigint")]
    )
    if has_bigint_key and all(dtype in _FIXED_WIDTH_TYPES for _, dtype in table.dtypes):
        return _lookup_in_pages(rows, table, on[0], how)
    # A hash table stores each key twice: once as the key and once within its row.
    can_broadcast = (
        _estimate_hash_table_bytes(table, [*on, *table.columns])
        <= BROADCAST_TABLE_BYTES
    )
    return lookup(rows, F.broadcast(table) if can_broadcast else table, on, how)


def _lookup_in_pages(
    rows: DataFrame, table: DataFrame, number: str, how: str
) -> DataFrame:
    """Broadcast join with up to 64 adjacent keys packed per row of arrays, at about ten bytes each."""
    page = f"shiftright({number}, 6)"
    slot = f"tinyint({number} & 63)"
    value_cols = table.drop(number).columns
    by_page = table.filter(f"{number} IS NOT NULL").groupBy(
        *aliased_columns(_page=page)
    )
    size_bytes, pages_with_duplicates = (
        by_page.agg(
            *aliased_columns(entries="count(*)", slots=f"bit_or(shiftleft(1L, {slot}))")
        )
        .selectExpr(
            f"coalesce(sum(entries * {1 + 8 * len(value_cols)} + {2 * _BYTES_PER_HASHED_ROW}), 0)",
            "count_if(entries > bit_count(slots))",
        )
        .first()
    )
    if pages_with_duplicates or size_bytes > BROADCAST_TABLE_BYTES:
        return lookup(rows, table, [number], how)

    entry_fields = ", ".join([f"{slot} AS _slot", *value_cols])
    pages = by_page.agg(
        *aliased_columns(entries=f"collect_list(struct({entry_fields}))")
    )
    pages = pages.selectExpr(
        "_page", *(f"entries.{name} AS {name}" for name in ["_slot", *value_cols])
    )
    joined = (
        rows.selectExpr("*", f"{page} AS _page")
        .join(F.broadcast(pages), "_page", "left")
        .selectExpr("*", f"int(array_position(_slot, {slot})) - 1 AS _place")
    )
    value_exprs = (f"get({name}, _place) AS {name}" for name in value_cols)
    join_filter = {"left": "true", "inner": "_place >= 0"}[how]
    return joined.filter(join_filter).selectExpr(
        number, *rows.drop(number).columns, *value_exprs
    )


def _estimate_hash_table_bytes(rows: DataFrame, columns: Sequence[str]) -> int:
    row_bytes = (
        f"octet_length(concat_ws('', {', '.join(columns)})) + {_BYTES_PER_HASHED_ROW}"
    )
    return rows.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is the total file size for a plain scan."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_small_history(history: DataFrame) -> bool:
    return estimate_size_bytes(history) <= SMALL_HISTORY_BYTES


def prefilter_by_join_keys(
    history: DataFrame, batch: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Prefilter `history` by the join keys of `batch`; the result may include unmatched rows.

    The batch's keys are broadcast if their estimated size is within the limit. A small load then
    filters a large history during the scan and shuffles only the matches. If the batch is large
    or the history is small, `history` is returned unfiltered.
    """
    if is_small_history(history):
        return history
    batch_keys = batch.selectExpr(*on)
    if _estimate_hash_table_bytes(batch_keys, on) > BROADCAST_KEY_BYTES:
        return history
    return history.join(F.broadcast(batch_keys), list(on), "left_semi")
