"""Find stored rows that share a key with a batch without scanning all stored keys.

A duplicate can arrive at any time and in any block, so history cannot be pruned by range.
Instead, a table can store an 8-byte hash alongside each key. A batch scans only that column and
then reads just the files containing one of its hashes. For new data, no files match.

The hashes also avoid a full shuffle of a large batch: a row with a unique hash must be new.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame

from chainloom.execution import ScratchSpace
from chainloom.files import read_parquet
from chainloom.operators.dedup import Key, deduplicate
from chainloom.operators.joins import (
    estimate_size_bytes,
    is_small_history,
    lookup,
    prefilter_by_join_keys,
)
from chainloom.operators.sieve import BloomFilter

KEY_HASH_FIELD = "key_hash BIGINT"
# For a batch within either threshold, a full shuffle is faster than Bloom filtering.
SMALL_BATCH_BYTES = 8 * 2**20
SMALL_BATCH_ROWS = 100_000


def with_key_hash(df: DataFrame, key: Key) -> DataFrame:
    return df.drop("key_hash").selectExpr("*", f"{_key_hash_sql(key)} AS key_hash")


def _key_hash_sql(key: Key) -> str:
    string_columns = ", ".join(f"string({column})" for column in key.columns)
    return f"xxhash64({string_columns})"


def prefilter_by_key_hash(stored: DataFrame, batch: DataFrame, key: Key) -> DataFrame:
    """Prefilter a Parquet scan with `key_hash` to the keys in `batch`; may keep false positives."""
    if is_small_history(stored):
        return stored
    batch_hashes = with_key_hash(batch.filter(key.complete), key).select("key_hash")
    stored_hashes = stored.selectExpr("key_hash", "input_file_name() AS file")
    matches = prefilter_by_join_keys(stored_hashes, batch_hashes, ["key_hash"]).join(
        batch_hashes, "key_hash", "left_semi"
    )
    return prefilter_by_join_keys(
        _read_matching_files(stored, matches), batch, key.columns
    )


def _read_matching_files(stored: DataFrame, matches: DataFrame) -> DataFrame:
    files = [unquote(row.file) for row in matches.select("file").distinct().collect()]
    return read_parquet(stored.sparkSession, stored.schema.toDDL(), files)


@contextmanager
def new_first_copies(
    batch: DataFrame, key: Key, order: str = "id", stored: DataFrame | None = None
) -> Iterator[DataFrame]:
    """Yield the deduplicated batch, excluding keys that already exist in `stored`.

    The result must be consumed inside the `with` block. `stored` is a Parquet scan with
    `key_hash`. For a large batch, only the hashes and the candidate duplicates (rows that may
    share a hash with another row) are shuffled. The candidates are then compared by key.
    """
    if (
        estimate_size_bytes(batch) <= SMALL_BATCH_BYTES
        or (row_count := batch.count()) <= SMALL_BATCH_ROWS
    ):
        existing = None if stored is None else prefilter_by_key_hash(stored, batch, key)
        yield _exclude_existing_keys(deduplicate(batch, key, order), existing, key)
        return

    hash_expr = f"IF({key.complete}, {_key_hash_sql(key)}, xxhash64({order})) AS _hash"
    hashed = batch.filter(key.accepted).selectExpr("*", hash_expr)
    hash_counts = hashed.groupBy("_hash").count()
    existing = None
    with ScratchSpace(batch.sparkSession) as scratch:
        if stored is None:
            bloom_filter = BloomFilter.of(
                scratch.keep("shared", hash_counts.filter("count > 1")), row_count
            )
        else:
            stored_hashes = stored.selectExpr(
                "key_hash AS _hash", "input_file_name() AS file"
            )
            hash_counts = hash_counts.join(
                BloomFilter.of(hashed, row_count).passing(stored_hashes),
                "_hash",
                "left",
            )
            duplicate_hashes = scratch.keep(
                "shared", hash_counts.filter("count > 1 OR file IS NOT NULL")
            )
            bloom_filter = BloomFilter.of(duplicate_hashes, row_count)
            stored_candidates = _read_matching_files(
                stored, duplicate_hashes.filter("file IS NOT NULL")
            )
            existing = bloom_filter.passing(
                stored_candidates.withColumnRenamed("key_hash", "_hash")
            )
        deduplicated = deduplicate(
            bloom_filter.passing(hashed).drop("_hash"), key, order
        )
        yield bloom_filter.others(hashed).drop("_hash").unionByName(
            _exclude_existing_keys(deduplicated, existing, key)
        )


def _exclude_existing_keys(
    df: DataFrame, existing: DataFrame | None, key: Key
) -> DataFrame:
    if existing is None:
        return df
    return lookup(df, existing.selectExpr(*key.columns), key.columns, "left_anti")
