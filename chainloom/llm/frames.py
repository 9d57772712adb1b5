"""DataFrame helpers shared by the corpus operators. None of them runs Python on executors."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.execution import ScratchSpace, new_temp_path, release_job_resources
from chainloom.files import HadoopFileSystem
from chainloom.functions.sql import aliased_columns, quote_identifier

BROADCAST_ROWS = 1_000_000
MOST_TASKS = 100_000

_FINISHED = "_FINISHED"
# A single value can be several megabytes, so make the writer check its buffer size every few rows.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(32 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet to `path`, which must not exist yet, and read it back."""
    df.write.options(**_PARQUET_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def kept(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` as a new table in the shared directory, so it is computed only once."""
    materialized_df = write_and_reload(df, new_temp_path(df.sparkSession, label))
    release_job_resources(df.sparkSession)
    return materialized_df


def load_or_compute(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load a completed checkpoint from `folder`, or create one from the result of `compute()`.

    Each attempt has its own subdirectory, so incomplete attempts are never read or modified.
    """
    filesystem = HadoopFileSystem(spark, folder)
    for attempt in filesystem.names(folder):
        if filesystem.exists(f"{folder}/{attempt}/{_FINISHED}"):
            return spark.read.parquet(f"{folder}/{attempt}")
    path = f"{folder}/attempt-{uuid.uuid4().hex}"
    materialized_df = write_and_reload(compute(), path)
    filesystem.touch(f"{path}/{_FINISHED}")
    release_job_resources(spark)
    return materialized_df


def repartition_work(work: DataFrame, num_units: int, *keys: str) -> DataFrame:
    """Repartition into as many partitions as there are work units, capped at `MOST_TASKS`."""
    return work.repartition(min(max(num_units, 1), MOST_TASKS), *keys)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark clean up each action's shuffle files as soon as the action ends."""
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(conf_key, previous_value)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` has at most `BROADCAST_ROWS` rows.

    This triggers a count and ignores row size, so `df` should be materialized and have narrow rows.
    """
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def document_key(docs_df: DataFrame) -> Column:
    """Build a composite key that distinguishes documents even with null or duplicate IDs."""
    return F.struct(
        docs_df["doc_id"].cast("bigint").alias("doc_id"),
        F.xxhash64(docs_df["text"]).alias("text_hash"),
    )


def exclude_keys(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Anti-join `df` on `key` against the `key` column of the materialized `keys_df`."""
    keys_df = broadcast_if_small(keys_df.select("key"))
    return df.join(keys_df, key == keys_df["key"], "left_anti")


def drop_or_deduplicate_keys(
    df: DataFrame, key: Column, keys_df: DataFrame
) -> DataFrame:
    """Like `exclude_keys`, but keep one row for each key in `keys_df` whose `keep_one` is true."""
    unmatched_df = exclude_keys(df, key, keys_df)
    duplicate_keys_df = keys_df.filter("keep_one").select("key")
    if duplicate_keys_df.isEmpty():
        return unmatched_df
    deduplicated_df = (
        df.select(key.alias("key"), F.struct("*").alias("row"))
        .join(broadcast_if_small(duplicate_keys_df), "key", "left_semi")
        .groupBy("key")
        .agg(*aliased_columns(row="min_by(row, to_json(row))"))
    )
    return unmatched_df.union(deduplicated_df.select("row.*"))


def numbered(
    df: DataFrame, name: str, group: Column, order: Sequence[Column]
) -> DataFrame:
    """Add or replace column `name` with consecutive zero-based row numbers within each group.

    Rows are sorted into evenly sized range partitions, which may split a group or a run of ties.
    Each partition numbers its own rows, offset by the group's row count in earlier partitions.
    """
    sort_keys = {
        "part": group,
        **{f"key_{i}": column for i, column in enumerate(order)},
    }
    sort_keys["tie"] = F.monotonically_increasing_id()
    keyed_df = df.select(
        F.struct("*").alias("row"), *(sort_keys[key].alias(key) for key in sort_keys)
    )
    with ScratchSpace(df.sparkSession) as scratch:
        sorted_df = (
            scratch.keep("keyed", keyed_df)
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        position_exprs = (
            "spark_partition_id() AS slice",
            "monotonically_increasing_id() AS place",
        )
        partitioned_df = kept(
            sorted_df.selectExpr("row", "part", *position_exprs), "numbered"
        )
    partitioned_df = partitioned_df.selectExpr(
        "row", "place", "struct(part, slice) AS cell"
    )
    preceding_count_expr = (
        "sum(size) OVER (PARTITION BY cell.part ORDER BY cell.slice) - size"
    )
    offsets_df = (
        partitioned_df.groupBy("cell")
        .agg(*aliased_columns(size="count(*)", first_place="min(place)"))
        .selectExpr("cell", f"{preceding_count_expr} - first_place AS shift")
    )
    other_cols = [f"row.{quote_identifier(column)}" for column in df.drop(name).columns]
    joined_df = partitioned_df.join(
        broadcast_if_small(kept(offsets_df, "shifts")), "cell"
    )
    return joined_df.selectExpr(
        *other_cols, f"place + shift AS {quote_identifier(name)}"
    )
