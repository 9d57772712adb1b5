"""Helpers for processing micro-batches and replaying stored tables as streams."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chainloom.operators.joins import estimate_size_bytes
from chainloom.sources.feed_files import stream_feed_files, write_feed_files
from chainloom.storage.lake import Lake
from chainloom.storage.loads import LoadTable

StreamJob = Callable[[DataFrame], StreamingQuery]

MIN_REPLAY_BATCHES = 3
REPLAY_BATCH_BYTES = 16 * 2**30
BATCHES_PER_COMPACTION = 100
# Small row groups keep read parallelism high even when a batch has only a few files.
_REPLAY_WRITE_OPTIONS = {"parquet.block.size": 4 * 2**20}


def for_each_batch(
    lake: Lake,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    every: str | None,
    tables_to_compact: Sequence[LoadTable] = (),
) -> StreamingQuery:
    """Start a query that calls `process_batch` with each micro-batch and its load ID.

    A batch that Spark replays after a restart gets the same load ID, so it can find its earlier
    output. Pass the tables that the query appends to as `tables_to_compact`; they are compacted
    every `BATCHES_PER_COMPACTION` batches.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch_df, f"stream-{query_id}-{batch_id:09d}")
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            for table in tables_to_compact:
                table.compact(
                    [
                        column
                        for column in table.read().columns
                        if column.endswith("number")
                    ]
                )

    writer = stream_df.writeStream.foreachBatch(run_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", lake.path(f"streams/{name}/checkpoint")
    ).start()


def get_current_metadata(lake: Lake, override_df: DataFrame | None) -> DataFrame:
    """Return a batch's token metadata: `override_df` if given, else the current token table."""
    return lake.token_table.read() if override_df is None else override_df


def estimate_replay_batches(df: DataFrame) -> int:
    """Estimate the number of batches needed to limit each to roughly `REPLAY_BATCH_BYTES`."""
    return max(
        math.ceil(estimate_size_bytes(df) / REPLAY_BATCH_BYTES), MIN_REPLAY_BATCHES
    )


def build_range_predicates(df: DataFrame, order: str, count: int) -> list[str]:
    """Build SQL predicates that split `df` into `count` ranges of similar size.

    `order` is the column to split on and must be a non-null integer.
    """
    quantiles = ", ".join(f"{i / count}D" for i in range(count))
    lower_bounds = df.selectExpr(
        f"percentile_approx({order}, array({quantiles}))"
    ).first()[0]
    bound_predicates = [
        "true",
        *(f"{order} >= {bound}" for bound in (lower_bounds or [0] * count)[1:]),
        "false",
    ]
    return [f"{lower} AND NOT {upper}" for lower, upper in pairwise(bound_predicates)]


def replay_table(
    lake: Lake, df: DataFrame, order: str, job: StreamJob, batches: int | None = None
) -> None:
    """Backfill a streaming job from a stored table, in Parquet batches ordered by `order`.

    The job restarts from its checkpoint for each batch, so it never reads a partially written one.
    """
    inbox_dir = lake.path("inbox/rows")
    for predicate in build_range_predicates(
        df, order, batches or estimate_replay_batches(df)
    ):
        df.filter(predicate).write.options(**_REPLAY_WRITE_OPTIONS).parquet(
            inbox_dir, mode="append"
        )
        job(
            lake.spark.readStream.schema(df.schema).parquet(inbox_dir)
        ).awaitTermination()


def replay_feed_files(
    lake: Lake, lines: DataFrame, job: StreamJob, batches: int | None = None
) -> None:
    """Like `replay_table`, but replay stored feed lines as newline-delimited JSON files."""
    inbox_dir = lake.path("inbox/feed")
    for predicate in build_range_predicates(
        lines, "line_id", batches or estimate_replay_batches(lines)
    ):
        write_feed_files(lines.filter(predicate), inbox_dir)
        job(stream_feed_files(lake.spark, inbox_dir)).awaitTermination()
