"""Ingest the live feed into the landing tables and enqueue newly discovered tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chainloom.execution import cached
from chainloom.jobs.extraction import insert_into_landing
from chainloom.operators.dedup import deduplicate
from chainloom.plans.tokens import filter_transfer_logs, filter_unknown_tokens
from chainloom.sources.feed import flatten_messages, parse_messages
from chainloom.sources.feed_files import number_lines
from chainloom.sources.schemas import LOGS, RAW_TABLES, TOKEN_KEY
from chainloom.storage.lake import Lake
from chainloom.streaming.batches import get_current_metadata, for_each_batch

STREAM_JOB = "stream"


def stream_ingest(
    lake: Lake, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Insert the feed rows with new keys into the four landing tables.

    The query's checkpoint tracks progress. The high-water mark of the `stream` job reports the
    highest block ingested.
    """

    def ingest_batch(batch_df: DataFrame, load_id: str) -> None:
        high_water_mark = lake.marks.get(STREAM_JOB)
        with cached(parse_messages(number_lines(batch_df))) as messages_df:
            max_block_df = messages_df.selectExpr(
                f"greatest(max(block_number), {high_water_mark.last_block})"
            )
            high_water_mark = high_water_mark.advanced_to(max_block_df.first()[0])
            insert_into_landing(lake, messages_df, load_id, high_water_mark.run_id)
        lake.marks.set(high_water_mark)

    return for_each_batch(
        lake, "ingest", lines, ingest_batch, every, list(map(lake.landing, RAW_TABLES))
    )


def stream_new_tokens(
    lake: Lake,
    lines: DataFrame,
    metadata: DataFrame | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Append each transferred token without metadata to the lake's token queue exactly once.

    The `source` column records the line's origin. `line_id` is set only for numbered lines.
    """

    def enqueue_tokens(batch_df: DataFrame, load_id: str) -> None:
        occurrences_df = (
            filter_transfer_logs(
                flatten_messages(parse_messages(number_lines(batch_df)), LOGS)
            )
            .filter("token_address != ''")
            .selectExpr(
                "id",
                "lower(token_address) AS token_address",
                "string(id.line_id.source) AS source",
                "try_cast(source AS BIGINT) AS line_id",
                "block_number",
                "transaction_hash",
            )
        )
        first_seen_df = deduplicate(occurrences_df, TOKEN_KEY)
        with cached(
            filter_unknown_tokens(first_seen_df, get_current_metadata(lake, metadata))
        ) as unknown_df:
            lake.token_queue.insert(load_id, unknown_df)

    return for_each_batch(
        lake, "new_tokens", lines, enqueue_tokens, every, [lake.token_queue]
    )
