"""Extraction of feed lines into raw files or keyed landing tables.

The feed is parsed once for all four tables. A job's watermark advances only after all four are
written. Each commit covers many chunks so that a long backfill fully utilizes the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial, reduce
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.chain import ALL_BLOCKS, CHUNK_BLOCKS, INITIAL_MARK, BlockRange
from chainloom.execution import ScratchSpace, checkpointed, run_concurrently
from chainloom.files import create_empty_df
from chainloom.functions.sql import aliased_columns, with_columns
from chainloom.operators.ranges import chunk_start
from chainloom.plans.inventory import row_origins, row_count_aggregates
from chainloom.sources.feed import (
    flatten_messages,
    parse_messages_in_range,
    find_rejected_lines,
)
from chainloom.sources.schemas import BLOCKS, RAW_TABLES, RawRows, RawTable
from chainloom.storage.lake import Lake
from chainloom.storage.marks import HighWaterMark, HighWaterMarkStore

MAIN_JOB = "main"
CHUNKS_PER_COMMIT = 2_000

_MESSAGE_KEY = ["line_id", "message_index"]


@contextmanager
def staged_commits(
    messages: DataFrame, origin: int, span: int
) -> Iterator[list[tuple[BlockRange, DataFrame]]]:
    """Yield a list of consecutive block ranges, each paired with a non-empty batch of messages.

    Messages are parsed once and staged in one scratch partition per `span` blocks from `origin`, so
    each range reads only its own partition. The last range ends at the highest block.
    """
    bucketed_df = with_columns(messages, span=chunk_start("block_number", span, origin))
    with ScratchSpace(messages.sparkSession) as scratch:
        staged_df = scratch.keep(
            "messages", bucketed_df.filter("span IS NOT NULL"), folder_by="span"
        )
        max_block_by_span = dict(
            staged_df.groupBy("span").max("block_number").collect()
        )
        starts = sorted(max_block_by_span)
        ends = [start - 1 for start in starts[1:]] + [
            max(max_block_by_span.values(), default=None)
        ]
        yield [
            (BlockRange(start, end), staged_df.filter(f"span = {start}"))
            for start, end in zip(starts, ends)
        ]


def store_raw(lake: Lake, messages: DataFrame, run_id: int) -> None:
    """Replace the raw rows of the blocks in `messages`, assigning ids in feed order.

    Other blocks in the same chunk are preserved, so a late-arriving line doesn't delete them.
    """
    with ScratchSpace(lake.spark) as scratch:
        offsets_df = scratch.keep("offsets", _compute_id_offsets(messages))
        first_id = lake.reserve_raw_ids(
            offsets_df.selectExpr("max(offset + ids)").first()[0]
        )
        with_offsets_df = messages.join(offsets_df, _MESSAGE_KEY)

        def write_table(table: RawTable) -> None:
            item_index = "0" if table is BLOCKS else "id.item_index"
            df = flatten_messages(with_offsets_df, table, ["offset"])
            df = with_columns(
                df, id=f"{first_id} + offset + {item_index}", run_id=f"{run_id}L"
            )
            lake.raw(table).replace_blocks(df, messages)

        run_concurrently(lake.spark, write_table, RAW_TABLES)


def _compute_id_offsets(messages: DataFrame) -> DataFrame:
    """Assign each message an `offset` that increases in feed order and reserves `ids` row ids.

    Only message keys and sizes are sorted, never the payloads.
    """
    id_count = (
        "greatest(1, array_size(transactions), array_size(traces), array_size(logs))"
    )
    return (
        messages.selectExpr(*_MESSAGE_KEY, f"{id_count} AS ids")
        .orderBy(*_MESSAGE_KEY)
        .selectExpr("*", "explode(sequence(1, ids)) AS item")
        .selectExpr("*", "monotonically_increasing_id() AS offset")
        .filter("item = 1")
        .drop("item")
    )


def extract_to_raw_files(
    lake: Lake,
    lines: DataFrame,
    block_range: BlockRange | None = ALL_BLOCKS,
    job_name: str = MAIN_JOB,
    chunks_per_commit: int = CHUNKS_PER_COMMIT,
    marks: HighWaterMarkStore | None = None,
) -> BlockRange:
    """Write the feed rows of a block range, including duplicates, partitioned by chunk.

    If `block_range` is None, extracts all blocks after the job's watermark. The watermark is stored
    in `marks`, which defaults to the lake's store. Returns the range used.
    """
    marks = marks or lake.marks
    watermark = marks.get(job_name)
    block_range = block_range or BlockRange(watermark.last_block + 1)
    span = CHUNK_BLOCKS * chunks_per_commit
    with staged_commits(
        parse_messages_in_range(lines, block_range), INITIAL_MARK + 1, span
    ) as commits:
        for commit_range, messages in commits:
            watermark = watermark.advanced_to(commit_range.last)
            store_raw(lake, messages, watermark.run_id)
            marks.set(watermark)
    return block_range


def catch_up_jobs(lake: Lake, lines: DataFrame) -> DataFrame:
    """Concurrently extract the blocks after each stored watermark into that job's own raw files.

    Returns each job's old and new watermarks, number of non-empty 500-block ranges and row counts.
    """

    def catch_up_job(job_name: str) -> DataFrame:
        job_lake = Lake(lake.spark, lake.path(f"jobs/job-{quote(job_name, safe='')}"))
        block_range = extract_to_raw_files(
            job_lake, lines, None, job_name, marks=lake.marks
        )
        range_start = F.expr(chunk_start("block_number", origin=block_range.first))
        return row_origins(job_lake.read_raw(block_range)).select(
            F.lit(job_name), "table_name", range_start
        )

    before_df = checkpointed(
        lake.marks.read().selectExpr("job_name", "last_block AS mark_before")
    )
    job_dfs = run_concurrently(
        lake.spark, catch_up_job, [row.job_name for row in before_df.collect()]
    )
    empty_df = create_empty_df(
        lake.spark, "job_name STRING, table_name STRING, range_start BIGINT"
    )
    counts = reduce(DataFrame.union, job_dfs, empty_df).groupBy("job_name")
    counts = counts.agg(
        *aliased_columns(
            filled_ranges="count(DISTINCT range_start)", **row_count_aggregates()
        )
    )
    after_df = lake.marks.read().selectExpr("job_name", "last_block AS mark_after")
    return (
        before_df.join(after_df, "job_name").join(counts, "job_name", "left").fillna(0)
    )


def bootstrap_landing(lake: Lake, raw_dfs: RawRows) -> None:
    """Populate empty landing tables with the earliest raw row per key, preserving ids."""
    run_concurrently(
        lake.spark,
        lambda table: lake.landing(table).insert("initial", raw_dfs[table]),
        raw_dfs,
    )


def insert_into_landing(
    lake: Lake,
    messages: DataFrame,
    load_name: str,
    run_id: int,
    ahead_by: Sequence[str] = (),
) -> RawRows:
    """Insert feed rows with new keys into the landing tables and return them with their new ids.

    Duplicate keys in the batch are resolved by the lowest `ahead_by` values, then by feed order.
    """
    sort_key = f"struct({', '.join([*ahead_by, 'id'])})"

    def insert_new_rows(table: RawTable) -> DataFrame:
        target = lake.landing(table)
        first_id = target.next_id()
        id_expr = f"{first_id} + monotonically_increasing_id()"
        assign_ids = partial(with_columns, id=id_expr, run_id=f"{run_id}L")
        loaded_df = target.insert(
            load_name, flatten_messages(messages, table, ahead_by), sort_key, assign_ids
        )
        return loaded_df.filter(f"id >= {first_id}")

    return dict(
        zip(RAW_TABLES, run_concurrently(lake.spark, insert_new_rows, RAW_TABLES))
    )


def _get_load_name(
    lake: Lake, watermark: HighWaterMark, block_range: BlockRange
) -> str:
    """Return a name that is stable until `watermark` is saved, so a restart resumes the load."""
    return f"{lake.marks.stamp(watermark.job_name)}-from-{block_range.first or 0}"


def land_messages(
    lake: Lake, messages: DataFrame, watermark: HighWaterMark, block_range: BlockRange
) -> RawRows:
    """Load a block range's messages as the run after `watermark`, then save the new watermark."""
    max_block = messages.selectExpr(
        f"coalesce(max(block_number), {watermark.last_block})"
    ).first()[0]
    watermark = watermark.advanced_to(max_block)
    inserted_dfs = insert_into_landing(
        lake, messages, _get_load_name(lake, watermark, block_range), watermark.run_id
    )
    lake.marks.set(watermark)
    return inserted_dfs


def extract_to_landing(
    lake: Lake,
    lines: DataFrame,
    block_range: BlockRange = ALL_BLOCKS,
    job_name: str = MAIN_JOB,
) -> DataFrame:
    """Load the feed rows of a block range into the landing tables, in feed order.

    Returns one reconciliation row per table, counting each row as inserted, skipped or rejected.
    """
    with ScratchSpace(lake.spark) as scratch:
        messages = scratch.keep("messages", parse_messages_in_range(lines, block_range))
        inserted_dfs = land_messages(
            lake, messages, lake.marks.get(job_name), block_range
        )
        reports = (
            _reconcile_row_counts(
                table, flatten_messages(messages, table), inserted_dfs[table], stored_df
            )
            for table, stored_df in lake.read_landing().items()
        )
        return checkpointed(reduce(DataFrame.union, reports))


def _reconcile_row_counts(
    table: RawTable,
    incoming_df: DataFrame,
    inserted_df: DataFrame,
    stored_df: DataFrame,
) -> DataFrame:
    return (
        incoming_df.selectExpr(
            f"IF({table.key.accepted}, 'accepted', 'rejected') AS state"
        )
        .union(inserted_df.selectExpr("'inserted'"))
        .union(stored_df.selectExpr("'stored'"))
        .selectExpr(
            f"'{table.name}' AS table_name",
            "count_if(state = 'stored') - count_if(state = 'inserted') AS rows_before",
            "count_if(state IN ('accepted', 'rejected')) AS rows_offered",
            "count_if(state = 'inserted') AS rows_inserted",
            "count_if(state = 'accepted') - count_if(state = 'inserted') AS rows_skipped",
            "count_if(state = 'rejected') AS rows_rejected",
            "count_if(state = 'stored') AS rows_after",
        )
    )


def resume_extraction(
    lake: Lake,
    lines: DataFrame,
    job_name: str = MAIN_JOB,
    chunks_per_commit: int = CHUNKS_PER_COMMIT,
) -> BlockRange:
    """Load the blocks after the job's watermark into the landing tables, chunk by chunk.

    Duplicate keys resolve to the earliest chunk, so commit boundaries and restarts don't affect the
    result. Returns the loaded range, which is open-ended if no block follows the watermark.
    """
    watermark = lake.marks.get(job_name)
    origin = watermark.last_block + 1
    pending_df = parse_messages_in_range(lines, BlockRange(origin))
    pending_df = with_columns(
        pending_df, chunk=chunk_start("block_number", origin=origin)
    )
    with staged_commits(
        pending_df, origin, CHUNK_BLOCKS * chunks_per_commit
    ) as commits:
        for commit_range, batch_df in commits:
            block_range = BlockRange(watermark.last_block + 1, commit_range.last)
            watermark = watermark.advanced_to(block_range.last)
            insert_into_landing(
                lake,
                batch_df,
                _get_load_name(lake, watermark, block_range),
                watermark.run_id,
                ahead_by=["chunk"],
            )
            lake.marks.set(watermark)
    return BlockRange(
        origin, watermark.last_block if watermark.last_block >= origin else None
    )


def quarantine_lines(lake: Lake, lines: DataFrame) -> DataFrame:
    """Quarantine the feed lines that extraction rejects, so missing blocks can be traced."""
    return lake.replace_table("quarantine/feed_lines", find_rejected_lines(lines))
