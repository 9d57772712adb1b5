"""Incremental daily marts built from the live feed. Each batch rewrites only the affected dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chainloom.chain import BlockRange
from chainloom.execution import ScratchSpace, cached, run_concurrently
from chainloom.functions.sketches import (
    build_hll_sketch,
    estimate_distinct_count,
    merge_hll_sketches,
)
from chainloom.functions.sql import aliased_columns, with_columns
from chainloom.functions.times import lacks_block_time
from chainloom.jobs.metadata import refresh_symbols
from chainloom.operators.joins import prefilter_by_join_keys
from chainloom.plans import models
from chainloom.plans.tokens import filter_transfer_logs
from chainloom.sources.feed import flatten_messages, parse_messages
from chainloom.sources.feed_files import number_lines
from chainloom.sources.schemas import BLOCKS, LOGS, TRANSACTIONS, RawTable
from chainloom.storage.lake import Lake
from chainloom.storage.loads import KeyedTable
from chainloom.storage.partitioned import DatePartitionedTable
from chainloom.storage.schemas import (
    DAILY_NETWORK_ACTIVITY_SCHEMA,
    DAILY_TOKEN_ACTIVITY_SCHEMA,
)
from chainloom.streaming.batches import get_current_metadata, for_each_batch

_SKETCH_COLUMNS = {
    metric: f"{metric}_summary" for metric in models.TOKEN_ACTIVITY_COUNTS
}


def _network_mart_table(lake: Lake) -> DatePartitionedTable:
    path = lake.path("streams/network_activity/mart")
    return DatePartitionedTable(lake.spark, path, DAILY_NETWORK_ACTIVITY_SCHEMA)


def read_network_activity(lake: Lake) -> DataFrame:
    """Read the mart maintained by `stream_daily_network_activity`."""
    return _network_mart_table(lake).read()


def _dedup_state_table(lake: Lake, table: RawTable) -> KeyedTable:
    path = lake.path(f"streams/network_activity/seen_{table.name}")
    return KeyedTable(lake.spark, path, table.fields, table.key)


def stream_daily_network_activity(
    lake: Lake, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Insert new blocks and transactions, then recompute exact aggregates for their dates."""

    def update_mart(batch_df: DataFrame, load_id: str) -> None:
        def insert_new_rows(table: RawTable) -> DataFrame:
            inserted_df = _dedup_state_table(lake, table).insert(
                load_id, flatten_messages(messages_df, table)
            )
            return inserted_df.selectExpr(f"{table.block_column} AS block_number")

        with cached(
            parse_messages(number_lines(batch_df)).drop("traces", "logs")
        ) as messages_df:
            blocks_df, transactions_df = run_concurrently(
                lake.spark, insert_new_rows, (BLOCKS, TRANSACTIONS)
            )
        _recompute_days(lake, blocks_df.union(transactions_df).distinct())

    state_tables = [
        _dedup_state_table(lake, BLOCKS),
        _dedup_state_table(lake, TRANSACTIONS),
    ]
    return for_each_batch(
        lake, "network_activity", lines, update_mart, every, state_tables
    )


def _recompute_days(lake: Lake, changed_df: DataFrame) -> None:
    """Recompute the dates of the changed blocks, limiting each scan to a block or time range."""
    all_blocks_df = _dedup_state_table(lake, BLOCKS).read()
    affected_df = models.stg_blocks(
        all_blocks_df.filter(_block_range_predicate(changed_df, "number"))
    ).join(changed_df, "block_number")
    day_starts_df = affected_df.selectExpr(
        "unix_seconds(block_timestamp) DIV 86400 * 86400"
    ).distinct()
    if day_starts := {start for (start,) in day_starts_df.collect()}:
        non_null_starts = sorted(day_starts - {None})
        predicates = [lacks_block_time("timestamp")] if None in day_starts else []
        if non_null_starts:
            predicates.append(
                f"timestamp BETWEEN {non_null_starts[0]} AND {non_null_starts[-1] + 86399} "
                f"AND timestamp DIV 86400 * 86400 IN ({', '.join(map(str, non_null_starts))})"
            )
        blocks_df = models.stg_blocks(all_blocks_df.filter(" OR ".join(predicates)))
        in_range_df = (
            _dedup_state_table(lake, TRANSACTIONS)
            .read()
            .filter(_block_range_predicate(blocks_df, "block_number"))
        )
        transactions_df = prefilter_by_join_keys(
            models.stg_transactions(in_range_df), blocks_df, ["block_number"]
        )
        _network_mart_table(lake).overwrite(
            models.mart_daily_network_activity(blocks_df, transactions_df)
        )


def _block_range_predicate(df: DataFrame, column: str) -> str:
    """Build a SQL predicate that bounds `column` by the min and max block_number in `df`."""
    min_block, max_block = df.selectExpr(
        "min(block_number)", "max(block_number)"
    ).first()
    return (
        "false"
        if min_block is None
        else BlockRange(min_block, max_block).covers(column)
    )


def _token_sketch_table(lake: Lake) -> DatePartitionedTable:
    """Return the token mart table, including an HLL sketch column for each estimate."""
    sketch_fields = ", ".join(f"{sketch} BINARY" for sketch in _SKETCH_COLUMNS.values())
    path = lake.path("streams/token_activity/mart")
    return DatePartitionedTable(
        lake.spark, path, f"{DAILY_TOKEN_ACTIVITY_SCHEMA}, {sketch_fields}"
    )


def read_token_activity(lake: Lake) -> DataFrame:
    """The mart that `stream_daily_token_activity` has stored so far."""
    return _token_sketch_table(lake).read().drop(*_SKETCH_COLUMNS.values())


def stream_daily_token_activity(
    lake: Lake,
    lines: DataFrame,
    metadata: DataFrame | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the token mart's approximate counts using three HLL sketches per token and day.

    Each batch merges its sketches into the stored ones for the same dates. Adding a value to a
    sketch is idempotent, so duplicate lines and replayed batches have no effect.
    """
    group_keys = ("activity_date", "token_address")
    messages_df = parse_messages(lines).filter("block_timestamp IS NOT NULL")
    logs_df = filter_transfer_logs(
        flatten_messages(messages_df, LOGS, [models.ACTIVITY_DATE])
    )
    transfers_df = models.with_parties(logs_df.filter("token_address IS NOT NULL"))
    metric_inputs = models.TOKEN_ACTIVITY_COUNTS
    sketch_exprs = {
        _SKETCH_COLUMNS[metric]: build_hll_sketch(column)
        for metric, column in metric_inputs.items()
    }
    merge_exprs = {
        sketch: merge_hll_sketches(sketch) for sketch in _SKETCH_COLUMNS.values()
    }
    estimate_exprs = {
        metric: estimate_distinct_count(sketch)
        for metric, sketch in _SKETCH_COLUMNS.items()
    }

    def update_mart(batch_df: DataFrame, _load_id: str) -> None:
        table = _token_sketch_table(lake)
        tokens_df = get_current_metadata(lake, metadata)
        with ScratchSpace(lake.spark) as scratch:
            sketches_df = scratch.keep(
                "summaries",
                batch_df.groupBy(*group_keys).agg(*aliased_columns(**sketch_exprs)),
            )
            combined_df = sketches_df.union(
                table.read(table.folders_of(sketches_df)).selectExpr(
                    *sketches_df.columns
                )
            )
            merged_df = with_columns(
                combined_df.groupBy(*group_keys).agg(*aliased_columns(**merge_exprs)),
                **estimate_exprs,
            )
            table.merge(models.with_symbol(merged_df, tokens_df))
        refresh_symbols(table, tokens_df)

    sketch_input_df = transfers_df.selectExpr(*group_keys, *metric_inputs.values())
    return for_each_batch(lake, "token_activity", sketch_input_df, update_mart, every)
