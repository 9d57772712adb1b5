"""Handle chain reorganizations by keeping only the latest version of each block."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chainloom.chain import CHUNK_BLOCKS
from chainloom.execution import ScratchSpace, run_concurrently
from chainloom.functions.sql import aliased_columns
from chainloom.operators.dedup import Key, deduplicate
from chainloom.operators.joins import lookup
from chainloom.plans.cleaning import paying_traces, token_transfers
from chainloom.plans.transfers import unify_transfers
from chainloom.sources.feed import flatten_messages, parse_messages
from chainloom.sources.feed_files import number_lines
from chainloom.sources.schemas import LOGS, RAW_TABLES, TRACES, RawTable
from chainloom.storage.lake import DERIVED_PARTITION_BLOCKS, Lake
from chainloom.storage.loads import KeyedTable
from chainloom.storage.partitioned import RangePartitionedTable
from chainloom.streaming.batches import for_each_batch

_VERSION_KEY = Key(("block_number", "block_hash"))
_VERSION_FIELDS = "block_number BIGINT, block_hash STRING"
_TRANSFER_FIELDS = (
    "transaction_hash STRING, transfer_type STRING, token_address STRING, from_address STRING, "
    "to_address STRING, value DECIMAL(38, 0)"
)


def current_rows_table(lake: Lake, table: RawTable) -> RangePartitionedTable:
    """Return the table of rows from each block's latest version, including its block_hash."""
    path = lake.path(f"streams/reorgs/{table.name}")
    schema = f"{table.fields}, block_hash STRING"
    return RangePartitionedTable(
        lake.spark, path, schema, CHUNK_BLOCKS, table.block_column
    )


def read_current_transfers(lake: Lake) -> DataFrame:
    """Read the transfers from each block's latest version, with the block's version count."""
    version_counts_df = (
        _versions_table(lake)
        .read()
        .groupBy("block_number")
        .agg(*aliased_columns(version_count="count(*)"))
    )
    return lookup(
        _transfers_table(lake).read(), version_counts_df, ["block_number"]
    ).selectExpr(
        *_VERSION_KEY.columns,
        "version_count",
        "* EXCEPT (block_number, block_hash, version_count)",
    )


def _transfers_table(lake: Lake) -> RangePartitionedTable:
    path = lake.path("streams/reorgs/transfers")
    schema = f"{_VERSION_FIELDS}, {_TRANSFER_FIELDS}"
    return RangePartitionedTable(lake.spark, path, schema, DERIVED_PARTITION_BLOCKS)


def _versions_table(lake: Lake) -> KeyedTable:
    return KeyedTable(
        lake.spark, lake.path("streams/reorgs/versions"), _VERSION_FIELDS, _VERSION_KEY
    )


def stream_reorg_rollback(
    lake: Lake, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Replace all of a block's rows using the first message of each new (number, hash) version.

    Previously seen versions are ignored. Replays are idempotent: a replayed batch finds the
    versions it recorded and replaces the same blocks with the same rows.
    """

    def apply_new_versions(batch_df: DataFrame, load_id: str) -> None:
        messages_df = parse_messages(number_lines(batch_df)).selectExpr(
            "*", "header.hash AS block_hash", "struct(line_id, message_index) AS place"
        )
        with ScratchSpace(lake.spark) as scratch:
            messages_df = scratch.keep(
                "messages", messages_df.filter(_VERSION_KEY.complete)
            )
            first_seen_df = messages_df.groupBy(*_VERSION_KEY.columns).agg(
                *aliased_columns(place="min(place)")
            )
            new_versions_df = _versions_table(lake).insert(
                load_id, first_seen_df, "place"
            )
            versions_by_block = first_seen_df.join(
                new_versions_df, list(_VERSION_KEY.columns)
            ).groupBy("block_number")
            latest_df = messages_df.join(
                versions_by_block.agg(*aliased_columns(place="max(place)")),
                "place",
                "left_semi",
            )
            _replace_blocks(lake, scratch.keep("winners", latest_df))

    return for_each_batch(
        lake, "reorgs", lines, apply_new_versions, every, [_versions_table(lake)]
    )


def _replace_blocks(lake: Lake, messages_df: DataFrame) -> None:
    version_columns = list(_VERSION_KEY.columns)
    raw_dfs = {
        table: flatten_messages(messages_df, table, ["block_hash"])
        for table in RAW_TABLES
    }
    output_dfs = {
        current_rows_table(lake, table): deduplicate(
            raw_dfs[table], table.key, within=[table.block_column]
        )
        for table in RAW_TABLES
    }
    output_dfs[_transfers_table(lake)] = unify_transfers(
        paying_traces(raw_dfs[TRACES], version_columns),
        token_transfers(raw_dfs[LOGS], version_columns),
        ["block_hash"],
    )

    def replace_table_blocks(table: RangePartitionedTable) -> None:
        table.replace_blocks(output_dfs[table], messages_df)

    run_concurrently(lake.spark, replace_table_blocks, output_dfs)
