"""Token metadata refresh and backfill jobs. `calls` holds the token contract call results."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from chainloom.chain import ALL_BLOCKS, BlockRange
from chainloom.execution import checkpointed
from chainloom.files import HadoopFileSystem
from chainloom.operators.joins import lookup
from chainloom.plans.tokens import (
    decode_token_metadata,
    find_missing_tokens,
    filter_transfer_logs,
    filter_unknown_tokens,
)
from chainloom.plans.transfers import enrich_transfers
from chainloom.storage.lake import Lake
from chainloom.storage.loads import generate_load_name
from chainloom.storage.partitioned import DatePartitionedTable, RangePartitionedTable

log = logging.getLogger(__name__)


def _fetch_missing_metadata(
    calls: DataFrame,
    known_tokens: DataFrame,
    observed_tokens: DataFrame,
    requests: DataFrame | None,
    blocks: BlockRange | None,
) -> DataFrame:
    """Decode metadata for unknown tokens that are requested or observed in `blocks`.

    Scans all blocks if neither `requests` nor `blocks` is given.
    """
    if blocks is None and requests is None:
        blocks = ALL_BLOCKS
    in_scope = observed_tokens.filter(
        "false" if blocks is None else blocks.covers("block_number")
    )
    return decode_token_metadata(
        calls, find_missing_tokens(in_scope, known_tokens, requests)
    )


def refresh_token_file(
    lake: Lake,
    calls: DataFrame,
    transfers: DataFrame,
    requests: DataFrame | None = None,
    blocks: BlockRange | None = None,
) -> DataFrame:
    """Add the requested tokens, and those transferred in a block range, to the token file.

    Scans all transfers if neither `requests` nor `blocks` is given. Returns the added rows and
    skips the write if there are none.
    """
    known_tokens = lake.token_file.read()
    new_tokens = checkpointed(
        _fetch_missing_metadata(calls, known_tokens, transfers, requests, blocks)
    )
    if new_tokens.isEmpty():
        log.info("The token file lacks no token that has answered")
    else:
        lake.token_file.write(known_tokens.unionByName(new_tokens))
    return new_tokens


def load_token_table(
    lake: Lake,
    calls: DataFrame,
    logs: DataFrame,
    requests: DataFrame | None = None,
    blocks: BlockRange | None = None,
) -> DataFrame:
    """Insert the requested tokens, and those in a block range's logs, into the token table.

    Scans all logs if neither `requests` nor `blocks` is given. Returns the inserted rows.
    Existing rows are never updated.
    """
    table = lake.token_table
    new_tokens = _fetch_missing_metadata(
        calls, table.read(), filter_transfer_logs(logs), requests, blocks
    )
    return table.write(generate_load_name("fetched"), new_tokens)


def backfill_late_metadata(
    lake: Lake, calls: DataFrame, known_tokens: DataFrame
) -> DataFrame:
    """Re-enrich stored transfers whose tokens were missing from `known_tokens` at write time.

    Only affected partitions are rewritten. Returns the backfilled rows as stored.
    """
    new_tokens = checkpointed(
        filter_unknown_tokens(decode_token_metadata(calls), known_tokens)
    )
    _reenrich_transfers(lake.enriched_transfers, new_tokens)
    return lookup(
        lake.enriched_transfers.read(), new_tokens, ["token_address"], "left_semi"
    )


def _reenrich_transfers(
    table: RangePartitionedTable, new_tokens: DataFrame, only: str = "true"
) -> None:
    join_keys = new_tokens.selectExpr("token_address", "true AS _eligible")

    def filter_by_tokens(df: DataFrame, how: str) -> DataFrame:
        return lookup(
            df.selectExpr("*", f"{only} AS _eligible"),
            join_keys,
            join_keys.columns,
            how,
        )

    stale_df = filter_by_tokens(table.read(), "left_semi")
    unenriched_df = stale_df.drop(
        *new_tokens.drop("token_address").columns, "transfer_value_normalized"
    )
    table.merge(
        enrich_transfers(unenriched_df, new_tokens),
        keep=lambda df: filter_by_tokens(df, "left_anti"),
    )


def queue_tokens(lake: Lake, transfers: DataFrame, known_tokens: DataFrame) -> None:
    """Enqueue the tokens in decoded raw `transfers` that are missing from `known_tokens`."""
    unknown_tokens = filter_unknown_tokens(
        transfers.filter("token_address != ''"), known_tokens
    )
    queue_entries = unknown_tokens.selectExpr(
        "*", "bigint(NULL) AS line_id", "'raw/logs' AS source"
    )
    lake.token_queue.insert(generate_load_name("transfers"), queue_entries)


def apply_queued_tokens(lake: Lake, calls: DataFrame) -> DataFrame:
    """Backfill user-facing tables for queued tokens with call results, and return those tokens.

    The token file is written last, after the stored transfers and the token table, so a restart
    picks up the same tokens. Facts with a negative value are left unenriched because they would
    otherwise fail validation.
    """
    known_tokens = lake.token_file.read()
    pending_tokens = filter_unknown_tokens(lake.token_queue.read(), known_tokens)
    new_tokens = checkpointed(decode_token_metadata(calls, pending_tokens))
    if not new_tokens.isEmpty():
        for table in (lake.enriched_transfers, lake.unified_transfers):
            if table.folders():
                _reenrich_transfers(table, new_tokens)
        _reenrich_transfers(
            lake.fact_transfers, new_tokens, only="(value < 0) IS NOT TRUE"
        )
        lake.token_table.insert(
            generate_load_name("queued"), new_tokens, "token_address"
        )
        lake.token_file.write(known_tokens.unionByName(new_tokens))
    return new_tokens


def refresh_symbols(mart: DatePartitionedTable, metadata: DataFrame) -> None:
    """Rewrite the date partitions of a token mart whose symbols differ from `metadata`.

    A marker file records the checksum of the metadata last checked, so most loads skip the scan.
    """
    checksum_df = metadata.selectExpr(
        "hex(coalesce(bit_xor(xxhash64(token_address, symbol)), 0))"
    )
    fs = HadoopFileSystem(mart.spark, mart.path)
    marker_path = f"{mart.path}/_symbols/{checksum_df.first()[0]}"
    if fs.exists(marker_path):
        return
    symbols = metadata.selectExpr("token_address", "symbol AS current")
    stale_df = lookup(mart.read(), symbols, ["token_address"]).filter(
        "NOT symbol <=> current"
    )
    if stale_partitions := mart.folders_of(stale_df):
        updated_df = lookup(
            mart.read(stale_partitions).drop("symbol"), symbols, ["token_address"]
        )
        mart.merge(updated_df.withColumnRenamed("current", "symbol"))
    fs.touch(marker_path)
