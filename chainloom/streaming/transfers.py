"""Streaming jobs for enriched token transfers, validated transfer facts and running balances."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chainloom.analytics.holdings import IS_HOLDER, holder_totals
from chainloom.execution import cached, run_concurrently
from chainloom.functions.sql import text_literal, with_columns
from chainloom.plans.cleaning import (
    IS_NATIVE_TRANSFER,
    decode_transfer_logs,
    cast_traces,
)
from chainloom.plans.transfers import enrich_transfers, unify_transfers
from chainloom.quality.checks import FACT_CHECKS, split_by_checks
from chainloom.sources.feed import flatten_messages, parse_messages
from chainloom.sources.feed_files import number_lines
from chainloom.sources.schemas import LOGS, TRACES, RawTable
from chainloom.storage.lake import Lake
from chainloom.storage.loads import KeyedTable, LoadTable
from chainloom.storage.partitioned import PartitionedTable
from chainloom.storage.schemas import (
    FACT_TRANSFERS_SCHEMA,
    TOKEN_TRANSFER_FIELDS,
    TRACE_FIELDS,
)
from chainloom.streaming.batches import get_current_metadata, for_each_batch

BALANCE_BUCKETS = 32

_HOLDING_KEY_COLUMNS = ["token_address", "holder"]


def enriched_transfers(lake: Lake) -> KeyedTable:
    """Return the table that `stream_enrich` appends to."""
    schema = (
        f"log_id BIGINT, {TOKEN_TRANSFER_FIELDS}, symbol STRING, decimals INT, "
        "transfer_value_normalized DOUBLE"
    )
    return KeyedTable(
        lake.spark, lake.path("streams/enrich/transfers"), schema, LOGS.key
    )


def stream_enrich(
    lake: Lake,
    logs: DataFrame,
    metadata: DataFrame | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Append the first occurrence of each Transfer in raw `logs`, enriched with token metadata."""
    table = enriched_transfers(lake)

    def append_transfers(batch_df: DataFrame, load_id: str) -> None:
        enrich = partial(
            enrich_transfers, metadata=get_current_metadata(lake, metadata)
        )
        with cached(batch_df.withColumnRenamed("id", "log_id")) as transfers_df:
            table.insert(load_id, transfers_df, "log_id", enrich)

    return for_each_batch(
        lake, "enrich", decode_transfer_logs(logs), append_transfers, every, [table]
    )


def valid_facts_table(lake: Lake) -> LoadTable:
    """Return the table of facts from `stream_fact_transfers` that passed all quality checks."""
    return LoadTable(
        lake.spark, lake.path("streams/facts/fact_transfers"), FACT_TRANSFERS_SCHEMA
    )


def quarantined_facts_table(lake: Lake) -> LoadTable:
    """Return the quarantine table of `stream_fact_transfers`: one row per fact and failed check."""
    schema = f"{FACT_TRANSFERS_SCHEMA}, check_name STRING"
    return LoadTable(lake.spark, lake.path("quarantine/fact_transfers"), schema)


def stream_fact_transfers(
    lake: Lake,
    lines: DataFrame,
    metadata: DataFrame | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Build transfer facts from feed lines, using each source message's block timestamp."""
    decoders = {TRACES: _reduce_non_payments_to_keys, LOGS: decode_transfer_logs}
    state_tables = {
        TRACES: _dedup_state_table(lake, TRACES, TRACE_FIELDS),
        LOGS: _dedup_state_table(lake, LOGS, TOKEN_TRANSFER_FIELDS),
    }
    output_tables = [valid_facts_table(lake), quarantined_facts_table(lake)]

    def append_facts(batch_df: DataFrame, load_id: str) -> None:
        def insert_new_rows(table: RawTable) -> DataFrame:
            raw_df = flatten_messages(messages_df, table, ["block_timestamp"])
            return state_tables[table].insert(load_id, decoders[table](raw_df))

        with cached(parse_messages(number_lines(batch_df))) as messages_df:
            traces_df, transfers_df = run_concurrently(
                lake.spark, insert_new_rows, state_tables
            )
        enriched_df = enrich_transfers(
            transfers_df, get_current_metadata(lake, metadata)
        )
        output_dfs = split_by_checks(
            unify_transfers(traces_df, enriched_df, ["block_timestamp"]), FACT_CHECKS
        )
        run_concurrently(
            lake.spark,
            lambda pair: pair[0].write(load_id, pair[1]),
            zip(output_tables, output_dfs),
        )

    return for_each_batch(
        lake,
        "facts",
        lines,
        append_facts,
        every,
        [*state_tables.values(), *output_tables],
    )


def _dedup_state_table(lake: Lake, table: RawTable, schema: str) -> KeyedTable:
    path = lake.path(f"streams/facts/seen_{table.name}")
    return KeyedTable(
        lake.spark, path, f"{schema}, block_timestamp TIMESTAMP", table.key
    )


def _reduce_non_payments_to_keys(traces: DataFrame) -> DataFrame:
    """Cast traces and null the payload of non-transfers, which are only kept for deduplication."""
    payload_columns = (
        "call_type",
        "error",
        "from_address",
        "to_address",
        "value",
        "block_timestamp",
    )
    payload_exprs = {
        column: f"IF({IS_NATIVE_TRANSFER}, {column}, NULL)"
        for column in payload_columns
    }
    return with_columns(cast_traces(traces), **payload_exprs)


def _holdings_table(lake: Lake) -> PartitionedTable:
    """Return the hash-partitioned holdings table, with one row per token and holder.

    The `load` column records the last load that updated the row.
    """
    schema = (
        "token_address STRING, holder STRING, received DECIMAL(38, 0), sent DECIMAL(38, 0), "
        "transfer_count BIGINT, last_block BIGINT, load STRING"
    )
    bucket_expr = (
        f"pmod(xxhash64({', '.join(_HOLDING_KEY_COLUMNS)}), {BALANCE_BUCKETS})"
    )
    path = lake.path("streams/balances/holdings")
    return PartitionedTable(lake.spark, path, schema, "bucket", bucket_expr)


def _apply_balance_deltas(
    deltas_df: DataFrame, holdings_df: DataFrame, load_id: str
) -> DataFrame:
    """Add a load's deltas to the holdings unless already applied. An overflowed sum stays null."""
    target_df = holdings_df.selectExpr(*_HOLDING_KEY_COLUMNS, "struct(*) AS old")
    updates_df = deltas_df.selectExpr(
        *_HOLDING_KEY_COLUMNS, f"struct(*, {text_literal(load_id)} AS load) AS move"
    )
    total_exprs = (f"""CASE
            WHEN old IS NULL THEN move.{column}
            WHEN move.load != old.load THEN try_add(old.{column}, move.{column})
            ELSE old.{column}
        END AS {column}""" for column in ("received", "sent", "transfer_count"))
    return target_df.join(updates_df, _HOLDING_KEY_COLUMNS, "full").selectExpr(
        *_HOLDING_KEY_COLUMNS,
        *total_exprs,
        "greatest(old.last_block, move.last_block) AS last_block",
        "coalesce(move.load, old.load) AS load",
    )


def read_balances(lake: Lake) -> DataFrame:
    """Read the balances maintained by `stream_token_balances`."""
    balance_exprs = ("received - sent AS balance", "transfer_count", "last_block")
    return (
        _holdings_table(lake).read().selectExpr(*_HOLDING_KEY_COLUMNS, *balance_exprs)
    )


def stream_token_balances(
    lake: Lake, logs: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally update each holder's token balance from raw `logs`.

    Each batch atomically rewrites the buckets of the affected holdings, so its cost depends on
    the number of holdings and not on the length of their history.
    """
    state_table = KeyedTable(
        lake.spark,
        lake.path("streams/balances/transfers"),
        TOKEN_TRANSFER_FIELDS,
        LOGS.key,
    )
    table = _holdings_table(lake)

    def upsert_balances(batch_df: DataFrame, load_id: str) -> None:
        with cached(batch_df):
            deltas_df = holder_totals(state_table.insert(load_id, batch_df)).filter(
                IS_HOLDER
            )
        table.merge(
            _apply_balance_deltas(
                deltas_df, table.read(table.folders_of(deltas_df)), load_id
            )
        )

    return for_each_batch(
        lake,
        "balances",
        decode_transfer_logs(logs),
        upsert_balances,
        every,
        [state_table],
    )
