"""The staged pipeline from raw files to the warehouse: clean, enrich, unify, validate and load.

`run_stages` runs every stage in one plan. The individual stages write their output by block range,
so teams can inspect intermediate results or rerun a single stage.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from chainloom.chain import ALL_BLOCKS, BlockRange
from chainloom.execution import run_concurrently
from chainloom.functions.sql import aliased_columns, with_columns
from chainloom.jobs.warehouse import (
    BY_RUN,
    WarehouseLoad,
    load_warehouse,
    with_completeness,
)
from chainloom.plans import cleaning
from chainloom.plans.transfers import enrich_transfers, unify_transfers
from chainloom.sources.schemas import (
    BLOCKS,
    LOGS,
    TRACES,
    TRANSACTIONS,
    RawRows,
    RawTable,
)
from chainloom.storage.lake import Lake
from chainloom.storage.partitioned import RangePartitionedTable

log = logging.getLogger(__name__)


class _CleaningSpec(NamedTuple):
    output: str
    clean: Callable[[DataFrame, Sequence[str]], DataFrame]
    lacks_value: str


_CLEANING_SPECS = {
    BLOCKS: _CleaningSpec("blocks", cleaning.clean_blocks, "gas_used IS NULL"),
    TRANSACTIONS: _CleaningSpec(
        "transactions", cleaning.clean_transactions, "value IS NULL"
    ),
    TRACES: _CleaningSpec("traces", cleaning.clean_traces, "value_missing"),
    LOGS: _CleaningSpec("token_transfers", cleaning.token_transfers, "value IS NULL"),
}


def clean_stage(lake: Lake, raw: RawRows, blocks: BlockRange = ALL_BLOCKS) -> DataFrame:
    """Clean a block range's raw rows separately for each run and overwrite that range's output.

    Empty tables are skipped. Returns input and output row counts per run and output table.
    """

    def clean_table(table: RawTable) -> DataFrame:
        spec = _CLEANING_SPECS[table]
        raw_df = raw[table].filter(blocks.covers(table.block_column))
        key_exprs = ("run_id", f"'{spec.output}' AS table_name")
        input_flags = raw_df.selectExpr(
            *key_exprs, "false AS written", "false AS lacks_value"
        )
        if raw_df.isEmpty():
            log.warning("No raw %s in %s; skipped", table.name, blocks)
            return input_flags
        output_table = lake.cleaned(spec.output)
        output_table.replace_range(spec.clean(raw_df, BY_RUN), blocks)
        output_flags = output_table.read_range(blocks).selectExpr(
            *key_exprs, "true", spec.lacks_value
        )
        return input_flags.union(output_flags)

    return (
        reduce(DataFrame.union, run_concurrently(lake.spark, clean_table, raw))
        .groupBy("run_id", "table_name")
        .agg(
            *aliased_columns(
                rows_in="count_if(NOT written)",
                rows_out="count_if(written)",
                rows_without_value="count_if(lacks_value)",
            )
        )
    )


def enrich_stage(
    lake: Lake, transfers: DataFrame, blocks: BlockRange = ALL_BLOCKS
) -> int:
    """Write a range's token transfers enriched from the token file, and return the row count."""
    enriched = enrich_transfers(transfers, lake.token_file.read(required=True))
    return _replace(lake.enriched_transfers, enriched, blocks)


def unify_stage(
    lake: Lake, traces: DataFrame, transfers: DataFrame, blocks: BlockRange = ALL_BLOCKS
) -> int:
    """Write a range's native and token transfers to one table, and return the row count."""
    return _replace(
        lake.unified_transfers, unify_transfers(traces, transfers, BY_RUN), blocks
    )


def _replace(table: RangePartitionedTable, df: DataFrame, blocks: BlockRange) -> int:
    table.replace_range(df, blocks)
    row_count = table.read_range(blocks).count()
    log.info("Wrote %d rows to %s", row_count, table.path)
    return row_count


def run_stages(
    lake: Lake, raw: RawRows, runs: DataFrame, metadata: DataFrame
) -> WarehouseLoad:
    """Run every stage on the raw rows of all `runs` at once, processing each run independently.

    See `load_warehouse` for the schema of `runs`.
    """
    enriched = enrich_transfers(cleaning.token_transfers(raw[LOGS], BY_RUN), metadata)
    unified = unify_transfers(
        cleaning.paying_traces(raw[TRACES], BY_RUN), enriched, BY_RUN
    )
    transactions = cleaning.clean_transactions(raw[TRANSACTIONS], BY_RUN)
    return load_warehouse(lake, runs, raw[BLOCKS], transactions, unified)


def assign_runs(raw: RawRows, run_id_fn: Callable[[str], str]) -> RawRows:
    """Derive run_id from the block number, regardless of which extraction ingested the row."""
    return {
        table: with_columns(df, run_id=run_id_fn(table.block_column))
        for table, df in raw.items()
    }


def read_as_single_run(lake: Lake, blocks: BlockRange) -> tuple[RawRows, DataFrame]:
    """Return a range's raw rows and a single run record, using the first block as the run ID."""
    if not blocks.is_closed:
        raise ValueError("a run needs both a start and an end block")
    raw = assign_runs(lake.read_raw(blocks), lambda _: f"{blocks.first}L")
    run = lake.spark.sql(
        f"SELECT {blocks.first}L AS run_id, run_id AS first_block, {blocks.last}L AS last_block"
    )
    return raw, with_completeness(run, raw)


def _read_required_range(table: RangePartitionedTable, blocks: BlockRange) -> DataFrame:
    table.require()
    return table.read_range(blocks)


def run_range(lake: Lake, blocks: BlockRange) -> WarehouseLoad:
    """Run all stages on one block range of the lake's raw files."""
    return run_stages(
        lake, *read_as_single_run(lake, blocks), lake.token_file.read(required=True)
    )


def clean_range(lake: Lake, blocks: BlockRange) -> DataFrame:
    """Run the clean stage on one block range of the lake's raw files."""
    raw, _ = read_as_single_run(lake, blocks)
    return clean_stage(lake, raw, blocks)


def enrich_range(lake: Lake, blocks: BlockRange) -> int:
    """Run the enrich stage on an already cleaned block range."""
    return enrich_stage(
        lake, _read_required_range(lake.cleaned("token_transfers"), blocks), blocks
    )


def unify_range(lake: Lake, blocks: BlockRange) -> int:
    """Run the unify stage on an already enriched block range."""
    traces = _read_required_range(lake.cleaned("traces"), blocks)
    return unify_stage(
        lake, traces, _read_required_range(lake.enriched_transfers, blocks), blocks
    )


def materialize_range(lake: Lake, blocks: BlockRange) -> WarehouseLoad:
    """Validate an already unified block range and load it into the warehouse."""
    raw, run = read_as_single_run(lake, blocks)
    transactions, unified = (
        with_columns(_read_required_range(table, blocks), run_id=f"{blocks.first}L")
        for table in (lake.cleaned("transactions"), lake.unified_transfers)
    )
    return load_warehouse(lake, run, raw[BLOCKS], transactions, unified)
