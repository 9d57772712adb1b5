"""Chunking, gap detection and range joins over block numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chainloom.chain import CHUNK_BLOCKS, INITIAL_MARK
from chainloom.functions.sql import aliased_columns
from chainloom.operators.joins import lookup
from chainloom.operators.ordering import with_running_total

_CHUNKS_PER_SPAN = 100_000
_GRID_STEP_BITS = 8
_GRIDS = f"explode(sequence(0, 63, {_GRID_STEP_BITS})) AS grid"


def chunk_start(
    block: str, size: int = CHUNK_BLOCKS, origin: int = INITIAL_MARK + 1
) -> str:
    """Return SQL for the first block number of a block's chunk, with chunks aligned to `origin`."""
    return f"({block} - pmod({block} - {origin % size}, {size}))"


def split_into_chunks(
    ranges: DataFrame, start: str, end: str, size: int = CHUNK_BLOCKS
) -> DataFrame:
    """Split each inclusive range into chunks from its start: chunk_start, chunk_end, block_count.

    Ranges are first split into spans and rebalanced across tasks, so a long range causes no skew.
    """
    span_size = size * _CHUNKS_PER_SPAN
    block_count = f"least({size - 1}, {end} - chunk_start) + 1"
    return (
        ranges.filter(f"{start} <= {end}")
        .selectExpr("*", f"explode(sequence({start}, {end}, {span_size})) AS _span")
        .hint("rebalance")
        .selectExpr(
            "*",
            f"explode(sequence(_span, _span + least({span_size - 1}, {end} - _span), {size})) "
            "AS chunk_start",
        )
        .selectExpr(
            "chunk_start",
            f"chunk_start - 1 + {block_count} AS chunk_end",
            f"{block_count} AS block_count",
            *ranges.columns,
        )
    )


def find_gaps(df: DataFrame, column: str) -> DataFrame:
    """Return the ranges missing between the values of `column`, as gap_start and gap_end.

    Each value n emits +1 at n and -1 at n + 1. These cancel out for consecutive values, so only
    the gap boundaries need to be sorted and paired.
    """
    boundaries = (
        df.selectExpr(f"{column} AS present")
        .filter("present IS NOT NULL")
        .distinct()
        .selectExpr("stack(2, present, 1, present + 1, -1) AS (border, step)")
        .groupBy("border")
        .agg(*aliased_columns(step="sum(step)"))
        .filter("step != 0")
    )
    return (
        with_running_total(boundaries, [], ["border"], "1")
        .groupBy(*aliased_columns(gap="running_total DIV 2"))
        .agg(*aliased_columns(gap_start="min(border)", gap_end="max(border) - 1"))
        .filter("gap_start <= gap_end")
        .drop("gap")
    )


def find_last_covering_run(blocks: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each covered block_number with `covering_run`, the highest run_id that covers it.

    This range join runs as an equi-join on eight grids with cells of 1, 256, 65,536, ... blocks.
    On each grid, a range maps to the cells it fully covers at either end; the next grid covers
    its middle. Each cell keeps only its latest run, so overlapping ranges cause no join fan-out.
    """
    cells = (
        _ranges_to_grid_cells(runs)
        .groupBy("grid", "cell")
        .agg(*aliased_columns(run_id="max(run_id)"))
    )
    return (
        _join_on_grid_cells(blocks.select("block_number").distinct(), cells)
        .groupBy("block_number")
        .agg(*aliased_columns(covering_run="max(run_id)"))
    )


def find_next_covering_run(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Return distinct rows with `covering_run`, the lowest run_id above `after_run` that covers
    their block_number. A null `after_run` means no lower bound. Unmatched rows are dropped.
    """
    return (
        _join_on_grid_cells(df, _ranges_to_grid_cells(runs))
        .filter("after_run IS NULL OR run_id > after_run")
        .groupBy(*df.columns)
        .agg(*aliased_columns(covering_run="min(run_id)"))
    )


def _ranges_to_grid_cells(runs: DataFrame) -> DataFrame:
    cell_mask = "((1L << grid) - 1)"
    max_offset = f"least(high - low, {2**_GRID_STEP_BITS - 1})"
    edge_cells = f"array_union(sequence(low, low + {max_offset}), sequence(high - {max_offset}, high))"
    return (
        runs.selectExpr("*", _GRIDS)
        .selectExpr(
            "run_id",
            "grid",
            f"(first_block >> grid) + int((first_block & {cell_mask}) != 0) AS low",
            f"(last_block >> grid) - int((~last_block & {cell_mask}) != 0) AS high",
        )
        .filter("low <= high")
        .selectExpr("run_id", "grid", f"explode({edge_cells}) AS cell")
    )


def _join_on_grid_cells(df: DataFrame, cells: DataFrame) -> DataFrame:
    probes = df.selectExpr("*", _GRIDS).selectExpr("*", "block_number >> grid AS cell")
    # Hint a sort-merge join: size estimates ignore `explode` and could trigger an oversized broadcast.
    return lookup(probes, cells.hint("merge"), ["grid", "cell"], "inner")
