"""Row counts of the four raw tables by chunk, block or run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from chainloom.chain import CHUNK_BLOCKS
from chainloom.functions.sql import aliased_columns
from chainloom.operators.ranges import chunk_start
from chainloom.sources.schemas import RAW_TABLES, RawRows


def row_origins(raw: RawRows) -> DataFrame:
    """Return the table_name, run_id and block_number of every raw row."""
    origins = (
        df.selectExpr(
            f"'{table.name}' AS table_name",
            "run_id",
            f"{table.block_column} AS block_number",
        )
        for table, df in raw.items()
    )
    return reduce(DataFrame.union, origins)


def chunk_inventory(raw: RawRows) -> DataFrame:
    """Return the row count and the min and max block number for each table and chunk."""
    start = chunk_start("block_number")
    return (
        row_origins(raw)
        .groupBy(
            "table_name",
            *aliased_columns(
                chunk_start=start, chunk_end=f"{start} + {CHUNK_BLOCKS - 1}"
            ),
        )
        .agg(
            *aliased_columns(
                row_count="count(*)",
                min_block="min(block_number)",
                max_block="max(block_number)",
            )
        )
    )


def row_count_aggregates() -> dict[str, str]:
    """Return aggregate expressions over `row_origins` that count each table's rows."""
    return {
        f"{table.name.removesuffix('s')}_rows": f"count_if(table_name = '{table.name}')"
        for table in RAW_TABLES
    }


def count_rows_by_group(raw: RawRows, **group_by: str) -> DataFrame:
    """Return one row count column per table, grouped by SQL expressions over block_number."""
    return (
        row_origins(raw)
        .groupBy(*aliased_columns(**group_by))
        .agg(*aliased_columns(**row_count_aggregates()))
    )
