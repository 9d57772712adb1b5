"""Compaction of the small files produced by frequent loads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from chainloom.execution import run_concurrently
from chainloom.functions.sql import aliased_columns
from chainloom.operators.ranges import chunk_start
from chainloom.sources.schemas import RAW_TABLES, RawTable
from chainloom.storage.lake import Lake


def compact_landing(lake: Lake) -> DataFrame:
    """Compact each landing table's new loads, sorted by block. Concurrent loads are safe.

    Returns each table's statistics per 500 blocks and its file counts before and after.
    """

    def compact_table(table: RawTable) -> DataFrame:
        landing_table = lake.landing(table)
        files_before = len(landing_table.read().inputFiles())
        landing_table.compact([table.block_column, "id"])
        compacted_df = landing_table.read()
        hash_column = "hash" if "hash" in table.columns else "transaction_hash"
        id_expr = "id" if table.key.nullable else "NULL"
        return (
            compacted_df.groupBy(
                *aliased_columns(range_start=chunk_start(table.block_column))
            )
            .agg(
                *aliased_columns(
                    row_count="count(*)",
                    hash_count=f"count(DISTINCT {hash_column})",
                    id_sum=f"sum(CAST({id_expr} AS DECIMAL(28, 0)))",
                )
            )
            .selectExpr(
                f"'{table.name}' AS table_name",
                "*",
                f"{files_before}L AS files_before",
                f"{len(compacted_df.inputFiles())}L AS files_after",
            )
        )

    return reduce(
        DataFrame.union, run_concurrently(lake.spark, compact_table, RAW_TABLES)
    )


def compact_control_tables(lake: Lake) -> None:
    """Compact the small control tables that receive a load on every scheduled run."""
    tables = [lake.token_table, lake.token_queue, lake.feed_files]
    tables += [lake.run_reports, lake.run_ledger]
    run_concurrently(
        lake.spark, lambda table: table.compact(table.read().columns[:1]), tables
    )
