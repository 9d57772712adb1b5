"""Bulk loading of many runs in one pass, with the same result as loading them sequentially."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from chainloom.execution import run_concurrently
from chainloom.functions.sql import digest, aliased_columns
from chainloom.operators.joins import lookup
from chainloom.operators.ordering import with_running_total
from chainloom.plans.inventory import row_origins
from chainloom.sources.schemas import RawRows, RawTable
from chainloom.storage.lake import Lake
from chainloom.storage.partitioned import RangePartitionedTable

log = logging.getLogger(__name__)


def insert_runs(lake: Lake, table: RawTable, df: DataFrame, load: str) -> DataFrame:
    """Insert raw rows with new keys into a landing table as `load`, ordered by run_id and id.

    Returns per-run counts of incoming, inserted, skipped and conflicting rows (skipped rows that
    differ from the stored row), and the table's row count after the run.
    """
    target = lake.landing(table)
    inserted_counts_df = (
        target.insert(load, df, "struct(run_id, id)").groupBy("run_id").count()
    )

    join_keys = table.key.columns
    row_hash = digest(table.columns)
    stored_df = (
        target.read()
        .filter(table.key.complete)
        .selectExpr(*join_keys, f"{row_hash} AS stored")
    )
    run_stats_df = (
        lookup(
            df.selectExpr("run_id", *join_keys, f"{row_hash} AS offered"),
            stored_df,
            join_keys,
        )
        .groupBy("run_id")
        .agg(
            *aliased_columns(
                rows_offered="count(*)", rows_conflicting="count_if(offered != stored)"
            )
        )
        .join(inserted_counts_df, "run_id", "left")
        .selectExpr("*", "coalesce(count, 0) AS rows_inserted")
    )
    return with_running_total(run_stats_df, [], ["run_id"], "rows_inserted").selectExpr(
        "run_id",
        "rows_offered",
        "rows_inserted",
        "rows_offered - rows_inserted AS rows_skipped",
        "rows_conflicting",
        f"{target.read().count()} - group_total + running_total AS rows_after",
    )


def land_in_loads(lake: Lake, raw_dfs: RawRows, loads: int) -> None:
    """Load raw rows into the landing tables in up to `loads` batches, never splitting a run."""
    runs_df = with_running_total(
        row_origins(raw_dfs).select("run_id").distinct(), [], ["run_id"], "1"
    )
    run_ranges = runs_df.groupBy(
        *aliased_columns(load=f"(running_total - 1) * {loads} DIV group_total")
    )
    run_ranges = sorted(
        run_ranges.agg(
            *aliased_columns(low="min(run_id)", high="max(run_id)")
        ).collect()
    )

    def load_table(table: RawTable) -> None:
        for _, min_run_id, max_run_id in run_ranges:
            batch_df = raw_dfs[table].filter(
                f"run_id BETWEEN {min_run_id} AND {max_run_id}"
            )
            lake.landing(table).insert(f"runs-{min_run_id}-to-{max_run_id}", batch_df)

    run_concurrently(lake.spark, load_table, raw_dfs)


def replace_run_ranges(
    table: RangePartitionedTable, df: DataFrame, runs_df: DataFrame
) -> int:
    """Overwrite the block range of each non-empty run and return the table's new row count."""
    table.replace_runs(df, runs_df.join(df.select("run_id").distinct(), "run_id"))
    row_count = table.read().count()
    log.info("%s now holds %d rows", table.path, row_count)
    return row_count
