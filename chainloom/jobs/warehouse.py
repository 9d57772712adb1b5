"""Validate and load dim_transactions and fact_transfers for any number of runs at once."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from chainloom.execution import ScratchSpace, checkpointed, in_background
from chainloom.functions.sql import aliased_columns
from chainloom.plans.transfers import dim_transactions, fact_transfers
from chainloom.quality.checks import FACT_CHECKS, ValidationError, count_failures
from chainloom.sources.schemas import RawRows
from chainloom.storage.lake import Lake
from chainloom.storage.loads import generate_load_name
from chainloom.storage.partitioned import RangePartitionedTable

log = logging.getLogger(__name__)

BY_RUN = ("run_id",)


@dataclass(frozen=True)
class WarehouseLoad:
    """The result of a warehouse load.

    `report` has one row per run, `failures` the failing row count per failed check, and
    `total_rows` each table's row count after the load. `tallies` has the fact count per run and
    block in checked_rows.
    """

    report: DataFrame
    failures: dict[str, int]
    total_rows: dict[str, int]
    tallies: DataFrame

    def require_valid(self) -> None:
        """Raise `ValidationError` if any run failed its checks."""
        if self.failures:
            raise ValidationError("fact_transfers", self.failures)


def with_completeness(runs: DataFrame, raw: RawRows) -> DataFrame:
    """Add a `complete` column that is true if every raw table has at least one row for the run."""
    source_bits = (
        df.selectExpr("run_id", f"{2**i} AS bit") for i, df in enumerate(raw.values())
    )
    bitmasks = (
        reduce(DataFrame.union, source_bits)
        .groupBy("run_id")
        .agg(*aliased_columns(bits="bit_or(bit)"))
    )
    return runs.join(bitmasks, "run_id", "left").selectExpr(
        *runs.columns, f"bits <=> {2 ** len(raw) - 1} AS complete"
    )


def load_warehouse(
    lake: Lake,
    runs: DataFrame,
    blocks: DataFrame,
    transactions: DataFrame,
    transfers: DataFrame,
) -> WarehouseLoad:
    """Overwrite the block range of every run whose facts pass validation, in run order.

    `runs` has run_id, first_block, last_block and `complete`; incomplete runs are skipped. The raw
    `blocks`, cleaned `transactions` and unified `transfers` must include run_id. A failed or
    skipped run changes neither table and doesn't block other runs. The report is also persisted.

    Transfers are decoded once, written to scratch space and validated there. Warehouse rows are
    built only after validation, and only for the runs that pass.
    """
    group_keys = [*BY_RUN, "block_number"]
    tx_counts = transactions.groupBy(*group_keys).agg(
        *aliased_columns(transactions="count(*)")
    )
    with ScratchSpace(lake.spark) as scratch, in_background(lake.spark) as submit:
        checkpoint_futures = [submit(checkpointed, df) for df in (runs, tx_counts)]
        transfers = scratch.keep("transfers", transfers)
        runs, tx_counts = (future.result() for future in checkpoint_futures)
        check_counts = checkpointed(count_failures(transfers, FACT_CHECKS, group_keys))
        block_metrics = check_counts.unionByName(tx_counts, allowMissingColumns=True)
        report = lake.run_reports.write(
            generate_load_name("runs"), _build_run_report(runs, block_metrics)
        )

        def load_table(table: RangePartitionedTable, df: DataFrame) -> int:
            table.replace_runs(df, report.filter("status = 'loaded'"), block_metrics)
            return table.read().count()

        dim_future = submit(
            load_table,
            lake.dim_transactions,
            dim_transactions(transactions, blocks, BY_RUN),
        )
        fact_future = submit(
            load_table, lake.fact_transfers, fact_transfers(transfers, blocks, BY_RUN)
        )
        failures = _log_outcome(report)
        total_rows = {
            "dim_transactions": dim_future.result(),
            "fact_transfers": fact_future.result(),
        }
    log.info("The warehouse now holds %s rows", total_rows)
    return WarehouseLoad(report, failures, total_rows, check_counts)


def _build_run_report(runs: DataFrame, block_metrics: DataFrame) -> DataFrame:
    counters = [check.counter for check in FACT_CHECKS]
    sum_exprs = {
        name: f"sum({name})" for name in ("checked_rows", "transactions", *counters)
    }
    status_expr = f"""CASE
        WHEN NOT complete THEN 'skipped'
        WHEN {" + ".join(counters)} > 0 THEN 'failed'
        ELSE 'loaded'
    END"""
    return runs.join(
        block_metrics.groupBy("run_id").agg(*aliased_columns(**sum_exprs)),
        "run_id",
        "left",
    ).selectExpr(
        "run_id",
        "first_block",
        "last_block",
        f"{status_expr} AS status",
        *(
            f"IF(complete, coalesce({counter}, 0), 0) AS {counter}"
            for counter in counters
        ),
        "IF(status = 'loaded', coalesce(checked_rows, 0), 0) AS fact_rows",
        "IF(status = 'loaded', coalesce(transactions, 0), 0) AS transaction_rows",
        "current_timestamp() AS checked_at",
    )


def _log_outcome(report: DataFrame) -> dict[str, int]:
    """Log run counts by status and return the number of failing rows per failed check."""
    summary = report.selectExpr(
        *(
            f"count_if(status = '{status}') AS {status}"
            for status in ("loaded", "failed", "skipped")
        ),
        *(f"sum({check.counter}) AS {check.counter}" for check in FACT_CHECKS),
    ).first()
    log.info("Runs: %d loaded, %d failed, %d skipped", *summary[:3])
    counts_by_check = {check.name: summary[check.counter] for check in FACT_CHECKS}
    failures = {name: count for name, count in counts_by_check.items() if count}
    for name, count in failures.items():
        log.warning(
            "Check '%s' failed for %d rows; their runs were not loaded", name, count
        )
    return failures
