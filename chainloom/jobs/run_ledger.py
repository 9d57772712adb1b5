"""The full staged pipeline with metadata refresh and a per-run ledger of warehouse changes."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from chainloom.chain import ALL_BLOCKS, BlockRange
from chainloom.execution import ScratchSpace
from chainloom.functions.sql import aliased_columns, text_literal
from chainloom.jobs.metadata import refresh_token_file
from chainloom.jobs.stages import read_as_single_run, run_stages
from chainloom.jobs.warehouse import BY_RUN, WarehouseLoad
from chainloom.operators.ordering import with_running_total
from chainloom.operators.ranges import find_next_covering_run
from chainloom.plans.cleaning import token_transfers
from chainloom.quality.checks import FACT_CHECKS
from chainloom.sources.schemas import LOGS, RawRows
from chainloom.storage.lake import Lake
from chainloom.storage.loads import generate_load_name

_COUNT_COLUMNS = ("tokens_added", "facts_deleted")


def run_with_ledger(
    lake: Lake, raw: RawRows, runs: DataFrame, calls: DataFrame | None = None
) -> WarehouseLoad:
    """Add the runs' transferred tokens to the token file, load the runs and write the ledger.

    The returned report holds the new ledger rows. No tokens are added without `calls`. A run
    depends only on its own tokens, so adding all tokens up front produces the same facts as
    adding them run by run.
    """
    with ScratchSpace(lake.spark) as scratch:
        metrics = runs.selectExpr("run_id", "0L AS tokens_added").filter("false")
        if calls is not None:
            run_logs = raw[LOGS].join(runs.select("run_id"), "run_id", "left_semi")
            first_seen = token_transfers(run_logs, BY_RUN).groupBy("token_address")
            first_seen = first_seen.agg(
                *aliased_columns(run_id="min(run_id)", block_number="min(block_number)")
            )
            first_seen = scratch.keep("tokens", first_seen)
            new_tokens = refresh_token_file(lake, calls, first_seen, blocks=ALL_BLOCKS)
            metrics = first_seen.join(new_tokens, "token_address").selectExpr(
                "run_id", "1L AS tokens_added"
            )

        existing_counts = lake.fact_transfers.read_span(runs).groupBy("block_number")
        existing_counts = scratch.keep(
            "stored", existing_counts.agg(*aliased_columns(facts="count(*)"))
        )
        load = run_stages(lake, raw, runs, lake.token_file.read())
        metrics = metrics.unionByName(
            _count_deleted_facts(load, existing_counts), allowMissingColumns=True
        )
        ledger = lake.run_ledger.write(
            generate_load_name("runs"), _build_ledger(load, metrics)
        )
    return replace(load, report=ledger)


def run_range_with_ledger(
    lake: Lake, blocks: BlockRange, calls: DataFrame | None
) -> WarehouseLoad:
    """Call `run_with_ledger` on one block range of raw files. Requires `calls` or a token file."""
    lake.token_file.read(required=calls is None)
    return run_with_ledger(lake, *read_as_single_run(lake, blocks), calls)


def _count_deleted_facts(load: WarehouseLoad, existing_counts: DataFrame) -> DataFrame:
    """Attribute deleted fact counts to the next loaded run whose range covers their block."""
    loaded_runs = load.report.filter("status = 'loaded'")
    added_counts = load.tallies.join(loaded_runs, "run_id", "left_semi")
    fact_counts = added_counts.selectExpr(
        "block_number", "checked_rows AS facts", "run_id AS after_run"
    )
    fact_counts = fact_counts.unionByName(existing_counts, allowMissingColumns=True)
    deleted_counts = find_next_covering_run(fact_counts, loaded_runs)
    return deleted_counts.selectExpr("covering_run AS run_id", "facts AS facts_deleted")


def _build_ledger(load: WarehouseLoad, metrics: DataFrame) -> DataFrame:
    run_totals = metrics.groupBy("run_id").agg(
        *aliased_columns(**{name: f"sum({name})" for name in _COUNT_COLUMNS})
    )
    runs = load.report.join(run_totals, "run_id", "left").fillna(
        0, list(_COUNT_COLUMNS)
    )
    failed_check_exprs = (
        f"IF({check.counter} > 0, {text_literal(check.name)}, NULL)"
        for check in FACT_CHECKS
    )
    failure_count_exprs = (f"nullif({check.counter}, 0)" for check in FACT_CHECKS)
    return with_running_total(
        runs, [], ["run_id"], "fact_rows - facts_deleted"
    ).selectExpr(
        "*",
        f"coalesce({', '.join(failed_check_exprs)}) AS failed_check",
        f"coalesce({', '.join(failure_count_exprs)}, 0) AS failing_rows",
        "fact_rows AS facts_added",
        f"{load.total_rows['fact_transfers']} - group_total + running_total AS facts_after",
    )
