"""Command-line interface for running jobs manually or from a scheduler."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from chainloom.chain import BlockRange
from chainloom.files import MissingInputError
from chainloom.jobs import compaction, extraction, metadata, models, scheduled, stages
from chainloom.jobs.feed_index import read_lines_after_watermark
from chainloom.jobs.run_ledger import run_range_with_ledger
from chainloom.jobs.sql_access import register_sql_catalog
from chainloom.jobs.warehouse import WarehouseLoad
from chainloom.plans.cleaning import decode_transfer_logs
from chainloom.plans.inventory import chunk_inventory
from chainloom.plans.models import MODELS
from chainloom.quality.audits import schema_audit
from chainloom.quality.checks import ValidationError
from chainloom.queries.catalog import discover_queries
from chainloom.session import build_session
from chainloom.sources.feed_files import read_feed_files, stream_feed_files
from chainloom.sources.inputs import read_input
from chainloom.sources.schemas import LOGS, RAW_TABLES
from chainloom.storage.lake import Lake
from chainloom.streaming import ingest, marts, reorgs, transfers

log = logging.getLogger(__name__)

Args = argparse.Namespace
Command = Callable[[SparkSession, Args], DataFrame | None]

_STREAMS = {
    "landing": ingest.stream_ingest,
    "token-queue": ingest.stream_new_tokens,
    "facts": transfers.stream_fact_transfers,
    "current-chain": reorgs.stream_reorg_rollback,
    "network-mart": marts.stream_daily_network_activity,
    "token-mart": marts.stream_daily_token_activity,
}
_OPTIONS = {
    "lake": {"help": "root folder of the stored tables"},
    "feed": {"help": "folder of newline-delimited JSON files of block messages"},
    "calls": {"help": "Parquet table of the token contracts' answers"},
    "start-block": {"type": int, "help": "first block number"},
    "end-block": {"type": int, "help": "last block number, inclusive"},
    "job": {
        "help": "name of the mark; by default the target: raw, landing or warehouse"
    },
    "tokens": {
        "nargs": "+",
        "metavar": "ADDRESS",
        "help": "tokens to add, transferred or not",
    },
    "select": {
        "nargs": "+",
        "choices": MODELS,
        "metavar": "MODEL",
        "help": "build only these",
    },
    "into": {"choices": _STREAMS},
    "every": {"help": "keep running at this interval, such as '15 minutes'"},
    "batch-bytes": {
        "type": int,
        "help": "work off a backlog in batches of about this size",
    },
    "name": {
        "choices": discover_queries(),
        "metavar": "QUERY",
        "help": "one of: %(choices)s",
    },
    "statement": {"help": "Spark SQL, such as 'FROM facts.daily_token_activity'"},
    "data": {"help": "folder of input tables"},
    "output": {"help": "new folder for the whole result as Parquet"},
}
_RANGE = ("start-block", "end-block")
_COMMANDS: dict[Command, tuple[Sequence[str], Sequence[str]]] = {}


def command(
    *required: str, optional: Sequence[str] = ()
) -> Callable[[Command], Command]:
    """Register a function as a subcommand named after it, with the given `_OPTIONS`."""

    def register(handler: Command) -> Command:
        _COMMANDS[handler] = (required, optional)
        return handler

    return register


@command("lake", "feed", optional=(*_RANGE, "job"))
def extract_raw(spark: SparkSession, args: Args) -> DataFrame:
    """Extract a block range, or all blocks after the job's watermark, into the four raw tables."""
    lake = Lake(spark, args.lake)
    job = args.job or "raw"
    if args.blocks.is_everything:
        lines = read_lines_after_watermark(lake, args.feed, job)
        block_range = None
    else:
        lines = read_feed_files(spark, args.feed)
        block_range = args.blocks
    return chunk_inventory(
        lake.read_raw(extraction.extract_to_raw_files(lake, lines, block_range, job))
    )


@command("lake", "feed", optional=(*_RANGE, "job"))
def extract_landing(spark: SparkSession, args: Args) -> DataFrame:
    """Insert feed rows into the landing tables, skipping existing keys."""
    lake = Lake(spark, args.lake)
    lines = read_feed_files(spark, args.feed)
    return extraction.extract_to_landing(
        lake, lines, args.blocks, args.job or "landing"
    )


@command("lake", "feed", optional=["job"])
def resume(spark: SparkSession, args: Args) -> DataFrame:
    """Load the blocks after the job's watermark into the landing tables."""
    lake = Lake(spark, args.lake)
    job = args.job or "landing"
    extraction.resume_extraction(
        lake, read_lines_after_watermark(lake, args.feed, job), job
    )
    return lake.marks.next_ranges()


@command("lake")
def compact(spark: SparkSession, args: Args) -> DataFrame:
    """Compact small files in the landing and control tables."""
    lake = Lake(spark, args.lake)
    compaction.compact_control_tables(lake)
    inventory = compaction.compact_landing(lake)
    return inventory.select("table_name", "files_before", "files_after").distinct()


@command("lake", "feed")
def quarantine(spark: SparkSession, args: Args) -> DataFrame:
    """Quarantine the feed lines that extraction skips."""
    lines = read_feed_files(spark, args.feed)
    return (
        extraction.quarantine_lines(Lake(spark, args.lake), lines)
        .groupBy("reason")
        .count()
    )


@command("lake", *_RANGE)
def clean(spark: SparkSession, args: Args) -> DataFrame:
    """Cast and deduplicate a block range of the raw tables."""
    return stages.clean_range(Lake(spark, args.lake), args.blocks)


@command("lake", *_RANGE)
def enrich(spark: SparkSession, args: Args) -> None:
    """Add token metadata to a cleaned range's token transfers."""
    stages.enrich_range(Lake(spark, args.lake), args.blocks)


@command("lake", *_RANGE)
def unify(spark: SparkSession, args: Args) -> None:
    """Union an enriched range's native and token transfers into one table."""
    stages.unify_range(Lake(spark, args.lake), args.blocks)


@command("lake", *_RANGE)
def materialize(spark: SparkSession, args: Args) -> DataFrame:
    """Validate a unified range and load it into the warehouse."""
    return _get_validated_report(
        stages.materialize_range(Lake(spark, args.lake), args.blocks)
    )


@command("lake", *_RANGE, optional=["calls"])
def run_stages(spark: SparkSession, args: Args) -> DataFrame:
    """Run all stages for a range: clean, add missing tokens, enrich, unify, validate and load."""
    lake = Lake(spark, args.lake)
    return _get_validated_report(
        run_range_with_ledger(lake, args.blocks, _read_metadata_calls(spark, args))
    )


@command("lake", "calls", optional=("tokens", *_RANGE))
def refresh_token_file(spark: SparkSession, args: Args) -> DataFrame:
    """Add requested tokens and tokens found in the raw logs to the token CSV file."""
    lake = Lake(spark, args.lake)
    token_transfers = decode_transfer_logs(lake.raw(LOGS).read_range(args.blocks))
    return metadata.refresh_token_file(
        lake,
        _read_metadata_calls(spark, args),
        token_transfers,
        *_resolve_token_scope(spark, args),
    )


@command("lake", "calls", optional=("tokens", *_RANGE))
def load_token_table(spark: SparkSession, args: Args) -> DataFrame:
    """Add requested tokens and tokens found in the landing logs to the token table."""
    lake = Lake(spark, args.lake)
    logs = lake.landing(LOGS).read()
    return metadata.load_token_table(
        lake,
        _read_metadata_calls(spark, args),
        logs,
        *_resolve_token_scope(spark, args),
    )


@command("lake", "calls")
def apply_queued_tokens(spark: SparkSession, args: Args) -> DataFrame:
    """Load metadata for queued tokens with contract call results and backfill stored transfers."""
    return metadata.apply_queued_tokens(
        Lake(spark, args.lake), _read_metadata_calls(spark, args)
    )


@command("lake", optional=["select"])
def build_models(spark: SparkSession, args: Args) -> DataFrame:
    """Build the views, facts and marts over the landing tables."""
    return models.build_model_report(
        models.build_models(Lake(spark, args.lake), select=args.select)
    )


@command("lake", "feed", optional=("calls", "job"))
def scheduled_load(spark: SparkSession, args: Args) -> DataFrame:
    """Incrementally load the feed into the warehouse, 1,000 blocks per run."""
    lake = Lake(spark, args.lake)
    job = args.job or "warehouse"
    lines = read_lines_after_watermark(lake, args.feed, job)
    if failures := scheduled.scheduled_range_load(
        lake, lines, _read_metadata_calls(spark, args), job
    ):
        raise ValidationError("A range of fact_transfers", failures)
    return lake.run_ledger.read().orderBy("checked_at", "run_id", ascending=False)


@command("lake", "feed", optional=("calls", "job"))
def scheduled_refresh(spark: SparkSession, args: Args) -> DataFrame:
    """Incrementally load the feed into the landing tables and rebuild all models."""
    lake = Lake(spark, args.lake)
    job = args.job or "landing"
    lines = read_lines_after_watermark(lake, args.feed, job)
    built_models = scheduled.scheduled_model_refresh(
        lake, lines, _read_metadata_calls(spark, args), job
    )
    return models.build_model_report(built_models)


@command("lake", "feed", "into", optional=("every", "batch-bytes"))
def stream(spark: SparkSession, args: Args) -> None:
    """Run a streaming query that processes feed files as they arrive."""
    lake = Lake(spark, args.lake)
    lines = stream_feed_files(spark, args.feed, args.batch_bytes)
    _STREAMS[args.into](lake, lines, every=args.every).awaitTermination()


@command("lake")
def audit_schemas(spark: SparkSession, args: Args) -> DataFrame:
    """Report the actual schemas of the raw table files."""
    lake = Lake(spark, args.lake)
    return schema_audit(
        spark, {table.name: lake.raw(table).path for table in RAW_TABLES}
    )


@command("lake", "statement", optional=["output"])
def sql(spark: SparkSession, args: Args) -> DataFrame:
    """Query the staging views and the tables in `landing`, `facts` and `warehouse`."""
    register_sql_catalog(Lake(spark, args.lake))
    return _write_and_reload(spark.sql(args.statement), args.output)


@command("name", "data", optional=["output"])
def query(spark: SparkSession, args: Args) -> DataFrame:
    """Run any job or report over a directory of input tables."""
    return _write_and_reload(
        discover_queries()[args.name](spark, args.data), args.output
    )


def _write_and_reload(df: DataFrame, output_dir: str | None) -> DataFrame:
    if output_dir is None:
        return df
    df.write.parquet(output_dir)
    return df.sparkSession.read.parquet(output_dir)


def _read_metadata_calls(spark: SparkSession, args: Args) -> DataFrame | None:
    return read_input(spark, "metadata_calls", args.calls) if args.calls else None


def _resolve_token_scope(
    spark: SparkSession, args: Args
) -> tuple[DataFrame | None, BlockRange | None]:
    """Return the requested tokens and the block range; each is None if not specified."""
    tokens_query = "SELECT explode(:tokens) AS token_address"
    requested_tokens = (
        spark.sql(tokens_query, args={"tokens": args.tokens}) if args.tokens else None
    )
    return requested_tokens, None if args.blocks.is_everything else args.blocks


def _get_validated_report(load: WarehouseLoad) -> DataFrame:
    load.require_valid()
    return load.report


def _parse_args(argv: Sequence[str] | None) -> Args:
    parser = argparse.ArgumentParser(prog="chainloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, (required, optional) in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, start_block=None, end_block=None)
        for option in (*required, *optional):
            subparser.add_argument(
                f"--{option}", required=option in required, **_OPTIONS[option]
            )
    args = parser.parse_args(argv)
    try:
        args.blocks = BlockRange(args.start_block, args.end_block)
    except ValueError as error:
        parser.error(str(error))
    return args


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and preview its report. Return 1 on failed validation or missing input."""
    args = _parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("chainloom").setLevel(logging.INFO)
    try:
        report = args.run(SparkSession.getActiveSession() or build_session(), args)
    except (MissingInputError, ValidationError) as error:
        log.error("%s", error)
        return 1
    if report is not None:
        report.show(40, truncate=False)
    return 0
