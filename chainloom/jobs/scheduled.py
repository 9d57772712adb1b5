"""Scheduled incremental jobs. Each resumes from its watermark and catches up with the feed."""

from __future__ import annotations

from collections import Counter
from functools import partial

from pyspark.sql import DataFrame

from chainloom.chain import SCHEDULED_RUN_BLOCKS, BlockRange
from chainloom.execution import ScratchSpace
from chainloom.jobs.extraction import MAIN_JOB, land_messages, staged_commits, store_raw
from chainloom.jobs.metadata import apply_queued_tokens, load_token_table, queue_tokens
from chainloom.jobs.models import build_models
from chainloom.jobs.run_ledger import run_with_ledger
from chainloom.jobs.stages import assign_runs
from chainloom.operators.ranges import chunk_start
from chainloom.plans.cleaning import decode_transfer_logs
from chainloom.sources.feed import parse_messages_in_range
from chainloom.sources.schemas import BLOCKS, LOGS
from chainloom.storage.lake import Lake

RUNS_PER_COMMIT = 1_000


def scheduled_range_load(
    lake: Lake,
    lines: DataFrame,
    calls: DataFrame | None = None,
    job_name: str = MAIN_JOB,
    blocks_per_run: int = SCHEDULED_RUN_BLOCKS,
    runs_per_commit: int = RUNS_PER_COMMIT,
) -> dict[str, int]:
    """Extract, enrich, validate and load blocks past the watermark, in runs of `blocks_per_run`.

    A run's ID is its first block number. The watermark is committed last, so an interrupted job
    may reprocess ranges but never skips one. A range that fails validation stays in the raw files
    and the ledger, and can be retried with `run_range`. Tokens with no result in `calls` are
    queued, and their facts are backfilled by the first later invocation that has a result.

    Returns the number of failing rows per failed check.
    """
    if calls is not None:
        apply_queued_tokens(lake, calls)
    watermark = lake.marks.get(job_name)
    failures = Counter()
    start_block = watermark.last_block + 1
    run_id_fn = partial(chunk_start, size=blocks_per_run, origin=start_block)
    pending_messages = parse_messages_in_range(lines, BlockRange(start_block))
    with staged_commits(
        pending_messages, start_block, blocks_per_run * runs_per_commit
    ) as commits:
        for blocks, messages in commits:
            watermark = watermark.advanced_to(blocks.last)
            store_raw(lake, messages, watermark.run_id)
            raw = assign_runs(lake.read_raw(blocks), run_id_fn)
            runs = raw[BLOCKS].selectExpr(
                "run_id",
                "run_id AS first_block",
                f"least(run_id + {blocks_per_run - 1}, {blocks.last}) AS last_block",
                "true AS complete",
            )
            failures.update(run_with_ledger(lake, raw, runs.distinct(), calls).failures)
            queue_tokens(lake, decode_transfer_logs(raw[LOGS]), lake.token_file.read())
            lake.marks.set(watermark)
    return dict(failures)


def scheduled_model_refresh(
    lake: Lake,
    lines: DataFrame,
    calls: DataFrame | None = None,
    job_name: str = MAIN_JOB,
) -> dict[str, DataFrame]:
    """Ingest blocks past the watermark, add missing tokens, then rebuild and return all models."""
    watermark = lake.marks.get(job_name)
    blocks = BlockRange(watermark.last_block + 1)
    with ScratchSpace(lake.spark) as scratch:
        messages = scratch.keep("messages", parse_messages_in_range(lines, blocks))
        land_messages(lake, messages, watermark, blocks)
    if calls is not None:
        load_token_table(lake, calls, lake.landing(LOGS).read())
    return build_models(lake)
