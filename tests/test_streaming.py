"""Tests that streaming jobs are idempotent when Spark replays an already written micro-batch."""

from __future__ import annotations

import json
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pytest

from chainloom.sources.feed_files import stream_feed_files
from chainloom.sources.schemas import BLOCKS, LOGS
from chainloom.streaming import batches, ingest, marts, reorgs, transfers
from chainloom.streaming.batches import (
    replay_feed_files,
    replay_table,
    build_range_predicates,
)
from tests.support import (
    address,
    make_block_message,
    feed,
    create_df,
    collect_rows,
    make_transfer_log,
    word,
)

pytestmark = pytest.mark.usefixtures("long_history")

NEXT_DAY = 100_000


@pytest.fixture
def lines(spark):
    """Build a feed of two batches.

    The second has a duplicate line, a competing block and late data for an earlier day.
    """
    first_batch = [
        make_block_message(1),
        make_block_message(2, hash=None),
        make_block_message(NEXT_DAY, token=2),
    ]
    competing_block = make_block_message(NEXT_DAY, token=3)
    second_batch = [
        make_block_message(1),
        competing_block,
        make_block_message(3, data="-5"),
        make_block_message(4, token=2),
    ]
    return feed(spark, first_batch + second_batch)


@pytest.fixture
def logs(spark):
    first_batch = [
        make_transfer_log(1, value=5),
        make_transfer_log(2, value=7, transaction_hash=None),
    ]
    duplicate_log = make_transfer_log(3, value=100, transaction_hash=word(1))
    second_batch = [
        duplicate_log,
        make_transfer_log(4, value=7, transaction_hash=None),
        make_transfer_log(5, token=2),
    ]
    return create_df(spark, "raw_logs", first_batch + second_batch)


@pytest.fixture
def metadata(spark):
    return create_df(spark, "token_metadata", [(address(1), "One", "ONE", 0)])


def run_with_batch_replay(job, lake, **job_kwargs):
    """Return a runner that processes each micro-batch twice.

    The runner deletes the latest checkpoint commit to simulate a crash, then restarts the query.
    """
    start_query = partial(job, lake, **job_kwargs)

    def run(stream_df):
        start_query(stream_df).awaitTermination()
        (commits_dir,) = Path(lake.root).glob("streams/*/checkpoint/commits")
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for filename in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / filename).unlink()
        return start_query(stream_df)

    return run


def test_range_predicates_cover_every_row_once_in_order(spark):
    df = spark.range(-5, 25)
    ids_by_range = [
        [n for (n,) in collect_rows(df.filter(predicate))]
        for predicate in build_range_predicates(df, "id", 4)
    ]
    assert all(ids_by_range) and sum(ids_by_range, []) == list(range(-5, 25))


def test_ingest_is_idempotent(lake, lines):
    replay_feed_files(
        lake, lines, run_with_batch_replay(ingest.stream_ingest, lake), batches=2
    )
    assert lake.landing(BLOCKS).read().count() == 5
    logs_df = lake.landing(LOGS).read()
    token_by_block = dict.fromkeys([1, 2, 3], address(1)) | dict.fromkeys(
        [4, NEXT_DAY], address(2)
    )
    assert collect_rows(logs_df, "block_number", "address") == list(
        token_by_block.items()
    )
    assert logs_df.select("id").distinct().count() == 5


def test_running_stream_ingests_files_as_they_arrive(spark, lake, tmp_path):
    def write_feed_file(filename, *block_numbers):
        (tmp_path / filename).write_text(
            "\n".join(json.dumps(make_block_message(n)) for n in block_numbers)
        )
        (tmp_path / filename).rename(feed_dir / filename)

    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    query = ingest.stream_ingest(
        lake, stream_feed_files(spark, str(feed_dir)), every="1 second"
    )
    try:
        for filename, block_numbers in {"a": (1, 2), "b": (2, 19_000_007)}.items():
            write_feed_file(filename, *block_numbers)
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_rows(lake.landing(BLOCKS).read(), "number") == [
        (1,),
        (2,),
        (19_000_007,),
    ]
    assert lake.marks.get(ingest.STREAM_JOB).last_block == 19_000_007


def test_new_tokens_are_queued_once(lake, lines, metadata):
    job = run_with_batch_replay(ingest.stream_new_tokens, lake, metadata=metadata)
    replay_table(lake, lines, "line_id", job, batches=2)
    queued_tokens = collect_rows(lake.token_queue.read(), "token_address", "line_id")
    assert queued_tokens == [(address(2), 2), (address(3), 4)]


def test_transfer_enrichment_is_idempotent(lake, logs, metadata):
    job = run_with_batch_replay(transfers.stream_enrich, lake, metadata=metadata)
    replay_table(lake, logs, "id", job, batches=2)
    enriched_rows = collect_rows(
        transfers.enriched_transfers(lake).read(), "log_id", "symbol"
    )
    assert enriched_rows == [(1, "ONE"), (2, "ONE"), (4, "ONE"), (5, None)]


def test_balances_are_correct_after_replay_and_compaction(
    spark, lake, logs, monkeypatch
):
    monkeypatch.setattr(batches, "BATCHES_PER_COMPACTION", 2)
    replay_table(
        lake,
        logs,
        "id",
        run_with_batch_replay(transfers.stream_token_balances, lake),
        batches=2,
    )
    assert spark.read.parquet(*transfers.read_balances(lake).inputFiles()).count() == 4
    assert collect_rows(transfers.read_balances(lake)) == [
        (address(1), address(1), -19, 3, 1),
        (address(1), address(2), 19, 3, 1),
        (address(2), address(1), -1, 1, 1),
        (address(2), address(2), 1, 1, 1),
    ]


def test_valid_facts_are_loaded_and_invalid_facts_are_quarantined(
    lake, lines, metadata
):
    job = run_with_batch_replay(
        transfers.stream_fact_transfers, lake, metadata=metadata
    )
    replay_table(lake, lines, "line_id", job, batches=2)
    facts = collect_rows(transfers.valid_facts_table(lake).read(), "block_number")
    assert facts == [(n,) for n in (1, 1, 3, 4, 4, NEXT_DAY, NEXT_DAY)]
    assert collect_rows(
        transfers.quarantined_facts_table(lake).read(), "block_number", "check_name"
    ) == [
        (2, "no null transaction hashes"),
        (2, "no null transaction hashes"),
        (3, "no negative transfer values"),
    ]


def test_daily_network_activity_is_idempotent(lake, lines):
    job = run_with_batch_replay(marts.stream_daily_network_activity, lake)
    replay_table(lake, lines, "line_id", job, batches=2)
    daily_rows = collect_rows(marts.read_network_activity(lake))
    assert [row[1:] for row in daily_rows] == [(4, 3, 1, 48), (1, 1, 1, 16)]


def test_daily_token_activity_is_idempotent(lake, lines, metadata):
    job = run_with_batch_replay(
        marts.stream_daily_token_activity, lake, metadata=metadata
    )
    replay_table(lake, lines, "line_id", job, batches=2)
    assert [row[1:4] for row in collect_rows(marts.read_token_activity(lake))] == [
        (address(1), "ONE", 2),
        (address(2), None, 1),
        (address(2), None, 1),
        (address(3), None, 1),
    ]


def test_streams_handle_pre_epoch_timestamps_and_late_metadata(spark, lake, metadata):
    pre_epoch_block = {
        **make_block_message(1),
        "header": {"number": 1, "timestamp": -1},
    }

    def run_streams_then_write_metadata(stream_df):
        transfers.stream_fact_transfers(lake, stream_df).awaitTermination()
        (query := marts.stream_daily_token_activity(lake, stream_df)).awaitTermination()
        lake.token_table.write("late", metadata)
        return query

    feed_df = feed(
        spark, [pre_epoch_block, make_block_message(2), make_block_message(3)]
    )
    replay_table(lake, feed_df, "line_id", run_streams_then_write_metadata, batches=2)
    daily_rows = collect_rows(
        marts.read_token_activity(lake), "activity_date", "symbol"
    )
    assert daily_rows == [(date(1969, 12, 31), "ONE"), (date(2023, 11, 14), "ONE")]
    min_timestamp = collect_rows(
        transfers.valid_facts_table(lake).read(), "min(block_timestamp)"
    )
    assert min_timestamp == [(datetime(1969, 12, 31, 23, 59, 59),)]


def test_reorg_permanently_rolls_back_superseded_block_version(spark, lake):
    def make_version(number, block_hash, **overrides):
        return (
            make_block_message(number)
            | {"header": {"number": number, "hash": block_hash}}
            | overrides
        )

    first_batch = [make_version(1, "a"), make_version(2, "a"), make_version(3, "a")]
    empty_block = make_version(2, "b", transactions=[], traces=[], logs=[])
    second_batch = [
        make_version(1, "b", traces=[]),
        make_version(1, "a"),
        empty_block,
        make_version(3, None),
    ]
    job = run_with_batch_replay(reorgs.stream_reorg_rollback, lake)
    replay_table(
        lake, feed(spark, first_batch + second_batch), "line_id", job, batches=2
    )
    columns = ("block_number", "block_hash", "version_count", "transfer_type")
    assert collect_rows(reorgs.read_current_transfers(lake), *columns) == [
        (1, "b", 2, "erc20"),
        (3, "a", 1, "erc20"),
        (3, "a", 1, "internal"),
    ]
    assert collect_rows(reorgs.current_rows_table(lake, LOGS).read(), *columns[:2]) == [
        (1, "b"),
        (3, "a"),
    ]
    assert collect_rows(reorgs.current_rows_table(lake, BLOCKS).read(), "hash") == [
        ("a",),
        ("b",),
        ("b",),
    ]
