"""Tests for batch job idempotency, failure recovery and handling of missing inputs."""

from __future__ import annotations

import json
import shutil
from contextlib import contextmanager
from datetime import date

import pytest
from pyspark.errors import AnalysisException

from chainloom.chain import INITIAL_MARK, BlockRange
from chainloom.files import MissingInputError
from chainloom.jobs import extraction, metadata, scheduled, stages
from chainloom.jobs.incremental import IncrementalTokenActivity
from chainloom.jobs.models import build_models
from chainloom.jobs.run_ledger import run_range_with_ledger
from chainloom.plans import cleaning, transfers
from chainloom.quality.checks import ValidationError
from chainloom.sources.inputs import Inputs
from chainloom.sources.schemas import BLOCKS, LOGS, TRACES
from chainloom.storage.marks import HighWaterMark, HighWaterMarkStore
from chainloom.storage.partitioned import DatePartitionedTable
from tests.support import (
    address,
    assert_same_rows,
    make_block_message,
    list_data_files,
    feed,
    create_df,
    collect_rows,
    abi_encode_string,
    make_transfer_log,
    word,
)

pytestmark = pytest.mark.usefixtures("long_history")

FIRST_BLOCK = INITIAL_MARK + 1


@contextmanager
def stopping_at(owner, method, after=0):
    """Patch `method` to raise SystemExit after `after` successful calls, and assert that it does."""
    original_method = getattr(owner, method)
    calls = []

    def call_or_exit(*args):
        if len(calls) == after:
            raise SystemExit
        calls.append(original_method(*args))

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(owner, method, call_or_exit)
        yield


def create_symbol_calls_df(spark, *token_ids):
    rows = [
        (n, address(n), "symbol", True, abi_encode_string(b"T%d" % n))
        for n in token_ids
    ]
    return create_df(spark, "metadata_calls", rows)


def create_token_metadata_df(spark, *token_ids):
    rows = [
        {"token_address": address(n), "symbol": "OLD", "decimals": 0} for n in token_ids
    ]
    return create_df(spark, "token_metadata", rows)


def test_raw_extraction_overwrites_by_block(spark, lake):
    lines_df = feed(
        spark, [make_block_message(FIRST_BLOCK + n) for n in (1, 0, 0, 1200)]
    )
    for _ in range(2):
        extraction.extract_to_raw_files(lake, lines_df)
    blocks_table = lake.raw(BLOCKS)
    rows_by_id = collect_rows(blocks_table.read(), "id", "number")
    assert [number - FIRST_BLOCK for _, number in rows_by_id] == [1, 0, 0, 1200]
    assert blocks_table.folders().keys() == {str(FIRST_BLOCK), str(FIRST_BLOCK + 1000)}
    assert lake.marks.get("main").last_block == FIRST_BLOCK + 1200

    replacement_message = {**make_block_message(FIRST_BLOCK), "logs": []}
    lines_df = feed(spark, [replacement_message, make_block_message(FIRST_BLOCK + 5)])
    extraction.extract_to_raw_files(
        lake, lines_df, BlockRange(last=FIRST_BLOCK + 4), job_name="repair"
    )
    assert collect_rows(lake.raw(LOGS).read(), "block_number") == [
        (FIRST_BLOCK + 1,),
        (FIRST_BLOCK + 1200,),
    ]
    assert lake.marks.get("main").last_block == FIRST_BLOCK + 1200


def test_feed_replay_inserts_only_rows_with_null_keys(spark, lake):
    lines_df = feed(
        spark,
        [
            make_block_message(FIRST_BLOCK),
            make_block_message(FIRST_BLOCK + 1, hash=None),
        ],
    )
    extraction.extract_to_landing(lake, lines_df)
    assert collect_rows(extraction.extract_to_landing(lake, lines_df)) == [
        ("blocks", 2, 2, 0, 2, 0, 2),
        ("logs", 2, 2, 1, 1, 0, 3),
        ("traces", 2, 2, 1, 1, 0, 3),
        ("transactions", 1, 2, 0, 1, 1, 1),
    ]
    assert lake.landing(TRACES).read().select("id").distinct().count() == 3


def test_restart_is_idempotent_and_high_water_mark_loss_preserves_rows(spark, lake):
    first_batch_df = feed(spark, [make_block_message(FIRST_BLOCK, hash=None)])
    with stopping_at(HighWaterMarkStore, "set"):
        extraction.extract_to_landing(lake, first_batch_df)
    assert lake.marks.get("main").last_block == INITIAL_MARK
    extraction.extract_to_landing(lake, first_batch_df)

    shutil.rmtree(lake.marks.path)
    extraction.extract_to_landing(
        lake, feed(spark, [make_block_message(FIRST_BLOCK + 1)])
    )
    assert collect_rows(lake.landing(LOGS).read(), "block_number") == [
        (FIRST_BLOCK,),
        (FIRST_BLOCK + 1,),
    ]


def test_restart_preserves_rows_skipped_by_another_job(spark, lake):
    first_batch_df, second_batch_df = (
        feed(spark, [make_block_message(FIRST_BLOCK + n)]) for n in (0, 1)
    )
    with stopping_at(HighWaterMarkStore, "set"):
        extraction.extract_to_landing(lake, first_batch_df)
    extraction.extract_to_landing(lake, first_batch_df, job_name="repair")
    assert ("blocks", 1, 1, 1, 0, 0, 2) in collect_rows(
        extraction.extract_to_landing(lake, second_batch_df)
    )
    assert collect_rows(lake.landing(BLOCKS).read(), "number") == [
        (FIRST_BLOCK,),
        (FIRST_BLOCK + 1,),
    ]


def test_raw_ids_preserve_feed_order_across_tasks_items_and_runs(spark, lake):
    def make_message(offset, *log_indexes):
        return {
            "header": {"number": FIRST_BLOCK + offset},
            "logs": [{"logIndex": n} for n in log_indexes],
        }

    lines_df = feed(
        spark,
        [
            make_message(900, 0, 1, 2),
            make_message(5),
            make_message(7, 3),
            make_message(1, 4, 5),
        ],
    )
    extraction.extract_to_raw_files(lake, lines_df.orderBy(-lines_df.line_id))
    extraction.extract_to_raw_files(lake, feed(spark, [make_message(0, 6, 7)]))
    rows_by_id = collect_rows(lake.raw(LOGS).read(), "id", "log_index")
    assert [index for _, index in rows_by_id] == list(range(8)) and len(
        dict(rows_by_id)
    ) == 8


def test_catch_up_uses_per_job_high_water_marks_and_is_idempotent(spark, lake):
    for job, last_block in {
        "behind": INITIAL_MARK,
        "near": FIRST_BLOCK + 499,
        "ahead": FIRST_BLOCK + 900,
    }.items():
        lake.marks.set(HighWaterMark(job, last_block))
    lines_df = feed(spark, [make_block_message(FIRST_BLOCK + n) for n in (0, 500, 500)])
    with stopping_at(HighWaterMarkStore, "set"):
        extraction.catch_up_jobs(lake, lines_df)
    columns = ("job_name", f"mark_after - {FIRST_BLOCK}", "filled_ranges", "log_rows")
    report = collect_rows(extraction.catch_up_jobs(lake, lines_df), *columns)
    assert report == [("ahead", 900, 0, 0), ("behind", 500, 2, 3), ("near", 500, 1, 2)]
    files_before = list_data_files(lake.root)
    extraction.catch_up_jobs(lake, lines_df)
    assert list_data_files(lake.root) == files_before


def test_extraction_resumes_after_crash_before_high_water_mark_update(spark, lake):
    duplicate_hash = word(1)
    messages = [
        make_block_message(FIRST_BLOCK + 600, hash=duplicate_hash),
        make_block_message(FIRST_BLOCK + 1, hash=duplicate_hash),
        make_block_message(FIRST_BLOCK + 601, hash=None),
        make_block_message(FIRST_BLOCK + 1100),
        make_block_message(INITIAL_MARK),
    ]
    lines_df = feed(spark, messages)
    with stopping_at(HighWaterMarkStore, "set", after=1):
        extraction.resume_extraction(lake, lines_df, chunks_per_commit=1)
    assert lake.marks.get("main").last_block == FIRST_BLOCK + 499

    assert extraction.resume_extraction(lake, lines_df) == BlockRange(
        FIRST_BLOCK + 500, FIRST_BLOCK + 1100
    )
    expected = [
        (FIRST_BLOCK + 1, duplicate_hash),
        (FIRST_BLOCK + 601, None),
        (FIRST_BLOCK + 1100, word(FIRST_BLOCK + 1100)),
    ]
    for table in (TRACES, LOGS):
        assert (
            collect_rows(lake.landing(table).read(), "block_number", "transaction_hash")
            == expected
        )

    files_before = list_data_files(lake.root)
    extraction.resume_extraction(lake, lines_df)
    assert list_data_files(lake.root) == files_before


def test_individual_stages_match_full_pipeline_run(spark, lake):
    lines_df = feed(spark, [make_block_message(FIRST_BLOCK + n) for n in (0, 0, 9)])
    extraction.extract_to_raw_files(lake, lines_df)
    block_range = BlockRange(FIRST_BLOCK, FIRST_BLOCK + 5)
    with pytest.raises(MissingInputError, match="cleaned/token_transfers"):
        stages.enrich_range(lake, block_range)
    assert (FIRST_BLOCK, "traces", 2, 1, 0) in collect_rows(
        stages.clean_range(lake, block_range)
    )
    with pytest.raises(MissingInputError, match="token_metadata"):
        stages.enrich_range(lake, block_range)
    lake.token_file.write(create_token_metadata_df(spark, 1))
    assert stages.enrich_range(lake, block_range) == 1
    assert stages.unify_range(lake, block_range) == 2
    expected_counts = {"dim_transactions": 1, "fact_transfers": 2}
    assert stages.materialize_range(lake, block_range).total_rows == expected_counts

    stepwise_rows = collect_rows(lake.fact_transfers.read()), collect_rows(
        lake.dim_transactions.read()
    )
    assert stages.run_range(lake, block_range).total_rows == expected_counts
    assert (
        collect_rows(lake.fact_transfers.read()),
        collect_rows(lake.dim_transactions.read()),
    ) == stepwise_rows


def test_failed_or_skipped_run_leaves_warehouse_unchanged(spark, lake):
    def run_pipeline(message):
        extraction.extract_to_raw_files(lake, feed(spark, [message]))
        return stages.run_range(lake, BlockRange(FIRST_BLOCK, FIRST_BLOCK))

    lake.token_file.write(create_token_metadata_df(spark, 1))
    run_pipeline(make_block_message(FIRST_BLOCK)).require_valid()
    files_before = list_data_files(lake.path("warehouse"))

    with pytest.raises(
        ValidationError, match="negative transfer values: 1 .* hashes: 2 failing"
    ):
        run_pipeline(
            make_block_message(FIRST_BLOCK, hash=None, data="-5")
        ).require_valid()
    assert collect_rows(
        run_pipeline({**make_block_message(FIRST_BLOCK), "logs": []}).report, "status"
    ) == [("skipped",)]
    assert list_data_files(lake.path("warehouse")) == files_before


def test_cleaning_skips_missing_raw_tables(spark, lake, tmp_path):
    create_df(spark, "raw_logs", [make_transfer_log(1)]).write.parquet(
        str(tmp_path / "raw_logs.parquet")
    )
    inputs = Inputs(spark, str(tmp_path))
    with pytest.raises(MissingInputError, match="raw_blocks"):
        inputs.all_raw()
    report_df = stages.clean_stage(lake, inputs.all_raw(required=False))
    assert collect_rows(report_df) == [(1, "token_transfers", 1, 1, 0)]


def test_token_transfers_can_be_unified_without_metadata(spark):
    token_transfers_df = cleaning.token_transfers(
        create_df(spark, "raw_logs", [make_transfer_log(1, value=9)])
    )
    traces_df = cleaning.clean_traces(create_df(spark, "raw_traces", []))
    unified_df = transfers.unify_transfers(traces_df, token_transfers_df)
    columns = (
        "value",
        "transfer_type",
        "symbol",
        "decimals",
        "transfer_value_normalized",
    )
    assert collect_rows(unified_df, *columns) == [(9, "erc20", None, None, None)]


def test_scheduled_load_resumes_without_skipping_or_duplicating_ranges(spark, lake):
    messages = [
        make_block_message(FIRST_BLOCK),
        make_block_message(FIRST_BLOCK + 1000),
        make_block_message(FIRST_BLOCK + 3500),
    ]
    lines_df = feed(
        spark, [*messages, make_block_message(FIRST_BLOCK + 2000, hash=None)]
    )
    calls_df = create_symbol_calls_df(spark, 1)
    with stopping_at(HighWaterMarkStore, "set", after=1):
        scheduled.scheduled_range_load(lake, lines_df, calls_df, runs_per_commit=1)
    scheduled.scheduled_range_load(lake, lines_df, calls_df)

    facts = collect_rows(
        lake.fact_transfers.read(), f"run_id - {FIRST_BLOCK}", "symbol"
    )
    assert facts == [
        (start, symbol) for start in (0, 1000, 3000) for symbol in ("ETH", "T1")
    ]
    failed_runs_df = lake.run_reports.read().filter("status = 'failed'")
    assert collect_rows(failed_runs_df, "first_block", "last_block") == [
        (FIRST_BLOCK + 2000, FIRST_BLOCK + 2999)
    ]
    assert lake.marks.get("main").last_block == FIRST_BLOCK + 3500


def test_late_metadata_backfills_existing_facts(spark, lake):
    lines_df = feed(
        spark,
        [
            make_block_message(FIRST_BLOCK),
            make_block_message(FIRST_BLOCK + 1, data="-5"),
        ],
    )
    for calls_df, symbol in (
        (create_symbol_calls_df(spark), None),
        (create_symbol_calls_df(spark, 1), "T1"),
    ):
        assert scheduled.scheduled_range_load(lake, lines_df, calls_df) == {}
        facts = collect_rows(lake.fact_transfers.read(), "value", "symbol")
        assert facts == [(-5, None), (5, symbol), (7, "ETH"), (7, "ETH")]


def test_run_ledger_counts_deleted_facts(spark, lake):
    extraction.extract_to_raw_files(
        lake, feed(spark, [make_block_message(FIRST_BLOCK + n) for n in (0, 1)])
    )
    for start_block, expected in (
        (FIRST_BLOCK, (1, 0, 4, 4)),
        (FIRST_BLOCK + 1, (0, 2, 2, 4)),
    ):
        result = run_range_with_ledger(
            lake,
            BlockRange(start_block, FIRST_BLOCK + 1),
            create_symbol_calls_df(spark, 1),
        )
        columns = ("tokens_added", "facts_deleted", "facts_added", "facts_after")
        assert collect_rows(result.report, *columns) == [expected]
    assert lake.run_ledger.read().count() == 2


def test_failed_rebuild_preserves_tables_from_last_successful_build(spark, lake):
    def read_failing_source(name):
        df = lake.landed(name)
        return df.filter("boolean(raise_error('stopped'))") if name == "traces" else df

    initial_models = scheduled.scheduled_model_refresh(
        lake, feed(spark, [make_block_message(FIRST_BLOCK)])
    )
    mart = lake.built_table(
        "facts/daily_token_activity", initial_models["mart_daily_token_activity"]
    )
    extraction.extract_to_landing(
        lake, feed(spark, [make_block_message(FIRST_BLOCK + 1)])
    )
    with pytest.raises(Exception, match="stopped"):
        build_models(lake, read_failing_source)
    for mart_df in (mart.read(), spark.table("mart_daily_token_activity")):
        assert collect_rows(mart_df, "total_transfers") == [(1,)]
    assert initial_models["fct_native_transfers"].count() == 1
    build_models(lake)
    assert collect_rows(mart.read(), "total_transfers") == [(2,)]


def test_scheduled_refresh_inserts_only_new_rows(spark, lake):
    messages = [
        make_block_message(FIRST_BLOCK, hash=None),
        make_block_message(FIRST_BLOCK + 1),
    ]
    for batch in (messages[:1], messages, messages):
        lines_df = feed(spark, batch)
        models = scheduled.scheduled_model_refresh(
            lake, lines_df, create_symbol_calls_df(spark, 1)
        )
    assert models["fct_token_transfers"].count() == 2
    assert collect_rows(
        models["mart_daily_token_activity"], "symbol", "total_transfers"
    ) == [("T1", 1)]


def test_scheduled_refresh_aborts_on_failed_step(spark, lake):
    invalid_calls_df = create_symbol_calls_df(spark, 1).drop("success")
    with pytest.raises(AnalysisException, match="success"):
        scheduled.scheduled_model_refresh(
            lake, feed(spark, [make_block_message(FIRST_BLOCK)]), invalid_calls_df
        )
    assert lake.marks.get("main").last_block == FIRST_BLOCK
    assert not list_data_files(lake.path("facts"))


def test_build_fails_on_missing_source(spark, lake, tmp_path):
    with pytest.raises(MissingInputError, match="raw_blocks"):
        build_models(lake, Inputs(spark, str(tmp_path)).landed)


def test_models_use_declared_materialization(spark, lake, irregular_dir):
    models = build_models(lake, Inputs(spark, irregular_dir).landed)
    materialized_tables = {
        file.partition("/")[0] for file in list_data_files(lake.path("facts"))
    }
    marts = {"daily_network_activity", "daily_token_activity"}
    assert materialized_tables == {
        "tokens",
        "native_transfers",
        "token_transfers",
        *marts,
    }
    assert len(models) == 10
    assert_same_rows(spark.sql("FROM stg_blocks"), models["stg_blocks"])


def test_build_materializes_only_selected_model_and_registers_upstream_views(
    spark, lake, irregular_dir
):
    spark.catalog.dropTempView("stg_token_metadata")
    build_models(
        lake, Inputs(spark, irregular_dir).landed, ["mart_daily_token_activity"]
    )
    assert all(
        file.startswith("facts/daily_token_activity/")
        for file in list_data_files(lake.root)
    )
    assert spark.catalog.tableExists("stg_token_metadata")


@pytest.mark.parametrize(
    ("requested", "blocks", "expected"),
    [
        (None, None, ["T2", "T3"]),
        ([4], None, ["T4"]),
        (None, BlockRange(3, 3), ["T3"]),
        ([1, 4, 9], BlockRange(2, 2), ["T2", "T4"]),
    ],
)
def test_inserts_tokens_by_address_list_and_block_range(
    spark, lake, requested, blocks, expected
):
    logs_df = create_df(
        spark,
        "raw_logs",
        [make_transfer_log(n, token=n, block_number=n) for n in (1, 2, 3)],
    )
    requests_df = requested and create_df(
        spark, "token_requests", [(address(n),) for n in requested]
    )
    lake.token_table.write("initial", create_token_metadata_df(spark, 1))
    for new_symbols in (expected, []):
        calls_df = create_symbol_calls_df(spark, 1, 2, 3, 4, 5)
        inserted_df = metadata.load_token_table(
            lake, calls_df, logs_df, requests_df, blocks
        )
        assert collect_rows(inserted_df, "symbol") == [
            (symbol,) for symbol in new_symbols
        ]
    assert collect_rows(lake.token_table.read(), "symbol") == [
        (s,) for s in ["OLD", *expected]
    ]


def test_refresh_token_file_is_noop_without_new_tokens(spark, lake):
    token_transfers_df = cleaning.token_transfers(
        create_df(spark, "raw_logs", [make_transfer_log(1)])
    )
    assert (
        metadata.refresh_token_file(
            lake, create_symbol_calls_df(spark, 1, 2), token_transfers_df
        ).count()
        == 1
    )
    files_before = list_data_files(lake.root)
    assert metadata.refresh_token_file(
        lake, create_symbol_calls_df(spark, 1, 2), token_transfers_df
    ).isEmpty()
    assert list_data_files(lake.root) == files_before


def test_late_metadata_backfills_only_matching_transfers(spark, lake):
    logs = [make_transfer_log(n, token=n) for n in (1, 2, 3)] + [
        make_transfer_log(4, block_number=FIRST_BLOCK)
    ]
    metadata_df = create_token_metadata_df(spark, 1)
    table = lake.enriched_transfers
    token_transfers_df = cleaning.token_transfers(create_df(spark, "raw_logs", logs))
    table.replace_range(transfers.enrich_transfers(token_transfers_df, metadata_df))
    unaffected_files = {
        file for file in list_data_files(table.path) if str(FIRST_BLOCK) in file
    }
    for _ in range(2):
        backfilled_df = metadata.backfill_late_metadata(
            lake, create_symbol_calls_df(spark, 1, 2), metadata_df
        )
        assert collect_rows(backfilled_df, "id", "transfer_value_normalized") == [
            (2, 1e-18)
        ]
    assert collect_rows(table.read(), "id", "symbol") == [
        (1, "OLD"),
        (2, "T2"),
        (3, None),
        (4, "OLD"),
    ]
    assert unaffected_files and unaffected_files <= list_data_files(table.path)


def test_incremental_mart_rewrites_only_affected_partitions(spark, lake):
    activity = IncrementalTokenActivity(lake)

    def update_mart(blocks, logs):
        blocks = [{"id": n, "number": n, "timestamp": 86_400 * (n - 1)} for n in blocks]
        raw_dfs = create_df(spark, "raw_blocks", blocks), create_df(
            spark, "raw_logs", logs
        )
        return set(activity.update(*raw_dfs, create_token_metadata_df(spark)))

    def get_daily_transfer_counts():
        return dict(
            collect_rows(activity.mart.read(), "activity_date", "total_transfers")
        )

    initial_logs = [make_transfer_log(10 * n, block_number=n) for n in (1, 2, 3)]
    assert update_mart([1, 2], initial_logs) == {"1970-01-01", "1970-01-02", None}
    unaffected_files = {
        file for file in list_data_files(lake.root) if "1970-01-01" in file
    }

    with stopping_at(DatePartitionedTable, "merge"):
        update_mart([3], [])
    assert update_mart([3], []) == {"1970-01-03", None}
    assert get_daily_transfer_counts() == {date(1970, 1, day): 1 for day in (1, 2, 3)}

    non_transfer_log = make_transfer_log(
        5, transaction_hash=word(20), block_number=3, topics=json.dumps([])
    )
    assert update_mart([], [non_transfer_log]) == {"1970-01-02", "1970-01-03"}
    assert update_mart([1, 2], initial_logs) == set()
    assert get_daily_transfer_counts() == {date(1970, 1, day): 1 for day in (1, 3)}
    assert unaffected_files <= list_data_files(lake.root)


def test_late_symbol_backfills_all_incremental_mart_partitions(spark, lake):
    activity = IncrementalTokenActivity(lake)
    for n, metadata_df in enumerate(
        [create_token_metadata_df(spark), create_token_metadata_df(spark, 1)]
    ):
        blocks_df = create_df(
            spark, "raw_blocks", [{"id": n, "number": n, "timestamp": 86_400 * n}]
        )
        activity.update(
            blocks_df,
            create_df(spark, "raw_logs", [make_transfer_log(n, block_number=n)]),
            metadata_df,
        )
    assert collect_rows(activity.mart.read(), "symbol") == [("OLD",), ("OLD",)]
