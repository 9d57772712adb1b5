"""Test the CLI end to end, from feed files to the warehouse and the marts."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from chainloom.cli import main
from chainloom.jobs.feed_index import read_lines_after_watermark
from chainloom.sources.schemas import LOGS
from chainloom.streaming.marts import read_network_activity
from chainloom.streaming.transfers import valid_facts_table
from tests.support import (
    address,
    make_block_message,
    list_data_files,
    create_df,
    collect_rows,
    abi_encode_string,
)

FIRST_BLOCK = 19_000_001


@pytest.fixture
def run(spark, lake, tmp_path):
    """Return a CLI runner for the test lake that expands FEED and CALLS to input path options."""
    (tmp_path / "feed").mkdir()
    messages = [
        make_block_message(FIRST_BLOCK),
        make_block_message(FIRST_BLOCK + 1, hash=None),
    ]
    (tmp_path / "feed" / "0001.ndjson").write_text("\n".join(map(json.dumps, messages)))
    calls = [
        (n, address(n), "symbol", True, abi_encode_string(b"T%d" % n)) for n in (1, 2)
    ]
    create_df(spark, "metadata_calls", calls).write.parquet(str(tmp_path / "calls"))
    path_options = {
        "FEED": f"--feed={tmp_path / 'feed'}",
        "CALLS": f"--calls={tmp_path / 'calls'}",
    }
    return lambda command: main(
        [*(path_options.get(arg, arg) for arg in command.split()), "--lake", lake.root]
    )


def test_loads_feed_into_warehouse(run, lake):
    assert run("extract-raw FEED") == 0
    assert run(f"run-stages --start-block {FIRST_BLOCK} --end-block {FIRST_BLOCK}") == 1
    assert (
        run(f"refresh-token-file CALLS --tokens {address(2)} --end-block {FIRST_BLOCK}")
        == 0
    )
    assert run(f"run-stages --start-block {FIRST_BLOCK} --end-block {FIRST_BLOCK}") == 0
    assert (
        run(f"run-stages --start-block {FIRST_BLOCK} --end-block {FIRST_BLOCK + 1}")
        == 1
    )
    assert collect_rows(lake.token_file.read(), "symbol") == [("T1",), ("T2",)]
    assert collect_rows(lake.fact_transfers.read(), "symbol") == [("ETH",), ("T1",)]


def test_run_stages_fetches_token_metadata_for_block_range(run, lake):
    assert run("extract-raw FEED") == 0
    assert (
        run(f"run-stages CALLS --start-block {FIRST_BLOCK} --end-block {FIRST_BLOCK}")
        == 0
    )
    assert collect_rows(lake.fact_transfers.read(), "symbol") == [("ETH",), ("T1",)]


def test_scheduled_load_fails_after_loading_valid_ranges(run, lake, tmp_path):
    (tmp_path / "feed" / "0002.ndjson").write_text(
        json.dumps(make_block_message(FIRST_BLOCK + 1000))
    )
    assert run("scheduled-load FEED CALLS") == 1
    ledger_rows = collect_rows(lake.run_ledger.read(), "status", "facts_added")
    assert ledger_rows == [("failed", 0), ("loaded", 2)]
    assert run("scheduled-load FEED CALLS") == 0


def test_extraction_resumes_from_watermark_and_skips_earlier_files(run, lake, tmp_path):
    assert run("extract-raw FEED") == 0
    files_before = list_data_files(lake.path("raw"))
    (tmp_path / "feed" / "0002 late.ndjson").write_text(
        json.dumps(make_block_message(FIRST_BLOCK + 600))
    )
    (pending_file,) = read_lines_after_watermark(
        lake, str(tmp_path / "feed"), "raw"
    ).inputFiles()
    assert pending_file.endswith("late.ndjson")
    assert run("extract-raw FEED") == run("extract-raw FEED") == 0
    assert (
        files_before < list_data_files(lake.path("raw"))
        and lake.raw(LOGS).read().count() == 3
    )


def test_token_from_feed_file_is_queued_then_applied(run, lake):
    assert run("stream FEED --into token-queue") == 0
    queued = collect_rows(
        lake.token_queue.read(), "token_address", "contains(source, '0001.ndjson')"
    )
    assert queued == [(address(1), True)]
    assert run("apply-queued-tokens CALLS") == 0
    assert collect_rows(lake.token_file.read(), "symbol") == [("T1",)]
    assert collect_rows(lake.token_table.read(), "symbol") == [("T1",)]


def test_sql_writes_full_result_without_duplicating_compacted_rows(
    run, spark, lake, tmp_path
):
    assert (
        run(f"extract-landing FEED --end-block {FIRST_BLOCK}")
        == run("resume FEED")
        == 0
    )
    assert run("compact") == 0
    statement = "SELECT explode(sequence(1, 50)) FROM landing.logs"
    output_dir = str(tmp_path / "all")
    assert (
        main(
            [
                "sql",
                "--lake",
                lake.root,
                "--statement",
                statement,
                "--output",
                output_dir,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output_dir).count() == 100


def test_stages_can_run_individually(run, lake):
    assert run("extract-raw FEED") == run("refresh-token-file CALLS") == 0
    for stage in ("clean", "enrich", "unify", "materialize"):
        assert (
            run(f"{stage} --start-block {FIRST_BLOCK} --end-block {FIRST_BLOCK}") == 0
        )
    assert collect_rows(lake.fact_transfers.read(), "symbol") == [("ETH",), ("T1",)]


def test_watermarks_are_tracked_per_target(run, lake):
    assert run("extract-raw FEED") == run("resume FEED") == 0
    assert lake.landing(LOGS).read().count() == 2
    assert collect_rows(lake.marks.read(), "job_name") == [("landing",), ("raw",)]


def test_quarantined_line_records_source_file(run, spark, lake, tmp_path):
    # Simulate a feed file that contains error text instead of a block message.
    (tmp_path / "feed" / "0002.ndjson").write_text("upstream timed out")
    assert run("quarantine FEED") == 0
    quarantined_df = spark.read.parquet(lake.path("quarantine/feed_lines/copy-1"))
    assert collect_rows(quarantined_df, "right(line_id.source.file, 11)", "reason") == [
        ("0002.ndjson", "malformed")
    ]


def test_backlog_is_streamed_in_batches(run, lake, tmp_path):
    (tmp_path / "feed" / "0002.ndjson").write_text(
        json.dumps(make_block_message(FIRST_BLOCK + 2))
    )
    assert run("stream FEED --into facts --batch-bytes 1") == 0
    assert run("stream FEED --into network-mart") == 0
    facts = valid_facts_table(lake)
    assert facts.read().count() == 4 and len(list(Path(facts.path).glob("load=*"))) == 2
    assert collect_rows(read_network_activity(lake), "total_blocks") == [(3,)]


def test_builds_model_from_feed(run, lake, capsys):
    assert run("stream FEED --into landing") == 0
    assert lake.landing(LOGS).read().count() == 2
    assert run("load-token-table CALLS") == 0
    assert run("build-models --select dim_tokens") == 0
    assert "|dim_tokens|table|1|" in capsys.readouterr().out.replace(" ", "")


def test_sql_reads_current_state_of_each_table(run, lake, capsys):
    tables = (
        "landing.logs",
        "stg_blocks",
        "facts.token_transfers",
        "warehouse.fact_transfers",
    )
    count_subqueries = ", ".join(f"(SELECT count(*) FROM {table})" for table in tables)
    expected_by_command = {
        f"extract-landing FEED --end-block {FIRST_BLOCK}": "|1|1|0|0|",
        "scheduled-refresh FEED": "|2|2|2|0|",
    }
    for command, expected in expected_by_command.items():
        assert run(command) == 0
        assert (
            main(
                [
                    "sql",
                    "--lake",
                    lake.root,
                    "--statement",
                    f"SELECT {count_subqueries}",
                ]
            )
            == 0
        )
        assert expected in capsys.readouterr().out.replace(" ", "")


def test_query_writes_result_to_new_directory(spark, sample_dir, tmp_path):
    output_dir = str(tmp_path / "marks")
    assert (
        main(
            [
                "query",
                "--name=watermark_upsert",
                "--data",
                sample_dir,
                "--output",
                output_dir,
            ]
        )
        == 0
    )
    assert ("main",) in collect_rows(spark.read.parquet(output_dir), "job_name")


def test_reversed_block_range_is_a_usage_error(capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["clean", "--lake", "anywhere", "--start-block", "9", "--end-block", "1"])
    assert "after its end" in capsys.readouterr().err
