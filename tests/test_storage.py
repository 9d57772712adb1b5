"""Tests for table storage: overwrite semantics, data preservation and crash recovery."""

from __future__ import annotations

import csv
import shutil
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from chainloom.chain import INITIAL_MARK, BlockRange
from chainloom.execution import ScratchSpace, get_shared_dir, run_concurrently
from chainloom.files import MissingInputError
from chainloom.operators.dedup import Key
from chainloom.storage.keys import prefilter_by_key_hash
from chainloom.storage.loads import KeyedTable, LoadTable
from chainloom.storage.marks import HighWaterMark
from chainloom.storage.partitioned import RangePartitionedTable
from tests.support import (
    assert_same_rows,
    list_data_files,
    create_df,
    sort_rows,
    collect_rows,
)

NOTES_SCHEMA = "block_number BIGINT, note STRING"
OLD = [(None, "old"), (1, "old"), (7, "old"), (15, "old"), (25, "old"), (35, "old")]
FAIL_ON_WRITE_EXPR = "string(raise_error('the job stopped'))"


@pytest.fixture
def table(spark, tmp_path):
    """Create a table with ten-block partitions at 1, 11, 21 and 31, plus a null partition."""
    table = RangePartitionedTable(
        spark, str(tmp_path / "notes"), NOTES_SCHEMA, width=10
    )
    table.replace_range(create_df(spark, NOTES_SCHEMA, OLD))
    return table


def test_missing_table_reads_as_empty_and_raises_when_required(spark, tmp_path):
    missing_table = RangePartitionedTable(
        spark, str(tmp_path / "absent"), NOTES_SCHEMA, width=10
    )
    assert missing_table.read().dtypes == [
        ("block_number", "bigint"),
        ("note", "string"),
    ]
    assert missing_table.read().isEmpty()
    with pytest.raises(MissingInputError, match="absent"):
        missing_table.require()


def test_read_range_prunes_partitions(table):
    result_df = table.read_range(BlockRange(7, 20))
    assert collect_rows(result_df) == [(7, "old"), (15, "old")]
    partitions = {Path(file).parent.name for file in result_df.inputFiles()}
    assert partitions == {"block_start=1", "block_start=11"}
    assert table.read_range(BlockRange(100, 200)).isEmpty()


def test_writes_one_file_per_small_partition_regardless_of_input_partitioning(
    spark, table
):
    input_df = spark.range(0, 400, 1, 8).selectExpr(
        "id % 40 + 1 AS block_number", "'new' AS note"
    )
    table.replace_range(input_df, BlockRange(1, 40))
    assert len(list_data_files(table.path)) == len(table.folders())


def test_replace_range_preserves_other_rows_and_files(spark, table):
    files_before = list_data_files(table.path)
    table.replace_range(
        create_df(spark, NOTES_SCHEMA, [(6, "new"), (36, "stray")]), BlockRange(5, 20)
    )
    assert collect_rows(table.read()) == sort_rows(
        [*OLD[:2], *OLD[4:], (6, "new"), (36, "stray")]
    )
    assert {
        file for file in files_before if "block_start=21" in file
    } <= list_data_files(table.path)
    assert_same_rows(spark.read.parquet(table.path).drop("block_start"), table.read())
    assert not list(Path(table.path).glob("_staged*"))


def test_new_blocks_are_appended_without_rewriting_partition(spark, table):
    files_before = list_data_files(table.path)
    new_df = create_df(spark, NOTES_SCHEMA, [(8, "new"), (50, "new")])
    table.replace_blocks(new_df, new_df)
    assert files_before < list_data_files(table.path)
    table.replace_blocks(new_df, new_df)
    assert collect_rows(table.read()) == sort_rows([*OLD, (8, "new"), (50, "new")])


def test_replace_runs_matches_sequential_replace_range(spark, tmp_path):
    schema = "run_id BIGINT, block_number BIGINT"
    runs = [(1, 1, 20), (2, 12, 30), (3, 5, 6), (4, 31, 40)]
    rows = [
        (1, 5),
        (1, 7),
        (1, 15),
        (1, None),
        (2, 12),
        (2, 6),
        (2, 7),
        (3, 25),
        (9, 1),
    ]
    bulk_table, sequential_table = (
        RangePartitionedTable(spark, str(tmp_path / name), schema, width=10)
        for name in "ab"
    )
    for table in (bulk_table, sequential_table):
        table.replace_range(
            create_df(spark, schema, [(0, 2), (0, 35), (0, 45), (0, None)])
        )
    batches_df = create_df(spark, schema, rows)
    for run_id, first, last in runs:
        sequential_table.replace_range(
            batches_df.filter(f"run_id = {run_id}"), BlockRange(first, last)
        )
    bulk_table.replace_runs(
        batches_df,
        create_df(spark, "run_id BIGINT, first_block BIGINT, last_block BIGINT", runs),
    )
    assert_same_rows(bulk_table.read(), sequential_table.read())


def test_failed_load_leaves_table_unchanged(spark, table):
    files_before = list_data_files(table.path)
    failing_df = spark.range(1, 9).selectExpr(
        "id AS block_number", f"{FAIL_ON_WRITE_EXPR} AS note"
    )
    with pytest.raises(Exception, match="the job stopped"):
        table.replace_range(failing_df, BlockRange(1, 30))
    assert list_data_files(table.path) == files_before
    assert collect_rows(table.read()) == OLD


def test_crash_during_partition_overwrite_loses_no_data(spark, table, monkeypatch):
    def delete_partition_and_exit(*_):
        shutil.rmtree(Path(table.path) / "block_start=1")
        raise SystemExit

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(table, "_replace_folders", delete_partition_and_exit)
        table.replace_range(
            create_df(spark, NOTES_SCHEMA, [(6, "new")]), BlockRange(5, 20)
        )
    expected = sort_rows([*OLD[:2], *OLD[4:], (6, "new")])
    assert collect_rows(table.read()) == expected

    for note in ("next", "last"):
        table.replace_range(
            create_df(spark, NOTES_SCHEMA, [(9, note)]), BlockRange(9, 9)
        )
    parquet_df = spark.read.parquet(table.path).drop("block_start")
    assert (
        collect_rows(parquet_df)
        == collect_rows(table.read())
        == sort_rows([*expected, (9, "last")])
    )


def test_insert_keeps_first_write_per_key_and_is_idempotent(spark, tmp_path):
    schema = "id BIGINT, k STRING"
    table = KeyedTable(
        spark, str(tmp_path / "keyed"), schema, Key(("k",), nullable=True)
    )
    table.insert("first", create_df(spark, schema, [(5, "a"), (4, "a"), (6, None)]))
    files_before = list_data_files(table.path)
    second_load_df = create_df(spark, schema, [(1, "a"), (7, "b"), (8, None)])
    for _ in range(2):
        assert collect_rows(table.insert("job/2 of 3", second_load_df)) == [
            (7, "b"),
            (8, None),
        ]
    assert collect_rows(table.read()) == [(4, "a"), (6, None), (7, "b"), (8, None)]
    assert files_before <= list_data_files(table.path)


@pytest.fixture
def keyed(spark, tmp_path):
    """Create a keyed table from three loads of two rows each, with IDs and keys 0 to 5."""
    table = KeyedTable(
        spark, str(tmp_path / "a table"), "id BIGINT, k STRING", Key(("k",), True)
    )
    for load_index in range(3):
        table.insert(f"{load_index}/3", keys(spark, 2 * load_index, 2 * load_index + 2))
    return table


def keys(spark, start, end):
    return spark.range(start, end).selectExpr("id", "string(id) AS k")


def test_uncommitted_load_is_invisible_and_committed_load_is_never_overwritten(
    spark, keyed, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(LoadTable, "_publish", lambda *_: None)
        keyed.insert("stopped", keys(spark, 6, 9))
    assert keyed.read().count() == keyed.next_id() == 6
    committed_files = {
        file for file in list_data_files(keyed.path) if "stopped" not in file
    }
    assert keyed.insert("stopped", keys(spark, 6, 8)).count() == 2
    assert collect_rows(keyed.insert("0/3", keys(spark, 8, 9)), "id") == [
        (0,),
        (1,),
        (8,),
    ]
    assert (
        keyed.read().count() == keyed.next_id() == 9
        and committed_files <= list_data_files(keyed.path)
    )


def test_rerunning_load_inserts_only_additional_null_key_rows(spark, keyed):
    for row_count in (2, 1, 3):
        keyed.insert(
            "again", spark.range(row_count).selectExpr("id", "string(NULL) AS k")
        )
    assert keyed.read().filter("k IS NULL").count() == 3


def test_key_prefilter_skips_files_without_matching_keys(spark, keyed, long_history):
    stored_df = spark.read.parquet(*keyed.current_paths())
    assert (
        prefilter_by_key_hash(stored_df, keys(spark, 50, 60), keyed.key).inputFiles()
        == []
    )
    matched_df = prefilter_by_key_hash(stored_df, keys(spark, 5, 60), keyed.key)
    assert len(matched_df.inputFiles()) == 1 and collect_rows(matched_df, "id") == [
        (5,)
    ]


def test_compaction_preserves_rows_on_interruption_or_concurrent_insert(
    spark, keyed, monkeypatch, long_history
):
    with monkeypatch.context() as patch:
        patch.setattr(keyed, "_publish", lambda _: None)
        keyed.compact(["id"])
    assert len(keyed.read().inputFiles()) == 3

    def insert_then_publish(commit):
        concurrent_writer = KeyedTable(spark, keyed.path, keyed.schema, keyed.key)
        concurrent_writer.insert("meanwhile", keys(spark, 5, 7))
        concurrent_writer._publish(commit)

    with monkeypatch.context() as patch:
        patch.setattr(keyed, "_publish", insert_then_publish)
        keyed.compact(["id"])
    assert len(keyed.read().inputFiles()) == 2
    assert collect_rows(keyed.insert("later", keys(spark, 0, 8)), "id") == [(7,)]
    keyed.compact(["id"])
    assert_same_rows(keyed.read(), keys(spark, 0, 8))
    assert len(keyed.read().inputFiles()) == 2


def test_token_file_round_trips_arbitrary_text(spark, lake):
    names = [
        None,
        "",
        " a ",
        'a,"b"',
        '""',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\\",
        "\\N",
        "#",
        "Ż 币 🟣",
    ]
    rows = [
        (f"0x{i}", name, name, i or None, "9" * 78, name)
        for i, name in enumerate(names)
    ]
    lake.token_file.write(create_df(spark, "token_metadata", rows))
    assert collect_rows(lake.token_file.read()) == sort_rows(rows)


def test_user_provided_csv_is_readable_and_preserved_after_failed_write(lake):
    columns = lake.token_file.read().columns
    Path(lake.token_file.path).mkdir(parents=True)
    with open(Path(lake.token_file.path) / "tokens.csv", "w", newline="") as file:
        csv.writer(file).writerows(
            [columns, ("0xa", "A,\nB", "A", "six", "", "derived")]
        )
    expected = [("0xa", "A,\nB", "A", None, None, "derived")]
    for _ in range(3):
        stored_df = lake.token_file.read(required=True)
        failing_df = stored_df.selectExpr(
            "* EXCEPT (symbol)", f"{FAIL_ON_WRITE_EXPR} AS symbol"
        )
        with pytest.raises(Exception, match="the job stopped"):
            lake.token_file.write(failing_df)
        assert collect_rows(lake.token_file.read()) == expected
        lake.token_file.write(stored_df)


def test_each_job_has_one_high_water_mark(lake):
    assert lake.marks.get("main") == HighWaterMark("main", INITIAL_MARK)
    lake.marks.set(HighWaterMark("it's odd").advanced_to(7))
    lake.marks.set(HighWaterMark("main").advanced_to(2**40))
    lake.marks.set(lake.marks.get("main").advanced_to(5))
    assert lake.marks.get("main") == HighWaterMark("main", 5, run_id=2)
    ranges = collect_rows(
        lake.marks.next_ranges(), "job_name", "next_start", "next_end"
    )
    assert ranges == [("it's odd", 8, 507), ("main", 6, 505)]


def test_jobs_can_update_high_water_marks_concurrently(spark, lake):
    def advance_mark(job_name):
        for block in range(3):
            lake.marks.set(lake.marks.get(job_name).advanced_to(block))

    jobs = ["", "../x", "Main", "main"]
    run_concurrently(spark, advance_mark, jobs)
    assert collect_rows(lake.marks.read().drop("updated_at")) == [
        (job, 2, 3) for job in jobs
    ]


def test_duplicate_or_late_runs_do_not_revert_high_water_mark(spark, lake):
    runs = [
        (1, "main", 1, 90, datetime(2024, 1, 1)),
        (2, "main", 1, 50, datetime(2024, 1, 2)),
    ]
    for runs_to_record in (runs, runs, runs[:1], [(3, "main", 51, 99, None)]):
        lake.marks.record_runs(create_df(spark, "extract_runs", runs_to_record))
        assert collect_rows(lake.marks.read(), "job_name", "last_block") == [
            ("main", 50)
        ]


def test_scratch_tables_use_shared_dir_and_are_deleted_on_context_exit(spark):
    with ScratchSpace(spark) as scratch:
        materialized_df = scratch.keep("rows", spark.range(3))
        file = Path(materialized_df.inputFiles()[0].removeprefix("file:"))
        assert (
            file.is_relative_to(get_shared_dir(spark).removeprefix("file:"))
            and file.exists()
        )
    assert not file.exists()


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
