"""Test that large loads shuffle only potential duplicates and match the small-batch output."""

from __future__ import annotations

import re

import pytest

from chainloom.operators import sieve
from chainloom.operators.dedup import Key
from chainloom.queries.catalog import discover_queries
from chainloom.storage import keys
from chainloom.storage.loads import KeyedTable
from tests.support import assert_same_rows, create_df, collect_rows
from tests.test_plans import get_executed_plan

SCHEMA = "id BIGINT, k STRING"


def force_large_batch_path(monkeypatch):
    monkeypatch.setattr(keys, "SMALL_BATCH_BYTES", 0)
    monkeypatch.setattr(keys, "SMALL_BATCH_ROWS", 0)


def test_rows_with_unique_keys_are_written_without_shuffle(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, Key(("k",)))
    plans, original_save = [], table._save

    def capture_plan_and_save(df, directory):
        plans.append(get_executed_plan(df))
        original_save(df, directory)

    monkeypatch.setattr(table, "_save", capture_plan_and_save)
    for start in (0, 600_000):
        ids_df = spark.range(start, start + 600_000)
        table.insert(
            f"from-{start}", ids_df.selectExpr("id", "string(id % 1190000) AS k")
        )
    assert collect_rows(table.read(), "count(*)", "max(id)") == [(1_190_000, 1_189_999)]
    for plan in plans:
        above_first_scan = re.split(r"\bRange\b", plan)[0]
        assert "Union" in above_first_scan and "Exchange" not in above_first_scan


@pytest.mark.parametrize("nullable", [False, True])
@pytest.mark.parametrize("words", [1, sieve.MOST_WORDS])
def test_bloom_filter_dedup_matches_shuffle_dedup(
    spark, tmp_path, monkeypatch, nullable, words
):
    first_batch = [(n, f"k{n % 90}") for n in range(100)] + [
        (100, None),
        (100, None),
        (101, None),
    ]
    second_batch = [(500 - n, f"k{80 + n % 50}") for n in range(60)] + [
        (101, None),
        (7, "x"),
        (7, "x"),
    ]
    retry_batch = [*second_batch, (600, "y"), (601, None)]

    def load_batches(table_name):
        table = KeyedTable(
            spark, str(tmp_path / table_name), SCHEMA, Key(("k",), nullable)
        )
        for load_id, rows in [
            ("1/2", first_batch),
            ("2/2", second_batch),
            ("2/2", retry_batch),
        ]:
            table.insert(load_id, create_df(spark, SCHEMA, rows))
        return table.read()

    expected_df = load_batches("shuffled")
    force_large_batch_path(monkeypatch)
    monkeypatch.setattr(sieve, "MOST_WORDS", words)
    assert_same_rows(load_batches("sifted"), expected_df)


def test_bloom_filter_dedup_preserves_model_output(spark, irregular_dir, monkeypatch):
    query = discover_queries()["publish_model_versions"]
    expected = query(spark, irregular_dir).toArrow()
    force_large_batch_path(monkeypatch)
    assert_same_rows(query(spark, irregular_dir), expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(50_000).selectExpr("id", "xxhash64(id) AS _hash")
    candidates_df = sieve.BloomFilter.of(df.filter("id < 10000"), 10_000).passing(df)
    ((true_positives, false_positives),) = collect_rows(
        candidates_df, "count_if(id < 10000)", "count_if(id >= 10000)"
    )
    assert true_positives == 10_000 and false_positives < 2_000
