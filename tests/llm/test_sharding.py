"""Test rendezvous hashing guarantees: shard sizes proportional to weight and minimal reassignment."""

from __future__ import annotations

import zlib
from collections import Counter

import pytest

from chainloom.llm import queries, sharding
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    read_rows,
    write_documents,
)
from tests.support import sort_rows, collect_rows


def test_query_assigns_contiguous_slots_and_moves_rows_only_to_new_shard(
    spark, sample_dir, tmp_path
):
    rows = read_rows(
        sample_dir, "documents", "doc_id", "text"
    ) + make_edge_case_documents(5000)
    actual = queries.document_shards(spark, write_documents(tmp_path, rows)).collect()
    contents = [(n, (text or "").encode()) for n, text in rows]
    expected = [
        (n, len(content) + 1, zlib.crc32(content), "key") for n, content in contents
    ]
    assert sort_rows(row[:4] for row in actual) == sort_rows(expected)
    shard_sizes = Counter(row.shard for row in actual)
    expected_slots = [
        (shard, slot) for shard in range(8) for slot in range(shard_sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in actual) == expected_slots
    assert all(row.grown_shard in (row.shard, 8) for row in actual)
    assert sum(row.grown_shard == 8 for row in actual) / len(actual) == pytest.approx(
        1 / 9, abs=0.03
    )


def test_assignment_depends_only_on_key_regardless_of_type_or_row_order(spark):
    rows = make_edge_case_documents()
    weights = sharding.equal_shard_weights(3)
    expected_df = sharding.assign_shards(create_documents_df(spark, rows), weights)
    reordered_df = create_documents_df(spark, rows[::-1]).selectExpr(
        "int(doc_id)", "'x' AS shard", "'y' AS slot"
    )
    actual_df = sharding.assign_shards(reordered_df, weights)
    assert collect_rows(expected_df, "doc_id", "shard", "slot") == collect_rows(
        actual_df
    )


def test_shard_sizes_follow_weights_and_rows_move_only_to_or_from_changed_shard(spark):
    keys = spark.range(60_000)
    weights = {0: 1, 5: 2, 7: 3}
    counts = dict(
        collect_rows(keys.groupBy(sharding.shard_for_key(keys.id, weights)).count())
    )
    assert counts == pytest.approx({0: 10_000, 5: 20_000, 7: 30_000}, rel=0.03)
    removal_moves = sharding.find_shard_moves(keys, weights, {0: 1, 7: 3}, "id")
    assert collect_rows(removal_moves.groupBy("from_shard").count()) == [(5, counts[5])]
    reweight_moves = sharding.find_shard_moves(keys, weights, weights | {0: 2}, "id")
    assert collect_rows(reweight_moves.select("to_shard").distinct()) == [(0,)]


def test_write_shards_preserves_all_rows(spark, tmp_path):
    rows = make_edge_case_documents()
    output_dir = str(tmp_path / "shards")
    sharding.write_shards(
        create_documents_df(spark, rows), sharding.equal_shard_weights(2), output_dir
    )
    assert collect_rows(spark.read.parquet(output_dir), "doc_id", "text") == sort_rows(
        rows
    )
    assert {path.name for path in (tmp_path / "shards").glob("shard=*")} == {
        "shard=0",
        "shard=1",
    }


def test_empty_input_returns_no_rows_and_weights_must_be_positive(spark):
    assert sharding.assign_shards(create_documents_df(spark, []), {0: 1}).isEmpty()
    for weights in ({}, {0: 0}):
        with pytest.raises(ValueError, match="positive"):
            sharding.assign_shards(create_documents_df(spark, []), weights)
