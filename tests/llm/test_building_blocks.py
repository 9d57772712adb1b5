"""Tests for the helpers shared by the corpus operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chainloom.llm import arrays, blobs, frames, tasks, words
from tests import support

quick_settings = settings(deadline=None, database=None, max_examples=60)


@quick_settings
@given(st.lists(st.tuples(*[st.sampled_from([0, 1, 300, 2**20, 2**40])] * 3)))
def test_distinct_columns_and_packing_round_trip(columns):
    matrix = np.array(columns, np.int64).reshape(-1, 3).T
    distinct, inverse_indices = arrays.distinct_columns(matrix)
    assert list(map(tuple, distinct.T)) == sorted(set(columns))
    assert np.array_equal(distinct[:, inverse_indices], matrix)
    assert np.array_equal(
        arrays.unpack_integers(arrays.pack_integers(matrix)), matrix.ravel()
    )


@quick_settings
@given(st.lists(st.text("ab É\t\n\v\f\r\x1c\x85\xa0")))
def test_splits_words_on_ascii_whitespace_only(texts):
    tokens, offsets = words.split_on_whitespace(pa.array(["skipped", *texts])[1:])
    actual = [tokens[start:end].to_pylist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        [word.decode() for word in text.encode().split()] for text in texts
    ]


def test_unicode_punctuation_separates_words():
    tokens, _ = words.split_on_whitespace(
        words.normalize_texts(pa.array(["«ÉTÉ»—it's 日本, x2."]))
    )
    assert tokens.to_pylist() == ["été", "it", "s", "日", "本", "x2"]


def test_slices_cover_every_value_once():
    values = pa.array(["aaaa", "", "b" * 50, "cc", "dd", "e"])
    batches = [
        values[batch_slice].to_pylist()
        for batch_slice in tasks.slices_by_bytes(values, 6)
    ]
    assert batches == [["aaaa", "", "b" * 50], ["cc", "dd", "e"]]


def test_word_cache_is_cleared_when_full():
    cache_misses = []
    cache = words.WordCache(
        lambda uncached: cache_misses.extend(uncached) or list(map(len, uncached)),
        limit=2,
    )
    for batch in (["a", "bb"], ["bb", "ccc"], ["a"]):
        assert cache(pa.array(batch)) == list(map(len, batch))
    assert cache_misses == ["a", "bb", "ccc", "a"]


def test_array_writes_are_idempotent_and_reads_are_memory_mapped(tmp_path):
    stored = {"empty": np.empty(0), "numbers": np.arange(1000, dtype=np.uint16)}
    (file_name,) = {blobs.write_arrays(f"file://{tmp_path}", stored) for _ in range(2)}
    assert [path.name for path in tmp_path.iterdir()] == [file_name]
    loaded = blobs.read_arrays(f"{tmp_path}/{file_name}")
    assert all(np.array_equal(loaded[key], stored[key]) for key in stored)
    assert not loaded["numbers"].flags.owndata


def test_row_numbering_splits_identical_rows_across_partitions_and_keeps_null_groups(
    spark,
):
    df = spark.range(0, 900, 1, 4).selectExpr(
        "IF(id < 600, 1, NULL) AS part", "7 AS place"
    )
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result = frames.numbered(df, "place", df["part"], [F.lit(0)])
    expected = [(None, n) for n in range(300)] + [(1, n) for n in range(600)]
    assert support.collect_rows(result) == expected
    assert len(result.inputFiles()) > 4


def test_skips_broadcast_above_row_threshold(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 5)
    small_df = spark.range(5)
    large_df = spark.range(6)
    assert frames.broadcast_if_small(small_df) is not small_df
    assert frames.broadcast_if_small(large_df) is large_df
