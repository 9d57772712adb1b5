"""Test tokenization and sequence packing against reference implementations."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from chainloom.llm import frames, packing, queries
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    read_rows,
    write_documents,
)
from tests.support import sort_rows, collect_rows


def reference_pieces(rows, tokenizer_file, capacity, eos_token_id):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path(tokenizer_file))
    for doc_id, text in rows:
        token_ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            eos_token_id,
        ]
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece = np.array(token_ids[start : start + capacity], "<u4")
            yield doc_id, piece_index, start, len(piece), piece.tobytes()


def get_sequence_sizes(packed):
    """Return each sequence's token count, asserting that its pieces are contiguous from offset 0."""
    sizes = defaultdict(int)
    for sequence_id, offset, length in collect_rows(
        packed, "sequence_id", "offset", "length"
    ):
        assert offset == sizes[sequence_id]
        sizes[sequence_id] += length
    return list(sizes.values())


def test_query_matches_reference_token_ids_and_packs_efficiently(
    spark, sample_dir, tmp_path
):
    rows = read_rows(
        sample_dir, "documents", "doc_id", "text"
    ) + make_edge_case_documents(5000)
    rows += [
        (6000, "a <|endoftext|>b ́c d  "),
        (6001, "a " * 2047),
        (6002, "a " * 2048),
    ]
    packed = queries.packed_sequences(spark, write_documents(tmp_path, rows))
    pieces = reference_pieces(rows, "word_bpe_49k.json", 2048, 0)
    expected = [(*metadata, zlib.crc32(token_ids)) for *metadata, token_ids in pieces]
    assert collect_rows(packed.drop("sequence_id", "offset")) == sort_rows(expected)
    sizes = get_sequence_sizes(packed)
    assert max(sizes) == 2048 and sum(sizes) > 0.99 * 2048 * len(sizes)


def test_assembled_sequences_match_reference_with_whitespace_preserving_tokenizer(
    spark,
):
    rows = make_edge_case_documents()
    tokenizer_file = "byte_bpe_50k.json"
    pieces = packing.tokenize_into_pieces(
        create_documents_df(spark, rows),
        queries.get_tokenizer_path(tokenizer_file),
        100,
        50256,
    )
    actual = []
    for _, token_ids, doc_ids, offsets in packing.assemble_sequences(
        packing.pack(pieces, 100)
    ).collect():
        sequence_pieces = np.split(np.frombuffer(token_ids, "<u4"), offsets[1:])
        actual += [
            (doc_id, piece.tobytes()) for doc_id, piece in zip(doc_ids, sequence_pieces)
        ]
    assert sort_rows(actual) == sort_rows(
        (p[0], p[4]) for p in reference_pieces(rows, tokenizer_file, 100, 50256)
    )


@pytest.mark.parametrize("seed", range(3))
def test_each_bin_assignment_minimizes_sum_of_squares(seed):
    lengths, capacity, gaps = Random(seed).choices(range(1, 13), k=300), 12, []

    def placement_cost(bin_index, length):
        new_gaps = [*gaps, capacity]
        new_gaps[bin_index] -= length
        return (
            sum(n**2 for gap, n in Counter(new_gaps).items() if 0 < gap < capacity),
            new_gaps[bin_index],
        )

    for length, chosen_bin, offset in zip(
        lengths, *packing.pack_sum_of_squares(lengths, capacity)
    ):
        candidate_bins = [
            bin_index
            for bin_index, gap in enumerate([*gaps, capacity])
            if gap >= length
        ]
        if len(gaps) * capacity >= sum(lengths):
            candidate_bins = candidate_bins[:-1] or candidate_bins
        assert placement_cost(chosen_bin, length) == min(
            placement_cost(bin_index, length) for bin_index in candidate_bins
        )
        gaps += [capacity] * (chosen_bin == len(gaps))
        assert offset == capacity - gaps[chosen_bin]
        gaps[chosen_bin] -= length


def test_identical_rows_are_distributed_across_groups_with_disjoint_sequence_ids(spark):
    pieces = spark.range(0, 3000, 1, 2).selectExpr(
        "3 AS length", "'x' AS offset", "1 AS `group`"
    )
    packed = packing.pack(pieces, 9, group_pieces=500)
    assert packed.columns == ["length", "group", "sequence_id", "offset"]
    assert 1000 <= len(get_sequence_sizes(packed)) <= 1006
    assert max(
        collect_rows(packed.groupBy(packed.sequence_id % 6).count(), "count")
    ) < (600,)


def test_packing_is_unchanged_when_groups_share_a_partition(spark, monkeypatch):
    pieces = spark.range(0, 3000, 1, 2).selectExpr(
        "id", "pmod(hash(id), 9) + 1 AS length"
    )
    expected = collect_rows(packing.pack(pieces, 9, group_pieces=300))
    monkeypatch.setattr(frames, "MOST_TASKS", 2)
    packed = packing.pack(pieces, 9, group_pieces=300)
    assert packed.rdd.getNumPartitions() == 2 and collect_rows(packed) == expected


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(Exception, match="length from 1 to 9"):
        packing.pack(spark.sql("SELECT 10 AS length"), 9).collect()


def test_empty_input_returns_no_pieces(spark, tmp_path):
    assert queries.packed_sequences(spark, write_documents(tmp_path, [])).isEmpty()
