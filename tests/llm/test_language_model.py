"""Test the sharded trie against a dictionary-based reference n-gram model."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chainloom.llm import elias_fano, queries
from chainloom.llm.language_model import DISCOUNT, LanguageModel
from chainloom.llm.ngram_trie import PROBABILITIES, quantize
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    read_rows,
    write_documents,
)
from tests.support import sort_rows, collect_rows


class ReferenceModel:
    def __init__(
        self, texts, order, rounded=lambda p: PROBABILITIES[quantize(np.array(p))]
    ):
        self.order = order
        self.rounded = rounded
        self.after = defaultdict(Counter)
        for context, word in (
            pair for text in texts for pair in self.predictions(text)
        ):
            for start in range(len(context) + 1):
                self.after[context[start:]][word] += 1
        self.totals = {
            context: counts.total() for context, counts in self.after.items()
        }

    def predictions(self, text):
        words = ["start", *(text or "").encode().lower().split(), "end"]
        contexts = (words[max(n - self.order + 1, 0) : n] for n in range(1, len(words)))
        return list(zip(map(tuple, contexts), words[1:]))

    def probability(self, context, word):
        if context not in self.totals:
            return self.probability(context[1:], word)
        counts = self.after[context]
        total = self.totals[context]
        discounted_prob = (counts[word] - DISCOUNT) / total
        backoff = DISCOUNT * len(counts) / total
        if not context:
            return discounted_prob if counts[word] else backoff
        backoff_prob = self.rounded(backoff) * self.probability(context[1:], word)
        return min(
            backoff_prob + (self.rounded(discounted_prob) if counts[word] else 0), 1
        )

    def row(self, text):
        pairs = self.predictions(text)
        unigrams = self.after[()]
        total = self.totals[()]
        base_score = sum(
            math.log10((unigrams[word] + 1) / (total + len(unigrams) + 1))
            for _, word in pairs
        )
        score = sum(math.log10(self.probability(*pair)) for pair in pairs)
        return (
            len(pairs),
            sum(word in unigrams for _, word in pairs),
            total,
            base_score,
            score,
        )


def assert_close(actual, expected):
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, sort_rows(expected)):
        assert actual_row[:-2] == expected_row[:-2] and actual_row[
            -2:
        ] == pytest.approx(expected_row[-2:], rel=1e-9)


def test_query_matches_reference_model(spark, sample_dir, tmp_path):
    rows = read_rows(sample_dir, "documents", "doc_id", "text")[
        :150
    ] + make_edge_case_documents(5000)
    is_holdout = {n: zlib.crc32(str(n).encode()) % 7 == 2 for n, _ in rows} | {
        None: None
    }
    reference = ReferenceModel(
        [text for n, text in rows if is_holdout[n] is False], order=3
    )
    actual = collect_rows(
        queries.language_model_scores(spark, write_documents(tmp_path, rows))
    )
    assert_close(actual, [(n, is_holdout[n], *reference.row(text)) for n, text in rows])


@pytest.mark.parametrize(("order", "shard_tokens"), [(2, 500), (3, 40), (5, 150)])
def test_scores_match_reference_when_skewed_contexts_span_shards(
    spark, tmp_path, order, shard_tokens
):
    rng = Random(order)
    skewed_texts = [
        " ".join(f"of the {generate_text(rng, 1)}" for _ in range(20))
        for _ in range(20)
    ]
    texts = [
        *skewed_texts,
        *(generate_text(rng, n) for n in range(60)),
        *["ba ba ba ba ba ba"] * 50,
        *[""] * 50,
    ]
    docs = create_documents_df(spark, list(enumerate(texts)))
    model, _ = LanguageModel.train_and_score(
        docs, F.lit(True), str(tmp_path), order, shard_tokens=shard_tokens
    )
    assert len(list(Path(tmp_path, "files").iterdir())) > 6
    eval_rows = list(
        enumerate([*texts[::7], "of the unseen of the", generate_text(rng, 500), None])
    )
    actual = collect_rows(
        LanguageModel(spark, model.folder).score(create_documents_df(spark, eval_rows))
    )
    reference = ReferenceModel(texts, order)
    assert_close(actual, [(n, *reference.row(text)) for n, text in eval_rows])


def test_model_outperforms_unigram_baseline_on_holdout(spark, large_sample_dir):
    holdout_df = queries.language_model_scores(spark, large_sample_dir).filter(
        "held_out"
    )
    ((score, base_score),) = collect_rows(holdout_df, "sum(score)", "sum(base_score)")
    assert base_score < score < 0


def test_probabilities_sum_to_one_and_quantization_error_is_small():
    reference = ReferenceModel(
        [generate_text(Random(1), 300)], order=3, rounded=lambda p: p
    )
    for context in [("start",), (b"ba",), (b"ba", b"ce"), (b"unseen", b"ba")]:
        total = sum(
            reference.probability(context, word)
            for word in [*reference.after[()], b"unseen"]
        )
        assert total == pytest.approx(1)
    exact = np.logspace(-9, 0, 1000)
    assert np.abs(np.log10(PROBABILITIES[quantize(exact)] / exact)).max() < 0.05


@pytest.mark.parametrize("rows", [[], [(1, "a b")]])
def test_empty_training_set_produces_zero_scores(spark, tmp_path, rows):
    _, scores = LanguageModel.train_and_score(
        create_documents_df(spark, rows), F.lit(False), str(tmp_path)
    )
    assert collect_rows(scores) == [(1, False, 3, 0, 0, 0.0, 0.0)][: len(rows)]


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 300) | st.integers(0, 2**50), max_size=300),
    st.integers(0, 2**51),
)
def test_elias_fano_round_trip_and_successor_lookup(values, extra_target):
    values = np.sort(np.array(values, np.int64))
    encoded = elias_fano.EliasFano(elias_fano.encode("x", values), "x")
    assert np.array_equal(encoded[np.arange(len(encoded))], values)
    targets = np.concatenate([values, values + 1, [0, extra_target]])
    indices, is_exact_match = encoded.successors(targets)
    assert np.array_equal(indices, np.searchsorted(values, targets))
    assert np.array_equal(is_exact_match, np.isin(targets, values))


def test_elias_fano_encoded_size_is_near_optimal():
    values = np.random.default_rng(2).integers(0, 2048, 100_000).cumsum()
    assert (
        sum(array.nbytes for array in elias_fano.encode("x", values).values())
        < 100_000 * 14 / 8
    )
