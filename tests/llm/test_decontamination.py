"""Test detection of injected benchmark passages and recall against brute force. Items are synthetic."""

from __future__ import annotations

import re
from functools import cache
from random import Random

import numpy as np
import pytest

from chainloom.llm import decontamination, latent, queries
from chainloom.llm.arrays import pack_integers
from chainloom.llm.decontamination import MatchConfig
from tests.llm.corpus import (
    WORDS,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    read_rows,
)
from tests.support import create_df, sort_rows, collect_rows

ITEMS_SCHEMA = "item_id BIGINT, text STRING, answer STRING"


def embed_passage(rng, passage):
    prefix, suffix = (generate_text(rng, rng.randrange(200)) for _ in range(2))
    return f"{prefix} {passage} {suffix}"


def test_query_finds_all_brute_force_matches(spark, large_sample_dir):
    def read_normalized_texts(table, id_column):
        rows = read_rows(large_sample_dir, table, id_column, "text")
        return [
            (n, f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} ")
            for n, text in rows
        ]

    docs = read_normalized_texts("documents", "doc_id")
    items = read_normalized_texts("benchmark", "item_id")
    expected = {
        (doc_id, item_id)
        for doc_id, text in docs
        for item_id, passage in items
        if passage in text
    }
    actual = collect_rows(
        queries.benchmark_contamination(spark, large_sample_dir), "doc_id", "item_id"
    )
    assert (
        len(expected) > 100
        and expected <= set(actual)
        and len(actual) <= 1.02 * len(expected)
    )


def test_answer_is_required_for_paraphrases_but_not_copies(spark):
    rng = Random(1)
    words = generate_text(rng, 60).split()
    paraphrase = " ".join(
        f"other{n}" if n % 2 else word for n, word in enumerate(words)
    )
    passages = {
        "copied": ", ".join(words).upper(),
        "edited": " ".join(
            f"{word} extra" if n % 5 else "x" for n, word in enumerate(words)
        ),
        "half": " ".join(words[:32]),
        "answered": f"{paraphrase}. It is forty two.",
        "unanswered": paraphrase,
        "shuffled": " ".join(rng.sample(words, 60)),
        "answer alone": "forty two",
    }
    rows = [
        (n, embed_passage(rng, passage)) for n, passage in enumerate(passages.values())
    ]
    items = [
        (7, " ".join(words), "Forty-two"),
        (8, None, None),
        (9, "?!", ""),
        (None, "", "x"),
    ]
    matches = decontamination.find_contamination(
        create_documents_df(spark, rows + make_edge_case_documents()),
        create_df(spark, ITEMS_SCHEMA, items),
    )
    verdicts = {
        list(passages)[n]: verdict
        for n, verdict in collect_rows(matches, "doc_id", "verdict")
    }
    assert verdicts == dict(
        copied="copy", edited="copy", half="copy", answered="paraphrase"
    )


def test_fallback_answer_allows_fuzzy_match_but_explicit_answer_does_not(spark):
    rng = Random(6)
    words = rng.sample(WORDS[400:], 60)
    paraphrase = [f"other{n}" if n % 2 else word for n, word in enumerate(words)]
    passages = [paraphrase, paraphrase[:48], rng.sample(words, 60)]
    rows = [
        (n, embed_passage(rng, " ".join(passage))) for n, passage in enumerate(passages)
    ]
    docs = create_documents_df(spark, rows + make_edge_case_documents())
    items = create_df(spark, ITEMS_SCHEMA, [(7, " ".join(words), " ".join(words[48:]))])
    matches = decontamination.find_contamination(docs, items.drop("answer"))
    assert collect_rows(matches, "doc_id", "verdict", "answer_found") == [
        (0, "paraphrase", True)
    ]
    assert decontamination.find_contamination(docs, items).isEmpty()


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(min_cosine=2)])
def test_13_gram_overlap_is_flagged_as_copy_at_every_offset(spark, matching):
    rng = Random(7)
    words = rng.sample(WORDS, 128)
    first, second = words[:64], words[64:]

    def pad_excerpt(excerpt, offset=0):
        return " ".join(
            ["filler"] * offset + excerpt + ["filler"] * rng.choice([0, 40])
        )

    positives = [
        pad_excerpt(first[start : start + 13], offset)
        for start in range(52)
        for offset in range(33)
    ]
    negatives = [pad_excerpt(first[start : start + 12]) for start in range(36)]
    negatives += [
        pad_excerpt(words[60:73]),
        pad_excerpt([*first[:6], "filler", *first[6:13]]),
    ]
    negatives += [" ".join(["filler"] * 26 + first[:6]), " ".join(first[6:13])]
    items = [(n, " ".join(item), None) for n, item in enumerate([first, second, first])]
    matches = decontamination.find_contamination(
        create_documents_df(spark, list(enumerate(positives + negatives))),
        create_df(spark, ITEMS_SCHEMA, items),
        matching,
    )
    expected = [
        (doc_id, item_id, "copy")
        for doc_id in range(len(positives))
        for item_id in (0, 2)
    ]
    assert collect_rows(matches, "doc_id", "item_id", "verdict") == sort_rows(expected)


def test_recall_stays_high_when_passage_count_far_exceeds_latent_dimensions(spark):
    rng = Random(2)
    items = [(n, generate_text(rng, rng.randrange(12, 70)), None) for n in range(3000)]
    rows = [(n, embed_passage(rng, items[n][1])) for n in range(300)]
    rows += [(n, generate_text(rng, 300)) for n in range(300, 600)]
    matches = decontamination.find_contamination(
        create_documents_df(spark, rows),
        create_df(spark, ITEMS_SCHEMA, items),
        MatchConfig(block_bytes=400_000),
    )
    pairs = collect_rows(matches, "doc_id", "item_id")
    assert sum(doc_id == item_id for doc_id, item_id in pairs) >= 297
    assert sum(doc_id != item_id for doc_id, item_id in pairs) <= 3


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    rng = Random(3)
    item = generate_text(rng, 20)
    clean_rows = make_edge_case_documents()
    contaminated_rows = [(998, embed_passage(rng, item)), (None, item)]
    contaminated_rows += [(5, f"{generate_text(rng, 50_000)} {item}")] * 2
    docs = create_documents_df(spark, clean_rows + contaminated_rows)
    items = create_df(spark, ITEMS_SCHEMA, [(None, item, None)] * 2)
    result = decontamination.drop_contaminated(docs, items.drop("answer"))
    assert result.columns == docs.columns and collect_rows(
        result, "doc_id", "text"
    ) == sort_rows(clean_rows)


@pytest.mark.parametrize(
    ("rows", "items"),
    [
        ([], [(1, "a b c", None)]),
        ([(1, "a b c")], []),
        ([(1, "a b c")], [(1, None, None)]),
    ],
)
def test_empty_corpus_or_benchmark_returns_no_matches(spark, rows, items):
    matches = decontamination.find_contamination(
        create_documents_df(spark, rows), create_df(spark, ITEMS_SCHEMA, items)
    )
    assert matches.isEmpty()


def test_subsequence_coverage_matches_recursive_weighted_lcs():
    rng = np.random.default_rng(4)
    targets = rng.integers(0, 5, (30, 8))
    texts = rng.integers(0, 5, (30, 12))
    weights = np.array([0, 1, 2, 3, 5.0])

    @cache
    def weighted_lcs(a, b):
        if not a or not b:
            return 0
        match_score = weighted_lcs(a[1:], b[1:]) + weights[a[0]] * (a[0] == b[0])
        return max(match_score, weighted_lcs(a[1:], b), weighted_lcs(a, b[1:]))

    expected = [
        weighted_lcs(tuple(a), tuple(b)) / weights[a].sum()
        for a, b in zip(targets, texts)
    ]
    actual = decontamination.subsequence_coverage(targets, texts, weights, gap_cost=0)
    assert actual == pytest.approx(expected)


def test_subsequence_coverage_penalizes_only_internal_gaps():
    targets = np.array([[1, 2, 0]] * 2)
    texts = np.array([[3, 1, 2, 3, 3], [1, 3, 0, 2, 3]])
    actual = decontamination.subsequence_coverage(
        targets, texts, np.array([0, 1, 1, 1.0]), 0.1
    )
    assert actual == pytest.approx([1, 0.9])


def test_distributed_svd_captures_same_energy_as_exact_svd(spark):
    rng = np.random.default_rng(5)
    texts = [rng.integers(1, 11, 32) + 10 * (n % 6) for n in range(120)]
    rows = [
        (pack_integers(terms), pack_integers(np.array([32]))) for terms in texts[:60]
    ]
    corpus = spark.createDataFrame(rows, "terms BINARY, lengths BINARY").repartition(20)
    benchmark_passages = latent.Passages.of(np.concatenate(texts[60:]), np.full(60, 32))
    space = latent.LatentSpace.fit(
        corpus, benchmark_passages, vocabulary_size=60, rank=6
    )

    counts = np.array([np.bincount(terms, minlength=61)[1:] for terms in texts])
    idf = np.log1p(120 / (counts > 0).sum(axis=0))
    tfidf = counts * idf / np.sqrt(counts @ idf**2)[:, None]
    exact_energy = (np.linalg.svd(tfidf).S[:6] ** 2).sum()
    assert space.idf[1:] == pytest.approx(idf)
    projected = tfidf @ (space.vectors[1:] / idf[:, None])
    assert (projected**2).sum() == pytest.approx(exact_energy, rel=0.01)
