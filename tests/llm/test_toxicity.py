"""Test the toxicity model on holdout data. The insults are synthetic test data."""

from __future__ import annotations

import tracemalloc
import zlib
from random import Random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from chainloom.llm import queries, toxicity
from chainloom.llm.subwords import SubwordBags, hash_subwords
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    read_rows,
    write_documents,
    write_table,
)
from tests.support import create_df, sort_rows, collect_rows

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"
INSULTS = ["blockhead", "nincompoop", "scoundrel"]


def generate_toxic_text(rng, insults):
    return " ".join(f"{generate_text(rng, 15)} {rng.choice(insults)}" for _ in range(3))


def train_model(spark, clean_texts, toxic_texts, **options):
    labels = [
        (n, int(n >= len(clean_texts)))
        for n in range(len(clean_texts) + len(toxic_texts))
    ]
    docs_df = create_documents_df(spark, list(enumerate(clean_texts + toxic_texts)))
    return toxicity.train_toxicity_model(
        docs_df, create_df(spark, LABELS_SCHEMA, labels), **options
    )


@pytest.fixture(scope="module")
def model(spark):
    """Train on data with null, duplicate and conflicting labels and many copies of one toxic text."""
    rng = Random(1)
    texts = [
        generate_text(rng, 50) if n % 4 else generate_toxic_text(rng, INSULTS)
        for n in range(400)
    ]
    texts += [texts[0]] * 200
    labels = [(n, int(n % 4 == 0 or n >= 400)) for n in range(600)]
    labels += [(0, 0), (1, None), (None, 1), (2, 0), (99_999, 1)]
    labels += [(doc_id, 0) for doc_id, _ in make_edge_case_documents()]
    docs_df = create_documents_df(
        spark, [*enumerate(texts), *make_edge_case_documents()]
    )
    return toxicity.train_toxicity_model(
        docs_df, create_df(spark, LABELS_SCHEMA, labels)
    )


def test_classifies_holdout_documents(spark, large_sample_dir):
    labels = dict(read_rows(large_sample_dir, "labels", "doc_id", "toxic"))
    scored_rows = collect_rows(queries.toxicity_scores(spark, large_sample_dir))
    assert len(scored_rows) == len(read_rows(large_sample_dir, "documents", "doc_id"))
    for doc_id, is_holdout, score, predicted in scored_rows:
        assert is_holdout == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    pairs = np.array(
        [
            (labels[i], p)
            for i, is_holdout, _, p in scored_rows
            if is_holdout and i in labels
        ]
    )
    assert (
        pairs[pairs[:, 0] == 1, 1].mean() > 0.9
        and pairs[pairs[:, 0] == 0, 1].mean() < 0.01
    )


def test_holdout_labels_do_not_affect_scores(spark, sample_dir, tmp_path):
    labels = read_rows(sample_dir, "labels", "doc_id", "toxic")
    flipped_labels = [
        (i, toxic ^ (zlib.crc32(str(i).encode()) % 4 == 2)) for i, toxic in labels
    ]
    write_documents(tmp_path, read_rows(sample_dir, "documents", "doc_id", "text"))
    flipped_dir = write_table(
        tmp_path, "labels", {"doc_id": pa.int64(), "toxic": pa.int32()}, flipped_labels
    )
    scores = [
        collect_rows(queries.toxicity_scores(spark, data_dir))
        for data_dir in (sample_dir, flipped_dir)
    ]
    assert scores[0] == scores[1]


def test_subword_vectors_generalize_to_unseen_misspellings(model):
    rng = Random(2)
    misspelled_texts = [
        generate_toxic_text(rng, ["BLOCKHEAAD", "nincompo0p!", "skoundrel"])
        for _ in range(20)
    ]
    scorer = model.scorer()
    assert scorer(pa.array(misspelled_texts)).min() > 0.3
    assert scorer(pa.array([generate_text(rng, 50) for _ in range(20)])).max() < 0.3


def test_learns_every_insult_when_data_is_skewed_by_one_long_text(spark):
    rng = Random(3)
    # Use random strings as synthetic insults.
    insults = ["".join(rng.choices(ascii_lowercase, k=8)) for _ in range(12)]
    clean_texts = [generate_text(rng, 50) for _ in range(840)]
    toxic_texts = [
        generate_toxic_text(rng, [insult]) for insult in insults for _ in range(10)
    ]
    duplicate_texts = [
        f"{generate_text(rng, 3000)} {generate_toxic_text(rng, insults[:1])}"
    ] * 480
    scorer = train_model(spark, clean_texts, toxic_texts + duplicate_texts).scorer()
    for insult in insults:
        assert (
            scorer(
                pa.array([generate_toxic_text(rng, [insult]) for _ in range(20)])
            ).min()
            > 0.3
        )
    assert (
        scorer(pa.array([generate_text(rng, 50) for _ in range(500)])) >= 0.3
    ).mean() < 0.01


def test_every_subword_has_a_vector_when_sample_is_loaded_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "_MINIBATCHES_AT_ONCE", 64)
    monkeypatch.setattr(toxicity, "_MINIBATCH_BYTES", 2**11)
    rng = Random(4)
    clean_texts = [generate_text(rng, 100) for _ in range(300)]
    toxic_texts = [generate_toxic_text(rng, INSULTS) for _ in range(100)]
    model = train_model(spark, clean_texts, toxic_texts)
    assert set(model.buckets) == set(
        SubwordBags.of(pa.array(clean_texts + toxic_texts)).buckets
    )
    assert model.vectors.any(axis=1).all()
    texts = pa.array(clean_texts + toxic_texts)
    assert model.folded().scorer()(texts) == pytest.approx(model.scorer()(texts))


def test_trainer_keeps_one_minibatch_in_memory(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "_MINIBATCH_BYTES", 2**16)
    rng = Random(6)
    # Use synthetic text of random letters so that each minibatch has many subwords.
    texts = [
        "".join(rng.choices(ascii_lowercase + "    ", k=2000)) for _ in range(1000)
    ]

    def measure_first_step_memory(vocabulary, class_sizes, steps):
        tracemalloc.start()
        try:
            _, minibatch = next(steps)
            return tracemalloc.get_traced_memory()[0], minibatch
        finally:
            tracemalloc.stop()

    monkeypatch.setattr(toxicity.SubwordModel, "fit", measure_first_step_memory)
    allocated_bytes, minibatch = train_model(spark, texts[:500], texts[500:])
    assert allocated_bytes < 4 * minibatch.places.nbytes


def test_duplicates_do_not_affect_sample_or_model(spark):
    rng = Random(5)
    clean_texts = [generate_text(rng, 50) for _ in range(30)]
    toxic_texts = [generate_toxic_text(rng, INSULTS) for _ in range(30)]
    baseline_model = train_model(spark, clean_texts, toxic_texts, rows_per_class=20)
    model_with_duplicates = train_model(
        spark, clean_texts, toxic_texts + toxic_texts[:1] * 300, rows_per_class=20
    )
    assert np.array_equal(baseline_model.buckets, model_with_duplicates.buckets)
    assert np.array_equal(baseline_model.vectors, model_with_duplicates.vectors)


def test_drops_only_toxic_rows(spark, model):
    clean_rows = make_edge_case_documents(2000)
    docs_df = create_documents_df(
        spark, [*clean_rows, (None, "you scoundrel"), (1999, "blockhead " * 50_000)]
    )
    filtered_df = toxicity.drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns and collect_rows(
        filtered_df, "doc_id", "text"
    ) == sort_rows(clean_rows)


def test_model_without_labels_predicts_non_toxic(spark):
    untrained_model = toxicity.train_toxicity_model(
        create_documents_df(spark, []), create_df(spark, LABELS_SCHEMA, [])
    )
    assert untrained_model.scorer()(pa.array(["", "scoundrel"])) == pytest.approx(
        [0.1, 0.1]
    )
    assert toxicity.drop_toxic(
        create_documents_df(spark, []), untrained_model
    ).isEmpty()


def test_subwords_include_boundary_marked_3_to_6_grams_and_whole_word():
    buckets, offsets = hash_subwords(pa.array(["é", "where", "here"]))
    assert np.diff(offsets).tolist() == [1 + 1, 5 + 4 + 3 + 2 + 1, 4 + 3 + 2 + 1 + 1]
    shared_buckets = set(buckets[offsets[1] : offsets[2]]) & set(buckets[offsets[2] :])
    assert len(shared_buckets) == len(["her", "ere", "re>", "here", "ere>", "here>"])
    assert SubwordBags.of(pa.array(["É, é", ""])).sizes().tolist() == [4, 1]
