"""End-to-end tests of the five pipeline stages on the sample data plus edge-case rows."""

from __future__ import annotations

import pyarrow as pa
import pytest

import corpus_pipeline
from chainloom.llm.frames import kept
from chainloom.llm.secret_scan import MARKER
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    read_rows,
    write_documents,
    write_table,
)
from tests.support import collect_rows


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    """Run each stage on the previous stage's output and return the input and all outputs by name."""
    rows = read_rows(
        sample_dir, "documents", "doc_id", "text"
    ) + make_edge_case_documents(5000)
    docs = create_documents_df(spark, rows)
    # Intentionally corrupt test record containing invalid UTF-8.
    corrupted = spark.sql("SELECT 7000L AS doc_id, CAST(X'61FF20C3' AS STRING) AS text")
    tables = {"input": (docs := docs.unionByName(corrupted, allowMissingColumns=True))}
    for name, stage in corpus_pipeline.STAGES:
        tables[name] = docs = kept(stage(spark, docs, sample_dir), name)
    return tables


def collect_texts_by_id(docs):
    return dict(collect_rows(docs, "doc_id", "make_valid_utf8(text)"))


def test_all_stages_except_last_preserve_input_schema(results):
    *tables, _ = results.values()
    assert all(table.dtypes == tables[0].dtypes for table in tables)


def test_toxicity_filter_drops_toxic_and_keeps_clean_documents(results, sample_dir):
    retained = collect_texts_by_id(results["toxicity"])
    labels = read_rows(sample_dir, "labels", "doc_id", "toxic")
    for label, min_retention, max_retention in ((0, 0.98, 1), (1, 0, 0.15)):
        ids = [doc_id for doc_id, toxic in labels if toxic == label]
        assert (
            min_retention
            <= sum(doc_id in retained for doc_id in ids) / len(ids)
            <= max_retention
        )


def test_deduplication_removes_duplicate_texts(results):
    ((distinct_before,),) = collect_rows(results["toxicity"], "count(DISTINCT text)")
    count_exprs = ("count(*)", "count(DISTINCT coalesce(text, ''))")
    ((row_count, distinct_after),) = collect_rows(
        results["near_duplicates"], *count_exprs
    )
    assert 0.95 * distinct_before < row_count == distinct_after <= distinct_before


def test_decontamination_drops_exactly_the_contaminated_documents(results, sample_dir):
    passages = [text for (text,) in read_rows(sample_dir, "benchmark", "text")]
    before = collect_texts_by_id(results["near_duplicates"])
    contaminated_ids = {
        n
        for n, text in before.items()
        if text and any(item in text for item in passages)
    }
    assert (
        contaminated_ids
        and before.keys() - collect_texts_by_id(results["decontamination"]).keys()
        == contaminated_ids
    )


def test_secrets_are_redacted_and_every_document_is_packed(results):
    before = collect_texts_by_id(results["decontamination"])
    after = collect_texts_by_id(results["secret_scan"])
    changed_ids = [n for n in before if before[n] != after[n]]
    assert changed_ids == [
        n for n, text in before.items() if 'token = "' in (text or "")
    ]
    assert changed_ids and all(MARKER in after[n] for n in changed_ids)
    first_pieces = results["packing"].filter("piece = 0")
    assert collect_rows(first_pieces, "doc_id") == collect_rows(
        results["secret_scan"], "doc_id"
    )


def test_empty_input_returns_no_sequences(spark, tmp_path):
    write_table(tmp_path, "labels", {"doc_id": pa.int64(), "toxic": pa.int32()}, [])
    write_table(tmp_path, "benchmark", {"item_id": pa.int64(), "text": pa.string()}, [])
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).isEmpty()


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    started_stages = []

    def make_stage(name, condition):
        def apply(spark, docs, sf_dir):
            started_stages.append(name)
            return docs.filter(condition)

        return name, apply

    data_dir = write_documents(tmp_path, [(n, "text") for n in range(4)])
    stages = [
        make_stage("first", "doc_id > 0"),
        make_stage("second", "assert_true(doc_id < 0) IS NULL"),
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises(Exception, match="is not true"):
        corpus_pipeline.run_in_work_dir(spark, data_dir, str(tmp_path / "work"))
    stages[1] = make_stage("second", "doc_id < 3")
    resumed = corpus_pipeline.run_in_work_dir(spark, data_dir, str(tmp_path / "work"))
    assert collect_rows(resumed, "doc_id") == [(1,), (2,)] and started_stages == [
        "first",
        "second",
        "second",
    ]
