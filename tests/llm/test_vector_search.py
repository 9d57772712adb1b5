"""Test top-k vector search against brute force."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from chainloom.llm import queries
from chainloom.llm.vector_search import TopKNeighbours, VectorPage, VectorIndex
from tests.llm.corpus import read_rows, write_table
from tests.support import sort_rows, collect_rows

COLUMNS = {
    "vec_id": pa.int64(),
    "embedding": pa.list_(pa.float32()),
    "score": pa.string(),
}


def brute_force_search(rows, query_rows, k):
    results = []
    for query_id, query in query_rows:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id and len(vector) == len(query)
        ]
        results += [
            (query_id, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)
        ]
    return sort_rows(results)


def test_query_matches_brute_force_with_ties_and_edge_cases(
    spark, sample_dir, tmp_path
):
    rows = read_rows(sample_dir, "embeddings", "vec_id", "embedding")
    rows += [(vec_id, rows[0][1]) for vec_id in range(1000, 1200)] + [
        rows[50],
        rows[51],
    ]
    rows += [(2000, [0.0] * 64), (2050, [1.5, -2.0]), (2051, [0.25, 4.0]), (2100, [])]
    invalid_vectors = [
        None,
        [None] * 64,
        [math.nan] * 64,
        [math.inf] * 64,
        [-math.inf] * 64,
    ]
    invalid_rows = [
        (3000 + 50 * n, vector) for n, vector in enumerate(invalid_vectors)
    ] + [(None, rows[0][1])]
    data_dir = write_table(tmp_path, "embeddings", COLUMNS, rows + invalid_rows)
    quantized_rows = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in rows
    ]
    expected = brute_force_search(
        quantized_rows, [row for row in quantized_rows if row[0] % 50 == 0], k=5
    )
    assert collect_rows(queries.top_inner_products(spark, data_dir)) == expected


def test_query_matches_sql_definition(spark, large_sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{large_sample_dir}/embeddings.parquet").to_view(
            "embeddings"
        )
        expected = connection.sql(queries.TOP_INNER_PRODUCTS_SQL).fetchall()
    assert collect_rows(queries.top_inner_products(spark, large_sample_dir)) == sorted(
        expected
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    data_dir = write_table(tmp_path, "embeddings", COLUMNS, [])
    assert queries.top_inner_products(spark, data_dir).isEmpty()


@pytest.mark.parametrize(("cell_bits", "page_components"), [(1, 10**6), (8, 100)])
def test_float_vector_search_is_exact_across_cell_and_page_sizes(
    spark, tmp_path, cell_bits, page_components
):
    rows = list(
        enumerate((np.random.default_rng(1).integers(-40, 40, (400, 6)) / 8).tolist())
    )
    vectors_df = spark.createDataFrame(
        rows, "vec_id INT, embedding ARRAY<DOUBLE>"
    ).coalesce(2)
    index = VectorIndex.build(vectors_df, str(tmp_path), cell_bits, page_components)
    assert collect_rows(
        index.search(vectors_df.filter("vec_id < 9"), 70)
    ) == brute_force_search(rows, rows[:9], 70)


def test_large_integer_scores_are_exact_and_saturate_on_overflow(spark, tmp_path):
    rows = [
        (0, [2**31, 1]),
        (1, [2**31, 2]),
        (2, [2**31, 3]),
        (3, [2**40, 0]),
        (4, [-(2**40), 0]),
    ]
    vectors_df = spark.createDataFrame(
        rows, "vec_id INT, embedding ARRAY<BIGINT>"
    ).coalesce(1)
    result_df = VectorIndex.build(vectors_df, str(tmp_path)).search(
        vectors_df.filter("vec_id = 0"), k=9
    )
    expected_scores = [2**63 - 1, 2**62 + 3, 2**62 + 2, 1 - 2**63]
    assert collect_rows(result_df, "rank", "score") == list(
        enumerate(expected_scores, 1)
    )


def test_cell_pruning_skips_most_vector_reads(spark, large_sample_dir, tmp_path):
    vectors_df = spark.read.parquet(f"{large_sample_dir}/embeddings.parquet")
    VectorIndex.build(vectors_df, str(tmp_path))
    (page_path,) = (tmp_path / "pages").iterdir()
    page = VectorPage(str(page_path), k=5)
    query_vectors = np.random.default_rng(2).normal(size=(20, 64))
    TopKNeighbours(None, query_vectors, k=5).scan(page)
    assert 5 * 20 <= page.reads < 0.03 * 20 * len(page.ids)
