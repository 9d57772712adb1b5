"""Exact top-k search by inner product over vector-approximation files (Weber et al., 1998).

The index is a set of pages. Each page stores its vectors in two forms: quantized to one small cell
index per component, and at full precision. A search scans the cells to compute a lower bound on
each vector's distance (the negated inner product). It then reads the exact vectors in order of
those bounds, and stops when the next bound exceeds the distance of the kth result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType

from chainloom.execution import new_temp_path
from chainloom.functions.sql import aliased_columns
from chainloom.llm import blobs
from chainloom.llm.arrays import lengths_to_offsets, concat_ranges, run_starts
from chainloom.llm.frames import repartition_work, write_and_reload
from chainloom.llm.tasks import Batches, map_batches
from chainloom.operators.ordering import top_n_per_group

CELL_BITS = 6
PAGE_COMPONENTS = 2**20

_PAIRS_PER_BATCH = 2**21
_PAGES_PER_SECTION = 16
_READS_PER_STEP = 8
_INT64_MAX = np.iinfo(np.int64).max


@dataclass(frozen=True)
class VectorIndex:
    """A vector index stored in a shared folder as pages and a manifest table.

    Indexed rows and queries are DataFrames with `vec_id` and `embedding` columns. A row or query is
    skipped if its id or vector is null, or if any component is null or not finite. Only vectors of
    the same dimension are compared.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def build(
        cls,
        df: DataFrame,
        folder: str,
        cell_bits: int = CELL_BITS,
        page_components: int = PAGE_COMPONENTS,
    ) -> VectorIndex:
        """Build an index of `df` in a new folder, with `2 ** cell_bits` cells per component."""
        if not 1 <= cell_bits <= 8:
            raise ValueError("a cell number has from 1 to 8 bits")

        def write_pages(batches: Batches) -> Batches:
            for ids, vectors in _blocks(batches, page_components):
                name = blobs.write_arrays(
                    f"{folder}/pages", _build_page_arrays(ids, vectors, cell_bits)
                )
                yield pa.record_batch(
                    {"page": [name], "integral": [vectors.dtype == np.int64]}
                )

        pages = map_batches(
            _filter_valid_vectors(df), write_pages, "page STRING, integral BOOLEAN"
        )
        write_and_reload(pages, f"{folder}/manifest")
        return cls(df.sparkSession, folder)

    def search(self, queries: DataFrame, k: int, skip_own_id: bool = True) -> DataFrame:
        """Return up to `k` top-scoring matches per query as query_id, rank, vec_id and score.

        Ties are broken by the smaller id. Neither indexed rows nor queries are deduplicated. If
        both have integer embeddings, the scores are integers too: exact within the 64-bit range,
        and clamped to that range on overflow.

        The queries are stored in blocks. Each task searches one block against a section of a few
        pages and returns `k` rows per query, so no indexed row is shuffled and nothing is broadcast.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        pages = self.spark.read.parquet(f"{self.folder}/manifest")
        integral = (
            _has_integral_embeddings(queries) and pages.filter("NOT integral").isEmpty()
        )
        schema = "block_id BIGINT, place BIGINT, query_id BIGINT, vec_id BIGINT, score "
        schema += "BIGINT" if integral else "DOUBLE"
        scan = partial(
            _search_sections, f"{self.folder}/pages", k, skip_own_id, integral
        )
        candidates = map_batches(
            _cross_join_sections(_stored_blocks(queries), pages), scan, schema
        )
        ranked = top_n_per_group(
            candidates, ["block_id", "place"], "score DESC, vec_id", k, "rank"
        )
        return ranked.select("query_id", "rank", "vec_id", "score")


def _stored_blocks(queries: DataFrame) -> DataFrame:
    """Write query blocks to the shared folder and return a manifest of `block` and `block_id`."""
    folder = new_temp_path(queries.sparkSession, "queries")

    def write_blocks(batches: Batches) -> Batches:
        for ids, vectors in _blocks(batches, PAGE_COMPONENTS):
            name = blobs.write_arrays(folder, {"ids": ids, "vectors": vectors})
            yield pa.record_batch({"block": [f"{folder}/{name}"]})

    blocks = map_batches(
        _filter_valid_vectors(queries).hint("rebalance"), write_blocks, "block STRING"
    )
    blocks = blocks.selectExpr("block", "monotonically_increasing_id() AS block_id")
    return write_and_reload(blocks, f"{folder}/manifest")


def _cross_join_sections(blocks: DataFrame, pages: DataFrame) -> DataFrame:
    """Pair each query block with each section's `pages`, repartitioned across the cluster."""
    num_pages = pages.count()
    parallelism = pages.sparkSession.sparkContext.defaultParallelism
    num_sections = max(
        math.ceil(num_pages / _PAGES_PER_SECTION), min(num_pages, parallelism), 1
    )
    pages_by_section = pages.groupBy(
        *aliased_columns(section=f"pmod(xxhash64(page), {num_sections})")
    )
    replicated_blocks = blocks.selectExpr(
        "*", f"explode(sequence(0L, {num_sections - 1}L)) AS section"
    )
    work_items = replicated_blocks.join(
        pages_by_section.agg(*aliased_columns(pages="collect_list(page)")).hint(
            "merge"
        ),
        "section",
    )
    return repartition_work(work_items, num_sections * blocks.count())


def _has_integral_embeddings(df: DataFrame) -> bool:
    return isinstance(df.schema["embedding"].dataType.elementType, IntegralType)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    element_type = "BIGINT" if _has_integral_embeddings(df) else "DOUBLE"
    return df.filter(
        "vec_id IS NOT NULL AND forall(embedding, x -> abs(double(x)) < double('Infinity'))"
    ).selectExpr("CAST(vec_id AS BIGINT)", f"CAST(embedding AS ARRAY<{element_type}>)")


def _blocks(
    batches: Batches, block_components: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (ids, matrix) blocks of same-dimension vectors, about `block_components` values each."""
    for batch in batches:
        lengths = batch["embedding"].value_lengths().to_numpy()
        for length in np.unique(lengths).tolist():
            same_length_batch = batch.filter(lengths == length)
            ids = same_length_batch["vec_id"].to_numpy()
            vectors = (
                same_length_batch["embedding"]
                .flatten()
                .to_numpy()
                .reshape(len(ids), length)
            )
            block_size = max(block_components // max(length, 1), 1)
            for start in range(0, len(ids), block_size):
                yield ids[start : start + block_size], vectors[
                    start : start + block_size
                ]


def _build_page_arrays(
    ids: np.ndarray, vectors: np.ndarray, cell_bits: int
) -> dict[str, np.ndarray]:
    """Quantize each component into equal-frequency cells and dense-rank duplicate vectors by id."""
    order = np.lexsort((ids, *vectors.T))
    ids, vectors = ids[order], vectors[order]
    starts = run_starts(lengths_to_offsets(np.any(vectors[1:] != vectors[:-1], axis=1)))
    id_changes = lengths_to_offsets(ids[1:] != ids[:-1])
    copy_ranks = id_changes - np.repeat(
        id_changes[starts], np.diff(starts, append=len(ids))
    )

    columns = vectors.T.astype(np.float64)
    quantile_indices = (
        np.linspace(0, len(ids) - 1, 2**cell_bits + 1).round().astype(int)
    )
    edges = np.sort(columns)[:, quantile_indices]
    cells = np.empty(vectors.shape, np.uint8)
    for component, column in enumerate(columns):
        cells[:, component] = np.searchsorted(edges[component, 1:-1], column)
    return {
        "ids": ids,
        "copy_ranks": copy_ranks,
        "edges": edges,
        "cells": cells,
        "exact": vectors,
    }


class VectorPage:
    """A memory-mapped page, excluding rows always outranked by `k` duplicates with smaller ids."""

    def __init__(self, path: str, k: int) -> None:
        arrays = blobs.read_arrays(path)
        self.length = len(arrays["exact"]) // len(arrays["ids"])
        shape = (len(arrays["ids"]), self.length)
        self._exact = arrays["exact"].reshape(shape)
        self._rows = np.flatnonzero(arrays["copy_ranks"] <= k)
        self.ids = arrays["ids"][self._rows]
        self.reads = 0

        edges = arrays["edges"]
        edge_offsets = np.arange(self.length) * (len(edges) // max(self.length, 1))
        cells = arrays["cells"].reshape(shape)[self._rows] + edge_offsets
        # Widen the cells by more than the worst-case accumulated rounding error of the products.
        margin = np.maximum(np.abs(edges[cells]), np.abs(edges[cells + 1])) * 1e-9
        self._corners = np.hstack([edges[cells] - margin, edges[cells + 1] + margin])

    def highest_scores(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on the score of each (query, row) pair, based on the row's cell."""
        return (
            np.hstack([np.minimum(queries, 0.0), np.maximum(queries, 0.0)])
            @ self._corners.T
        )

    def scores(self, queries: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
        """Return the exact score of each query against its corresponding row."""
        self.reads += len(row_indices)
        vectors = self._exact[self._rows[row_indices]]
        float_scores = (queries * vectors.astype(np.float64)).sum(axis=1)
        if queries.dtype != np.int64:
            return float_scores
        limits = np.where(float_scores > 0, _INT64_MAX, -_INT64_MAX)
        return np.where(
            np.abs(float_scores) < 2.0**63, (queries * vectors).sum(axis=1), limits
        )


class TopKNeighbours:
    """The running top `k` matches for each query in a block, sorted by descending score."""

    def __init__(
        self, excluded_ids: np.ndarray | None, queries: np.ndarray, k: int
    ) -> None:
        self._own_ids = excluded_ids
        self._queries = queries
        self._k = k
        self._vacant = -_INT64_MAX - 1 if queries.dtype == np.int64 else -np.inf
        self.scores = np.full((len(queries), k), self._vacant)
        self.ids = np.full((len(queries), k), _INT64_MAX)

    def filled(self) -> np.ndarray:
        return self.scores != self._vacant

    def scan(self, page: VectorPage) -> None:
        batch_size = max(
            _PAIRS_PER_BATCH // max(len(page.ids), page.length * _READS_PER_STEP), 1
        )
        for start in range(0, len(self._queries), batch_size):
            query_indices = np.arange(
                start, min(start + batch_size, len(self._queries))
            )
            self._read_in_order(
                page, query_indices, page.highest_scores(self._queries[query_indices])
            )

    def _read_in_order(
        self, page: VectorPage, query_indices: np.ndarray, bounds: np.ndarray
    ) -> None:
        """Score rows by descending upper bound, doubling the search width for unresolved queries."""
        if self._own_ids is not None:
            bounds[self._own_ids[query_indices, None] == page.ids] = -np.inf
        width = min(max(8 * _READS_PER_STEP, self._k), len(page.ids))
        while (
            unresolved := self._may_lead(
                query_indices, bounds.max(axis=1, keepdims=True)
            )[:, 0]
        ).any():
            query_indices = query_indices[unresolved]
            bounds = bounds[unresolved]
            row_indices = np.argpartition(bounds, -width)[:, -width:]
            row_indices = np.take_along_axis(
                row_indices, np.argsort(-np.take_along_axis(bounds, row_indices, 1)), 1
            )
            for start in range(0, width, _READS_PER_STEP):
                next_rows = row_indices[:, start : start + _READS_PER_STEP]
                candidate_mask = self._may_lead(
                    query_indices, np.take_along_axis(bounds, next_rows, 1)
                )
                self._admit(
                    page,
                    query_indices[np.nonzero(candidate_mask)[0]],
                    next_rows[candidate_mask],
                )
            np.put_along_axis(bounds, row_indices, -np.inf, 1)
            width = min(2 * width, len(page.ids))

    def _may_lead(self, query_indices: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return (bounds > -np.inf) & (
            (bounds >= self.scores[query_indices, -1:]) | self._open(query_indices)
        )

    def _open(self, query_indices: np.ndarray) -> np.ndarray:
        """For integer scores, return whether the kth slot is empty or clamped to the lower limit."""
        return (self.scores[query_indices, -1:] <= -_INT64_MAX) & (
            self.scores.dtype == np.int64
        )

    def _admit(
        self, page: VectorPage, query_indices: np.ndarray, row_indices: np.ndarray
    ) -> None:
        affected_queries = np.unique(query_indices)
        group_keys = np.concatenate(
            [np.repeat(affected_queries, self._k), query_indices]
        )
        ids = np.concatenate(
            [self.ids[affected_queries].ravel(), page.ids[row_indices]]
        )
        scores = np.concatenate(
            [
                self.scores[affected_queries].ravel(),
                page.scores(self._queries[query_indices], row_indices),
            ]
        )
        order = np.lexsort(
            (ids, ~scores if scores.dtype == np.int64 else -scores, group_keys)
        )
        top_k_indices = order[
            concat_ranges(
                run_starts(group_keys[order]), np.full(len(affected_queries), self._k)
            )
        ]
        self.ids[affected_queries] = ids[top_k_indices].reshape(-1, self._k)
        self.scores[affected_queries] = scores[top_k_indices].reshape(-1, self._k)


def _search_sections(
    folder: str, k: int, skip_own_id: bool, integral: bool, batches: Batches
) -> Batches:
    for work_item in (row for batch in batches for row in batch.to_pylist()):
        block = blobs.read_arrays(work_item["block"])
        ids = block["ids"]
        vectors = block["vectors"].astype(np.int64 if integral else np.float64)
        vectors = vectors.reshape(len(ids), len(vectors) // len(ids))
        neighbours = TopKNeighbours(ids if skip_own_id else None, vectors, k)
        for page in (VectorPage(f"{folder}/{name}", k) for name in work_item["pages"]):
            if page.length == vectors.shape[1]:
                neighbours.scan(page)
        filled_mask = neighbours.filled()
        query_indices = np.nonzero(filled_mask)[0]
        yield pa.record_batch(
            {
                "block_id": np.full(len(query_indices), work_item["block_id"]),
                "place": query_indices,
                "query_id": ids[query_indices],
                "vec_id": neighbours.ids[filled_mask],
                "score": neighbours.scores[filled_mask],
            }
        )
