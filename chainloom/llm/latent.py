"""Latent semantic analysis of passages, using a distributed randomized SVD over the full corpus.

Texts are sequences of term ids, with 0 for out-of-vocabulary words. A passage is a sliding window
of `PASSAGE_WORDS` terms with 50% overlap, and forms one row of the TF-IDF matrix A. Following
Halko, Martinsson and Tropp (2011), each pass multiplies A'A by a tall-skinny matrix. Each task
computes the product for its own passages, so only fixed-size partial products are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chainloom.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    unpack_integers,
)
from chainloom.llm.tasks import Batches, map_batches, map_groups

STRIDE = 16
PASSAGE_WORDS = 2 * STRIDE

_OVERSAMPLING = 16
_ROWS_IN_CACHE = 512
_FAN_IN = 16


@dataclass(frozen=True)
class Passages:
    """Texts padded into half-passage rows of `STRIDE` terms.

    Passage `i` spans rows `firsts[i]` and `firsts[i] + 1`.
    """

    halves: np.ndarray
    firsts: np.ndarray
    text_of_half: np.ndarray
    half_offsets: np.ndarray

    @classmethod
    def of(cls, terms: np.ndarray, lengths: np.ndarray) -> Passages:
        """Split texts into passages that cover every word, with at least one passage per text."""
        lengths = lengths.astype(np.int64)
        row_counts = np.maximum(-(-lengths // STRIDE), 2)
        offsets = lengths_to_offsets(row_counts)
        padded = np.zeros(offsets[-1] * STRIDE, terms.dtype)
        padded[concat_ranges(offsets[:-1] * STRIDE, lengths)] = terms
        start_rows = concat_ranges(offsets[:-1], row_counts - 1)
        return cls(
            padded.reshape(-1, STRIDE), start_rows, parent_indices(offsets), offsets
        )

    def terms(
        self, selection: np.ndarray | slice = slice(None), margin: int = 0
    ) -> np.ndarray:
        """Return the selected passages' terms, plus `margin` rows of the same text on each side."""
        start_rows = self.firsts[selection, None]
        text_indices = self.text_of_half[start_rows]
        rows = start_rows + np.arange(-margin, 2 + margin)
        in_bounds = (rows >= self.half_offsets[text_indices]) & (
            rows < self.half_offsets[text_indices + 1]
        )
        halves = self.halves[np.where(in_bounds, rows, 0)] * in_bounds[:, :, None]
        return halves.reshape(len(start_rows), rows.shape[1] * STRIDE)

    def frequencies(self, vocabulary_size: int) -> np.ndarray:
        """Count the passages containing each term. Index 0 holds the total number of passages."""
        terms = np.sort(self.terms().astype(np.int32))
        terms[:, 1:] *= terms[:, 1:] != terms[:, :-1]
        counts = np.bincount(terms.ravel(), minlength=vocabulary_size + 1)
        counts[0] = len(terms)
        return counts

    def sums(self, term_vectors: np.ndarray) -> np.ndarray:
        """Return the sum of each passage's term vectors."""
        return self._neighbour_sums(term_vectors)[self.firsts]

    def _neighbour_sums(self, term_vectors: np.ndarray) -> np.ndarray:
        """Sum term vectors over adjacent pairs of halves, even across texts, to avoid a gather."""
        in_vocabulary = self.halves > 0
        sums = _row_sums(
            term_vectors, self.halves[in_vocabulary], in_vocabulary.sum(axis=1)
        )
        for start in range(0, len(sums) - 1, _ROWS_IN_CACHE):
            next_sums = sums[start + 1 : start + 1 + _ROWS_IN_CACHE]
            sums[start : start + len(next_sums)] += next_sums
        return sums

    def gram_product(self, idf: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        """Compute A'A @ `matrix`, normalizing each row of A by the L2 norm of its word weights."""
        scales = np.zeros((len(self.halves), 1), matrix.dtype)
        scales[self.firsts, 0] = 1 / np.maximum((idf**2)[self.terms()].sum(axis=1), 1)
        half_sums = self._neighbour_sums(idf[:, None] * matrix)
        # Each half belongs to both the passage it starts and the previous passage.
        for start in reversed(range(0, len(half_sums), _ROWS_IN_CACHE)):
            prev_row = max(start - 1, 0)
            end = start + _ROWS_IN_CACHE
            scaled = half_sums[prev_row:end] * scales[prev_row:end]
            half_sums[start:end] = scaled[start - prev_row :]
            half_sums[prev_row + 1 : end] += scaled[:-1]
        positions = np.flatnonzero(self.halves)
        terms = self.halves.ravel()[positions]
        halves_by_term = positions[np.argsort(terms, kind="stable")] // STRIDE
        counts = np.bincount(terms, minlength=len(idf))
        return idf[:, None] * _row_sums(half_sums, halves_by_term, counts)


def _row_sums(
    matrix: np.ndarray, row_indices: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Sum the matrix rows for each segment of `row_indices`, batching equal-length segments."""
    offsets = lengths_to_offsets(lengths)
    sums = np.zeros((len(lengths), matrix.shape[1]), matrix.dtype)
    for length in np.unique(lengths[lengths > 0]).tolist():
        segments = np.flatnonzero(lengths == length)
        positions = np.arange(length)[:, None]
        batch_size = max(_ROWS_IN_CACHE // length, 1)
        for start in range(0, len(segments), batch_size):
            batch = segments[start : start + batch_size]
            sums[batch] = matrix.take(
                row_indices[offsets[batch] + positions], axis=0
            ).sum(axis=0)
    return sums


def unpack_passages(batch: pa.RecordBatch) -> Iterator[Passages]:
    """Deserialize each row's packed `terms` and text `lengths` into passages."""
    for terms, lengths in zip(batch["terms"], batch["lengths"]):
        yield Passages.of(
            unpack_integers(terms.as_py()), unpack_integers(lengths.as_py())
        )


@dataclass(frozen=True)
class LatentSpace:
    """Per-term `idf` weights and `vectors`. A passage's embedding is the sum of its term vectors."""

    idf: np.ndarray
    vectors: np.ndarray

    @classmethod
    def fit(
        cls, corpus: DataFrame, queries: Passages, vocabulary_size: int, rank: int
    ) -> LatentSpace:
        """Fit the model in three passes over the packed texts: one for IDF and two for the SVD.

        The query passages are also rows of the matrix. Their total weight equals that of the
        corpus, so the latent space separates them equally well regardless of corpus size.
        """
        zero_counts = np.zeros(vocabulary_size + 1, np.int64)
        counts = _tree_sum(
            corpus, lambda passages: passages.frequencies(vocabulary_size), zero_counts
        )
        corpus_weight = np.float32(len(queries.firsts) / max(counts[0], 1))
        counts += queries.frequencies(vocabulary_size)
        idf = np.log1p(counts[0] / np.maximum(counts, 1)).astype(np.float32)
        idf[0] = 0

        def compute_gram_product(matrix: np.ndarray) -> np.ndarray:
            matrix = np.ascontiguousarray(matrix, np.float32)
            product = _tree_sum(
                corpus, lambda passages: passages.gram_product(idf, matrix), 0 * matrix
            )
            return corpus_weight * product + queries.gram_product(idf, matrix)

        sketch_size = min(rank + _OVERSAMPLING, len(idf))
        random_matrix = np.random.default_rng(0).normal(size=(len(idf), sketch_size))
        basis = np.linalg.qr(compute_gram_product(random_matrix)).Q
        right_vectors = np.linalg.svd(
            compute_gram_product(basis), full_matrices=False
        ).U[:, :rank]
        return cls(idf, np.ascontiguousarray(idf[:, None] * right_vectors))


def _tree_sum(
    corpus: DataFrame,
    map_func: Callable[[Passages], np.ndarray],
    zero_value: np.ndarray,
) -> np.ndarray:
    """Sum the arrays returned by `map_func` over all passages using tree aggregation."""
    dtype = zero_value.dtype

    def sum_partition(batches: Batches) -> Batches:
        total = sum(
            map_func(passages)
            for batch in batches
            for passages in unpack_passages(batch)
        )
        if np.ndim(total):
            yield pa.record_batch({"total": [total.astype(dtype).tobytes()]})

    def merge_partial_sums(batches: Batches) -> Batches:
        total = 0
        for batch in batches:
            total += sum(
                np.frombuffer(partial_sum.as_buffer(), dtype)
                for partial_sum in batch["total"]
            )
        yield pa.record_batch(
            {"total": [total.tobytes()], "branch": batch["branch"][:1]}
        )

    totals = map_batches(
        corpus.select("terms", "lengths"), sum_partition, "total BINARY"
    )
    totals = totals.selectExpr("total", "bigint(spark_partition_id()) AS branch")
    num_branches = corpus.rdd.getNumPartitions()
    while num_branches > 1:
        totals = totals.selectExpr("total", f"branch div {_FAN_IN} AS branch")
        totals = map_groups(
            totals, "branch", merge_partial_sums, "total BINARY, branch BIGINT"
        )
        num_branches = -(-num_branches // _FAN_IN)
    partial_sums = (
        np.frombuffer(row.total, dtype).reshape(zero_value.shape)
        for row in totals.collect()
    )
    return sum(partial_sums, zero_value)
