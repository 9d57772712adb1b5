"""Detect documents that contain a copied or paraphrased passage of a benchmark item.

Every corpus passage is compared with the benchmark passages in a latent semantic space. Candidate
pairs are verified by word-level longest common subsequence (LCS), and weaker matches also require
the item's answer to appear nearby. A quotation can be too small a part of its passage to reach the
similarity threshold, so exact word n-grams of each item are also looked up by hash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.execution import ScratchSpace
from chainloom.functions.sql import aliased_columns
from chainloom.llm.arrays import distinct_columns, lengths_to_offsets, pack_integers
from chainloom.llm.frames import document_key, kept, exclude_keys
from chainloom.llm.latent import STRIDE, LatentSpace, Passages, unpack_passages
from chainloom.llm.tasks import Batches, map_batches, split_batches, sanitize_utf8
from chainloom.llm.words import (
    normalize_texts,
    dictionary_encode_words,
    split_on_whitespace,
)

# At most STRIDE + 1, so that an n-gram fits within one passage wherever it starts.
NGRAM_WORDS = 13

_NGRAM_FILTER_BITS = 22
_PAIR_BATCH_SIZE = 2**20
_CHECK_BATCH_SIZE = 2**12
_MARGIN_STRIDES = 2
_GAP_PENALTY = 0.05
# Words whose IDFs sum to less than this are common enough to co-occur in a passage by chance.
_SIGNIFICANT_WEIGHT = 20.0

# Document passage indices, item passage indices, and the cosine similarity of each pair.
_Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds and limits for passage matching.

    A pair is a candidate if its cosine similarity in a `rank`-dimensional space is at least
    `min_cosine`, and the document vector's projection onto the item vector is at least
    `min_coverage` of the item vector's norm. It is a copy if the IDF-weighted LCS covers at least
    `copy_share` of the item passage, or a paraphrase if it covers at least `paraphrase_share` and
    the answer is also found. Passages that share `NGRAM_WORDS` consecutive words are a copy
    regardless of cosine similarity and LCS coverage.

    An explicit answer must match verbatim. A fallback answer, taken from the item's text, is
    paraphrased along with that text, so `paraphrase_share` of it is enough, unless the passages
    share only a few common words.

    The benchmark is searched in blocks of about `block_bytes` to limit the data sent to each task.
    """

    rank: int = 256
    min_cosine: float = 0.3
    min_coverage: float = 0.3
    copy_share: float = 0.6
    paraphrase_share: float = 0.4
    block_bytes: int = 2**19


def find_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row for each (document, benchmark item) pair with a matching passage.

    The columns are doc_id, item_id, verdict (copy or paraphrase), the highest cosine and lcs_share,
    answer_found, and first_word, the word offset of the first matching passage.

    `benchmark_df` has `item_id`, `text` and optionally `answer`; a missing answer falls back to the
    last fifth of the item's words. Case and punctuation are ignored. Null and empty texts match
    nothing, an empty input on either side yields no rows, and duplicates by id and text count once.
    """
    return _find_matches(docs_df, benchmark_df, matching).selectExpr(
        "key.doc_id", "* EXCEPT (key)"
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the uncontaminated documents, preserving all columns and duplicate rows."""
    contaminated_keys_df = (
        _find_matches(docs_df, benchmark_df, matching).select("key").distinct()
    )
    return exclude_keys(
        docs_df, document_key(docs_df), kept(contaminated_keys_df, "contaminated")
    )


@dataclass(frozen=True)
class _BenchmarkBlock:
    """A dictionary-encoded block of benchmark items. Term ID `n` maps to `vocabulary[n - 1]`."""

    ids: pa.Array
    vocabulary: pa.Array
    passages: Passages
    answers: list[np.ndarray]
    stand_ins: np.ndarray

    @classmethod
    def of(cls, block: pa.Table) -> _BenchmarkBlock:
        texts = pa.concat_arrays(block["text"].chunks + block["answer"].chunks)
        words = dictionary_encode_words(*split_on_whitespace(normalize_texts(texts)))
        terms, num_items = words.ids + 1, len(block)
        term_lists = np.split(terms, words.offsets[1:-1])
        answers = [
            answer if len(answer) else question[-max(len(question) // 5, 3) :]
            for question, answer in zip(term_lists[:num_items], term_lists[num_items:])
        ]
        passages = Passages.of(
            terms[: words.offsets[num_items]], np.diff(words.offsets)[:num_items]
        )
        is_fallback = np.diff(words.offsets)[num_items:] == 0
        return cls(
            block["item_id"].combine_chunks(),
            words.distinct,
            passages,
            answers,
            is_fallback,
        )


@dataclass(frozen=True)
class _NgramIndex:
    """Each item's distinct n-grams of `NGRAM_WORDS` terms, sorted by hash, with passage indices."""

    hashes: np.ndarray
    terms: np.ndarray
    passages: np.ndarray
    known_prefixes: np.ndarray

    @classmethod
    def of(cls, items: Passages) -> _NgramIndex:
        ngrams, hashes = _hash_ngrams(items)
        starts = _filter_within_text(items, np.flatnonzero(ngrams.all(axis=1)))
        dedup_keys = np.vstack([items.text_of_half[starts // STRIDE], ngrams[starts].T])
        starts = starts[
            np.unique(distinct_columns(dedup_keys)[1], return_index=True)[1]
        ]
        starts = starts[np.argsort(hashes[starts])]
        known_prefixes = np.zeros(2**_NGRAM_FILTER_BITS, bool)
        known_prefixes[hashes[starts] >> (32 - _NGRAM_FILTER_BITS)] = True
        return cls(
            hashes[starts],
            ngrams[starts],
            _find_passage_indices(items, starts),
            known_prefixes,
        )

    def shared_with(self, passages: Passages) -> Iterator[np.ndarray]:
        """Yield batches of (document, item) passage index pairs that share an n-gram."""
        ngrams, hashes = _hash_ngrams(passages)
        has_known_prefix = self.known_prefixes[hashes >> (32 - _NGRAM_FILTER_BITS)]
        starts = _filter_within_text(passages, np.flatnonzero(has_known_prefix))
        lower_bounds = np.searchsorted(self.hashes, hashes[starts])
        offsets = lengths_to_offsets(
            np.searchsorted(self.hashes, hashes[starts], "right") - lower_bounds
        )
        for batch_start in range(0, offsets[-1], _CHECK_BATCH_SIZE):
            pair_idx = np.arange(
                batch_start, min(batch_start + _CHECK_BATCH_SIZE, offsets[-1])
            )
            hits = np.searchsorted(offsets, pair_idx, "right") - 1
            doc_ngram_idx = starts[hits]
            item_ngram_idx = lower_bounds[hits] + pair_idx - offsets[hits]
            is_match = (ngrams[doc_ngram_idx] == self.terms[item_ngram_idx]).all(axis=1)
            if is_match.any():
                pairs = [
                    _find_passage_indices(passages, doc_ngram_idx[is_match]),
                    self.passages[item_ngram_idx[is_match]],
                ]
                yield distinct_columns(np.stack(pairs))[0]


def _hash_ngrams(passages: Passages) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram starting at each position of the padded texts, and its 32-bit hash."""
    ngrams = sliding_window_view(passages.halves.ravel().astype(np.uint32), NGRAM_WORDS)
    hashes = np.zeros(len(ngrams), np.uint32)
    for column in ngrams.T:
        hashes ^= column
        hashes *= np.uint32(0x9E3779B1)
    return ngrams, hashes


def _filter_within_text(passages: Passages, starts: np.ndarray) -> np.ndarray:
    start_text, end_text = (
        passages.text_of_half[pos // STRIDE]
        for pos in (starts, starts + NGRAM_WORDS - 1)
    )
    return starts[start_text == end_text]


def _find_passage_indices(passages: Passages, starts: np.ndarray) -> np.ndarray:
    """Return the index of the last passage that starts at or before each position."""
    return np.searchsorted(passages.firsts, starts // STRIDE, "right") - 1


def _find_matches(
    docs_df: DataFrame, benchmark_df: DataFrame, matching: MatchConfig
) -> DataFrame:
    answer_col = (
        benchmark_df["answer"] if "answer" in benchmark_df.columns else F.lit(None)
    )
    texts_df = docs_df.select(
        document_key(docs_df).alias("key"), sanitize_utf8(docs_df["text"]).alias("text")
    )
    items_df = benchmark_df.select(
        benchmark_df["item_id"].cast("bigint"),
        sanitize_utf8(benchmark_df["text"]).alias("text"),
        sanitize_utf8(answer_col.cast("string")).alias("answer"),
    ).distinct()
    total_bytes = items_df.selectExpr(
        "sum(octet_length(text) + octet_length(answer) + 1)"
    ).first()[0]
    num_blocks = math.ceil((total_bytes or 1) / matching.block_bytes)
    match_dfs = []
    for block_idx in range(num_blocks):
        block = items_df.filter(
            f"pmod(xxhash64(*), {num_blocks}) = {block_idx}"
        ).toArrow()
        block = block.sort_by([(name, "ascending") for name in items_df.columns])
        match_dfs.append(_find_block_matches(texts_df, block, matching))
    return reduce(DataFrame.union, match_dfs)


def _find_block_matches(
    texts_df: DataFrame, block: pa.Table, matching: MatchConfig
) -> DataFrame:
    key_type = "STRUCT<doc_id: BIGINT, text_hash: BIGINT>"
    schema = (
        f"key {key_type}, item_id BIGINT, cosine DOUBLE, lcs_share DOUBLE, answer_found BOOLEAN, "
        "first_word BIGINT, copied BOOLEAN"
    )
    with ScratchSpace(texts_df.sparkSession) as scratch:
        pairs_df = texts_df.sparkSession.createDataFrame([], schema)
        if len(block):
            items = _BenchmarkBlock.of(block)
            encode = partial(_encode_terms, items.vocabulary)
            corpus_df = map_batches(
                texts_df,
                encode,
                f"keys ARRAY<{key_type}>, terms BINARY, lengths BINARY",
            )
            corpus_df = scratch.keep("terms", corpus_df)
            space = LatentSpace.fit(
                corpus_df, items.passages, len(items.vocabulary), matching.rank
            )
            pairs_df = map_batches(
                corpus_df, partial(_search, items, space, matching), schema
            )
        matches_df = pairs_df.groupBy("key", "item_id").agg(
            *aliased_columns(
                verdict="IF(bool_or(copied), 'copy', 'paraphrase')",
                cosine="round(max(cosine), 4)",
                lcs_share="round(max(lcs_share), 4)",
                answer_found="bool_or(answer_found)",
                first_word="min(first_word)",
            )
        )
        return kept(matches_df, "contamination")


def _encode_terms(vocabulary: pa.Array, batches: Batches) -> Batches:
    for batch in split_batches(batches, "text"):
        words, offsets = split_on_whitespace(normalize_texts(batch["text"]))
        terms = pc.index_in(words, vocabulary).fill_null(-1).to_numpy() + 1
        yield pa.record_batch(
            {
                "keys": pa.ListArray.from_arrays([0, len(batch)], batch["key"]),
                "terms": [pack_integers(terms)],
                "lengths": [pack_integers(np.diff(offsets))],
            }
        )


def _search(
    items: _BenchmarkBlock, space: LatentSpace, matching: MatchConfig, batches: Batches
) -> Batches:
    item_vectors = items.passages.sums(space.vectors)
    ngram_index = _NgramIndex.of(items.passages)
    min_lcs_coverage = min(matching.paraphrase_share, matching.copy_share)
    score_answer = partial(_answer_coverage, items, space.idf)

    def verify_pairs(
        keys: pa.Array, passages: Passages, pairs: _Pairs, is_ngram_match: bool
    ) -> pa.RecordBatch:
        doc_passage_idx, item_passage_idx, cosines = pairs
        item_terms = items.passages.terms(item_passage_idx)
        context_terms = passages.terms(doc_passage_idx, _MARGIN_STRIDES)
        coverage = _unordered_coverage(item_terms, context_terms, space.idf)
        needs_lcs = is_ngram_match | (coverage >= min_lcs_coverage)
        coverage[needs_lcs] = subsequence_coverage(
            item_terms[needs_lcs], context_terms[needs_lcs], space.idf
        )
        is_similar = is_ngram_match | (coverage >= min_lcs_coverage)
        is_copy = is_ngram_match | (coverage[is_similar] >= matching.copy_share)
        doc_half = passages.firsts[doc_passage_idx[is_similar]]
        item_half = items.passages.firsts[item_passage_idx[is_similar]]
        doc_idx = passages.text_of_half[doc_half]
        item_idx = items.passages.text_of_half[item_half]
        answer_scores = np.fromiter(
            map(partial(score_answer, passages), doc_half, item_idx), float
        )
        is_significant = (
            coverage[is_similar] * space.idf[item_terms[is_similar]].sum(axis=1)
            >= _SIGNIFICANT_WEIGHT
        )
        answer_found = (answer_scores == 1) | (
            is_significant & (answer_scores > 0) & (answer_scores >= min_lcs_coverage)
        )
        columns = {
            "key": keys.take(doc_idx),
            "item_id": items.ids.take(item_idx),
            "cosine": cosines[is_similar].astype(np.float64),
            "lcs_share": coverage[is_similar],
            "answer_found": answer_found,
            "first_word": (doc_half - passages.half_offsets[doc_idx]) * STRIDE,
            "copied": is_copy,
        }
        return pa.record_batch(columns).filter(answer_found | is_copy)

    for batch in batches:
        for keys, passages in zip(batch["keys"], unpack_passages(batch)):
            doc_vectors = passages.sums(space.vectors)
            for pairs in _find_candidate_pairs(doc_vectors, item_vectors, matching):
                yield verify_pairs(keys.values, passages, pairs, is_ngram_match=False)
            for doc_passage_idx, item_passage_idx in ngram_index.shared_with(passages):
                pairs = (
                    doc_passage_idx,
                    item_passage_idx,
                    _cosine_similarities(
                        doc_vectors[doc_passage_idx], item_vectors[item_passage_idx]
                    ),
                )
                yield verify_pairs(keys.values, passages, pairs, is_ngram_match=True)


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    norm_products = np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
    return np.einsum("ij,ij->i", left, right) / np.maximum(norm_products, 1e-12)


def _find_candidate_pairs(
    doc_vectors: np.ndarray, item_vectors: np.ndarray, matching: MatchConfig
) -> Iterator[_Pairs]:
    """Yield batches of row indices of similar vector pairs, with their cosine similarities."""
    item_norms = np.maximum(np.linalg.norm(item_vectors, axis=1), 1e-6)
    projection = np.ascontiguousarray(item_vectors.T / item_norms**2)
    chunk_size = max(_PAIR_BATCH_SIZE // len(item_vectors), 1)
    for chunk_start in range(0, len(doc_vectors), chunk_size):
        chunk = doc_vectors[chunk_start : chunk_start + chunk_size]
        coverage = chunk @ projection
        doc_rows, item_rows = np.divmod(
            np.flatnonzero(coverage >= matching.min_coverage), len(item_vectors)
        )
        doc_norms = np.sqrt(np.einsum("ij,ij->i", chunk, chunk))
        cosines = (
            coverage[doc_rows, item_rows]
            * item_norms[item_rows]
            / np.maximum(doc_norms[doc_rows], 1e-6)
        )
        candidates = np.flatnonzero(cosines >= matching.min_cosine)
        for batch_start in range(0, len(candidates), _CHECK_BATCH_SIZE):
            batch = candidates[batch_start : batch_start + _CHECK_BATCH_SIZE]
            yield chunk_start + doc_rows[batch], item_rows[batch], cosines[batch]


def _unordered_coverage(
    queries: np.ndarray, texts: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute a cheap upper bound on `subsequence_coverage` by ignoring word order."""
    is_present = (queries[:, :, None] == texts[:, None, :]).any(axis=2)
    query_weights = weights[queries]
    return (query_weights * is_present).sum(axis=1, dtype=np.float64) / np.maximum(
        query_weights.sum(axis=1), 1e-9
    )


def subsequence_coverage(
    queries: np.ndarray,
    texts: np.ndarray,
    weights: np.ndarray,
    gap_cost: float = _GAP_PENALTY,
) -> np.ndarray:
    """Return the fraction of each query's term weight covered by its longest common subsequence
    with the corresponding row of `texts`.

    Each text word the subsequence skips costs `gap_cost` times the query's mean term weight.
    Without this penalty, a short item of common words would match scattered words in any long text.
    """
    total_weights = weights[queries].sum(axis=1, dtype=np.float64)
    gap_penalty = gap_cost * total_weights / np.maximum((queries > 0).sum(axis=1), 1)
    cumulative_penalty = gap_penalty[:, None] * np.arange(texts.shape[1])
    scores = np.zeros((len(texts), texts.shape[1] + 1))
    for terms in queries.T:
        match_scores = scores[:, :-1] + weights[terms, None]
        end_scores = np.maximum(
            match_scores * ((texts == terms[:, None]) & (texts > 0)), scores[:, 1:]
        )
        scores[:, 1:] = (
            np.maximum.accumulate(end_scores + cumulative_penalty, axis=1)
            - cumulative_penalty
        )
    return scores.max(axis=1) / np.maximum(total_weights, 1e-9)


def _answer_coverage(
    items: _BenchmarkBlock,
    weights: np.ndarray,
    passages: Passages,
    half: int,
    item: int,
) -> float:
    """Return the fraction of the answer found within about one item length of a passage.

    A verbatim match scores 1. Only fallback answers get partial credit, based on LCS coverage.
    """
    doc_idx = passages.text_of_half[half]
    answer = items.answers[item]
    margin = np.ptp(items.passages.half_offsets[item : item + 2]) + _MARGIN_STRIDES
    start, end = np.clip(
        [half - margin, half + 2 + margin],
        *passages.half_offsets[doc_idx : doc_idx + 2],
    )
    context_terms = passages.halves[start:end].ravel()
    answer_fits = 0 < len(answer) <= len(context_terms)
    if (
        answer_fits
        and (sliding_window_view(context_terms, len(answer)) == answer)
        .all(axis=1)
        .any()
    ):
        return 1.0
    if not items.stand_ins[item]:
        return 0.0
    return subsequence_coverage(answer[None], context_terms[None], weights)[0]
