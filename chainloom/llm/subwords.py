"""A bag-of-subwords text classifier (Joulin et al., "Bag of Tricks", 2016).

Each word is represented by its own hash and the hashes of its character n-grams. A text is embedded
as the mean of its subword vectors, and a linear softmax layer maps that to class probabilities.
Out-of-vocabulary words, such as misspellings, still get vectors for n-grams seen in training.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chainloom.llm.arrays import (
    list_sums,
    mix_hash,
    lengths_to_offsets,
    pack_integers,
    concat_ranges,
    run_starts,
    unpack_integers,
)
from chainloom.llm.words import (
    strings_to_buffers,
    normalize_texts,
    dictionary_encode_words,
    split_on_whitespace,
)

BUCKETS = 2**22
NGRAM_LENGTHS = range(3, 7)
DIMENSIONS = 8

_LEARNING_RATE = 0.05
_L2_PENALTY = 0.1
_L1_PENALTY = 0.3
# A predictive subword makes up about 1/1,000 of its text, so vectors are learned in units of 1,000.
_VECTOR_UNIT = 1000
# With two classes only the difference of the logits matters, so one column is computed.
_CLASS_SIGNS = np.array([-1, 1], np.float32)
_MINIBATCH_PARTS = ("ids", "texts", "words", "labels", "buckets", "places")


def hash_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of subword hash buckets and each word's offsets into it."""
    delimited = pc.binary_join_element_wise("<", words, ">", "")
    code_points = np.frombuffer(
        strings_to_buffers(delimited)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    lengths = pc.utf8_length(delimited).to_numpy()
    offsets = lengths_to_offsets(lengths)
    remaining_chars = -concat_ranges(-lengths, lengths)

    # One row per character: the n-grams starting there, plus the whole word in a word's first row.
    buckets = np.full((len(code_points), len(NGRAM_LENGTHS) + 1), -1, np.int32)
    hashes = np.zeros(len(code_points), np.uint64)
    for length in range(1, NGRAM_LENGTHS.stop):
        hashes = mix_hash(hashes, np.roll(code_points, 1 - length))
        if length in NGRAM_LENGTHS:
            ngrams = (hashes & (BUCKETS - 1)).astype(np.int32)
            buckets[:, NGRAM_LENGTHS.index(length)] = np.where(
                remaining_chars >= length, ngrams, -1
            )
    positional_hashes = mix_hash(mix_hash(np.uint64(0), code_points), remaining_chars)
    buckets[offsets[:-1], -1] = list_sums(positional_hashes, offsets) & (BUCKETS - 1)
    is_valid = buckets >= 0
    return buckets[is_valid], lengths_to_offsets(is_valid.sum(axis=1))[offsets]


@dataclass(frozen=True)
class SubwordBags:
    """Texts encoded as lists of word ids, with a list of subword buckets per distinct word."""

    word_ids: np.ndarray
    text_offsets: np.ndarray
    buckets: np.ndarray
    word_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> SubwordBags:
        words = dictionary_encode_words(*split_on_whitespace(normalize_texts(texts)))
        return cls(words.ids, words.offsets, *hash_subwords(words.distinct))

    def sizes(self) -> np.ndarray:
        """Return each text's subword count, clamped to at least 1 so an empty bag has mean 0."""
        sizes = list_sums(np.diff(self.word_offsets)[self.word_ids], self.text_offsets)
        return np.maximum(sizes, 1)

    def sets(self) -> Iterator[np.ndarray]:
        """Yield each text's distinct buckets in ascending order."""
        lengths = np.diff(self.word_offsets)
        for start, end in pairwise(self.text_offsets):
            words = _sorted_unique(self.word_ids[start:end])
            yield _sorted_unique(
                self.buckets[concat_ranges(self.word_offsets[words], lengths[words])]
            )

    def means(self, values: np.ndarray) -> np.ndarray:
        """Return the per-text mean of `values`, which has one entry per element of `buckets`."""
        word_sums = list_sums(values, self.word_offsets).astype(np.float64)
        return list_sums(word_sums[self.word_ids], self.text_offsets) / self.sizes()

    def gradient(self, errors: np.ndarray) -> np.ndarray:
        """Return the gradient of `errors @ means(values)` with respect to `values`."""
        token_grads = np.repeat(errors / self.sizes(), np.diff(self.text_offsets))
        return np.repeat(
            np.bincount(self.word_ids, token_grads), np.diff(self.word_offsets)
        )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


@dataclass(frozen=True)
class Vocabulary:
    """All training `buckets`, with their confidence (`trust`) and document frequency (`texts`)."""

    buckets: np.ndarray
    trust: np.ndarray
    texts: np.ndarray


@dataclass(frozen=True)
class Minibatch:
    """Labelled texts and their distinct `buckets`; `bags.buckets` equals `buckets[places]`."""

    bags: SubwordBags
    labels: np.ndarray
    buckets: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, labels: np.ndarray) -> Minibatch:
        bags = SubwordBags.of(texts)
        buckets = _sorted_unique(bags.buckets)
        bucket_to_index = _scatter_to_buckets(
            buckets, np.arange(len(buckets), dtype=np.int32)
        )
        return cls(bags, labels, buckets, bucket_to_index[bags.buckets])

    def stored(self) -> dict[str, np.ndarray]:
        bag_arrays = self.bags.word_ids, self.bags.text_offsets, self.bags.word_offsets
        parts = zip(
            _MINIBATCH_PARTS, (*bag_arrays, self.labels, self.buckets, self.places)
        )
        return {
            name: np.frombuffer(pack_integers(values), np.uint8)
            for name, values in parts
        }

    @classmethod
    def restored(cls, serialized: dict[str, np.ndarray]) -> Minibatch:
        parts = (serialized[name].tobytes() for name in _MINIBATCH_PARTS)
        ids, text_offsets, word_offsets, labels, buckets, indices = (
            unpack_integers(p).astype(np.intp) for p in parts
        )
        return cls(
            SubwordBags(ids, text_offsets, buckets[indices], word_offsets),
            labels,
            buckets,
            indices,
        )


def _scatter_to_buckets(buckets: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Build a dense lookup table from bucket to value, with 0 for missing buckets."""
    table = np.zeros(BUCKETS, values.dtype)
    table[buckets] = values
    return table


@dataclass(frozen=True)
class SubwordModel:
    """An embedding for each bucket seen in training, and a two-class softmax output layer."""

    buckets: np.ndarray
    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def folded(self) -> SubwordModel:
        """Return an equivalent model with one weight per bucket, to reduce its serialized size."""
        margins = self.vectors @ (self.output @ _CLASS_SIGNS)
        return SubwordModel(
            self.buckets, margins[:, None], np.float32([[0, 1]]), self.bias
        )

    def scorer(self) -> Callable[[pa.Array], np.ndarray]:
        """Return a function that predicts the probability of class 1 for each text."""
        margins = _scatter_to_buckets(
            self.buckets, self.vectors @ (self.output @ _CLASS_SIGNS)
        )

        def predict_proba(texts: pa.Array) -> np.ndarray:
            bags = SubwordBags.of(texts)
            return _logistic(
                bags.means(margins[bags.buckets]) + self.bias @ _CLASS_SIGNS
            )

        return predict_proba

    @classmethod
    def fit(
        cls,
        vocabulary: Vocabulary,
        class_sizes: np.ndarray,
        steps: Iterable[tuple[float, Minibatch]],
    ) -> SubwordModel:
        """Jointly train the embeddings and softmax layer with RMSProp on cross-entropy loss.

        Each step is a (fraction of training completed, minibatch) pair and updates every embedding
        in the minibatch. Embeddings with lower confidence (`vocabulary.trust`, from 0 to 1) are
        regularized more strongly. Class weights scale with the square root of inverse frequency,
        and the bias is initialized to the log-odds of the labels.
        """
        vocab_size = len(vocabulary.buckets)
        bucket_to_row = _scatter_to_buckets(
            vocabulary.buckets, np.arange(vocab_size, dtype=np.int32)
        )
        class_weights = np.sqrt(class_sizes.max() / np.maximum(class_sizes, 1))
        scales = (_VECTOR_UNIT * vocabulary.trust).astype(np.float32)
        embeddings = np.zeros((vocab_size, DIMENSIONS), np.float32)
        square_avgs = np.zeros(vocab_size, np.float32)
        update_counts = np.zeros(vocab_size, np.float32)
        output = np.random.default_rng(0).normal(0, DIMENSIONS**-0.5, (DIMENSIONS, 2))
        output = output.astype(np.float32)
        bias = np.log(class_sizes + [0.9, 0.1])
        layer_square_avgs = np.zeros_like(output), np.zeros_like(bias)

        for step, (progress, batch) in enumerate(steps, 1):
            rows = bucket_to_row[batch.buckets].astype(np.intp)
            vectors = embeddings.take(rows, axis=0)
            scale = scales[rows]
            direction = output @ _CLASS_SIGNS
            margins = batch.bags.means((scale * (vectors @ direction))[batch.places])
            errors = class_weights[batch.labels] * (
                _logistic(margins + bias @ _CLASS_SIGNS) - batch.labels
            )
            bucket_grads = scale * np.bincount(
                batch.places, batch.bags.gradient(errors)
            ).astype(np.float32)

            # Spread each parameter's regularization over the minibatches expected to contain it.
            batch_fraction = len(errors) / int(class_sizes.sum())
            penalty_scales = batch_fraction / (
                1 - (1 - batch_fraction) ** vocabulary.texts[rows].astype(np.float32)
            )
            norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors) + 1e-4)
            vector_grads = (penalty_scales * (_L2_PENALTY + _L1_PENALTY / norms))[
                :, None
            ] * vectors
            vector_grads += np.outer(bucket_grads, direction)
            layer_grads = (
                np.outer(bucket_grads @ vectors, _CLASS_SIGNS)
                + batch_fraction * (_L2_PENALTY + _L1_PENALTY) * output,
                errors.sum() * _CLASS_SIGNS,
            )

            learning_rate = _LEARNING_RATE * (1 - progress)
            update_counts[rows] += 1
            mean_square = np.einsum("ij,ij->i", vector_grads, vector_grads) / DIMENSIONS
            square_avgs[rows] += 0.01 * (mean_square - square_avgs[rows])
            vector_grads *= _step_sizes(
                learning_rate, square_avgs[rows], update_counts[rows]
            )[:, None]
            embeddings[rows] = vectors - vector_grads
            for param, grad, mean_square in zip(
                (output, bias), layer_grads, layer_square_avgs
            ):
                mean_square += 0.01 * (grad**2 - mean_square)
                param -= grad * _step_sizes(learning_rate, mean_square, step)
        embeddings *= scales[:, None]
        return cls(vocabulary.buckets, embeddings, output, bias)


def _step_sizes(
    learning_rate: float, square_avgs: np.ndarray, steps: np.ndarray | int
) -> np.ndarray:
    return learning_rate / (np.sqrt(square_avgs / (1 - 0.99**steps)) + 1e-8)


def _logistic(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
