"""Tokenize and dictionary-encode batches of text so each distinct word is processed only once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chainloom.llm.arrays import lengths_to_offsets

# Matches a character from a script written without spaces, or any non-ASCII, non-word character.
_NON_ASCII_BOUNDARY_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\pL\pN\pM\x00-\x7f]"
)
_ASCII_DELIMITERS_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words. Text `i` consists of `distinct[ids[offsets[i]:offsets[i + 1]]]`."""

    distinct: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


def dictionary_encode_words(words: pa.Array, offsets: np.ndarray) -> EncodedWords:
    encoded = words.dictionary_encode()
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def split_on_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened tokens with each text's offset."""
    trimmed = pc.ascii_trim_whitespace(texts)
    tokens = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return tokens.flatten(), lengths_to_offsets(
        tokens.value_lengths().fill_null(0).to_numpy()
    )


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase, replace punctuation with spaces, and add spaces around each ideograph or kana."""
    spaced = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_BOUNDARY_PATTERN, r" \1 "
    )
    data, offsets = strings_to_buffers(spaced)
    return buffers_to_strings(
        data.tobytes().translate(_ASCII_DELIMITERS_TO_SPACES), offsets
    )


def strings_to_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offsets buffers of a string array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_strings(
    data: bytes | np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.string()
) -> pa.Array:
    """Rebuild an array without copying the data; the inverse of `strings_to_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


class WordCache[Value]:
    """Memoize an expensive per-word function, clearing the cache when it exceeds its size limit."""

    def __init__(
        self, compute: Callable[[list[str]], list[Value]], limit: int = 2**20
    ) -> None:
        self._compute = compute
        self._limit = limit
        self._known: dict[str, Value] = {}
        self._characters = 0

    def __call__(self, distinct_words: pa.Array) -> list[Value]:
        if max(len(self._known), self._characters // 16) > self._limit:
            self._known, self._characters = {}, 0
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        values = list(map(self._known.get, words))
        miss_indices = [i for i, value in enumerate(values) if value is None]
        misses = [words[i] for i in miss_indices]
        for i, word, value in zip(
            miss_indices, misses, self._compute(misses), strict=True
        ):
            values[i] = self._known[word] = value
        self._characters += sum(map(len, misses))
        return values
