"""Elias-Fano encoding of non-decreasing integers, with vectorized lookups on the encoded data.

Each value is split in two. The low bits are bit-packed. The high part is unary-coded in a bit
vector with a 1 for each value and a 0 before each possible high part. This takes about
2 + log2(max_value / count) bits per value, plus a cumulative popcount per 64 bits of the vector.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

import numpy as np

from chainloom.llm.arrays import lengths_to_offsets

_BITS_OF_BYTES = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_NTH_SET_BIT = np.argsort(1 - _BITS_OF_BYTES, axis=1, kind="stable").ravel()


def encode(name: str, values: np.ndarray) -> dict[str, np.ndarray]:
    """Encode non-negative, non-decreasing values as arrays whose keys are prefixed with `name`."""
    count = len(values)
    max_value = int(values.max(initial=0))
    width = min(max((max_value // max(count, 1)).bit_length() - 1, 0), 56)
    values = values.astype(np.int64)
    indices = np.arange(count)

    low_parts = (values & (1 << width) - 1).view(np.uint64)
    word_idx = indices * width >> 6
    shifts = (indices * width & 63).view(np.uint64)
    low = np.zeros(count * width // 64 + 2, np.uint64)
    np.add.at(low, word_idx, low_parts << shifts)
    np.add.at(low, word_idx + 1, low_parts >> 1 >> 63 - shifts)

    bits = np.zeros(((max_value >> width) + count + 2) // 64 * 64 + 64, bool)
    bits[(values >> width) + indices + 1] = True
    high = np.packbits(bits, bitorder="little").view(np.uint64)
    ranks = lengths_to_offsets(np.bitwise_count(high)).astype(np.min_scalar_type(count))
    arrays = {
        "shape": np.array([count, max_value, width]),
        "low": low,
        "high": high,
        "ones": ranks,
    }
    return {f"{name}.{part}": array for part, array in arrays.items()}


class EliasFano:
    """A view of the sequence that `encode` stored under `name`, decoded on demand."""

    def __init__(self, arrays: Mapping[str, np.ndarray], name: str) -> None:
        self._count, self._largest, self._width = arrays[f"{name}.shape"].tolist()
        self._high = arrays[f"{name}.high"]
        self._ones = arrays[f"{name}.ones"]
        low = arrays[f"{name}.low"]
        self._low_from_byte = np.ndarray(low.nbytes - 7, "<i8", low, strides=(1,))

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        word_idx = (
            np.searchsorted(self._ones, indices.astype(self._ones.dtype), "right") - 1
        )
        bit_positions = word_idx * 64 + _nth_set_bit(
            self._high[word_idx], indices - self._ones[word_idx]
        )
        return bit_positions - indices - 1 << self._width | self._lows(indices)

    def successors(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first element >= each value, and whether it is an exact match."""
        values = np.minimum(values, self._largest + 1)
        high_parts = values >> self._width
        low_parts = values & (1 << self._width) - 1
        indices = self._count_below(high_parts)
        bucket_ends = self._count_below(high_parts + 1)
        upper_bounds = bucket_ends.copy()
        active = np.flatnonzero(indices < upper_bounds)
        while len(active):
            left = indices[active]
            right = upper_bounds[active]
            middle = (left + right) >> 1
            is_smaller = self._lows(middle) < low_parts[active]
            indices[active] = left = np.where(is_smaller, middle + 1, left)
            upper_bounds[active] = right = np.where(is_smaller, right, middle)
            active = active[left < right]
        return indices, (indices < bucket_ends) & (self._lows(indices) == low_parts)

    @cached_property
    def _zeros(self) -> np.ndarray:
        return np.arange(len(self._ones)) * 64 - self._ones

    def _count_below(self, high_parts: np.ndarray) -> np.ndarray:
        word_idx = np.searchsorted(self._zeros, high_parts, "right") - 1
        return (
            word_idx * 64
            + _nth_set_bit(~self._high[word_idx], high_parts - self._zeros[word_idx])
            - high_parts
        )

    def _lows(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._width
        return (
            self._low_from_byte[bit_offsets >> 3] >> (bit_offsets & 7)
            & (1 << self._width) - 1
        )


def _nth_set_bit(words: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return the position of the set bit with the given zero-based rank in each word.

    Uses parallel per-byte popcounts (broadword select) to find the byte that contains the bit.
    """
    byte_lsbs = np.uint64(0x0101010101010101)
    byte_msbs = np.uint64(0x8080808080808080)
    ranks = ranks.astype(np.uint64)
    prefix_counts = np.bitwise_count(words.view(np.uint8)).view(np.uint64) * byte_lsbs
    skipped_bytes_mask = ((ranks * byte_lsbs | byte_msbs) - prefix_counts) & byte_msbs
    shifts = np.bitwise_count(skipped_bytes_mask).astype(np.uint64) << 3
    lookup_idx = (words >> shifts & 0xFF) << 3 | ranks - (
        prefix_counts << 8 >> shifts & 0xFF
    )
    return shifts.view(np.int64) + _NTH_SET_BIT[lookup_idx.view(np.int64)]
