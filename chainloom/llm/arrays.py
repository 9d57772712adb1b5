"""NumPy helpers for ragged arrays: variable-length lists stored as flat values plus offsets."""

from __future__ import annotations

import numpy as np
import zstandard


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or zero for an empty list."""
    non_empty = offsets[:-1] < offsets[1:]
    non_empty_sums = np.add.reduceat(values, offsets[:-1][non_empty])
    sums = np.zeros((len(non_empty), *values.shape[1:]), non_empty_sums.dtype)
    sums[non_empty] = non_empty_sums
    return sums


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def distinct_columns(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique columns of a non-negative integer matrix and the inverse indices."""
    keys = np.zeros(matrix.shape[1], np.int64)
    for row in matrix:
        base = int(row.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * base >= 2**63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * base + row.astype(np.int64)
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    unique_indices = np.empty(len(unique_keys), np.int64)
    unique_indices[inverse] = np.arange(len(inverse))
    return matrix.take(unique_indices, axis=1), inverse


def find_sorted_indices(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in an ascending array, or -1 if it is missing."""
    if not len(sorted_values):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return np.where(sorted_values[indices] == values, indices, -1)


def mix_hash(state: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix one integer into each unsigned 64-bit hash."""
    product = (state ^ values.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    return product ^ (product >> np.uint64(32))


def pack_integers(values: np.ndarray) -> bytes:
    """Serialize a vector or matrix of non-negative integers, compressed by row and byte plane."""
    width = np.min_scalar_type(values.max(initial=0)).itemsize
    rows = np.atleast_2d(values).astype(f"<u{width}", order="C")
    compressor = zstandard.ZstdCompressor(1).compressobj(rows.nbytes)
    chunks = [bytes([width])]
    for plane in range(width):
        for row in rows:
            chunks.append(
                compressor.compress(row.view(np.uint8)[plane::width].tobytes())
            )
            chunks.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*chunks, compressor.flush()])


def unpack_integers(content: bytes) -> np.ndarray:
    """Decode the output of `pack_integers` into a flat array of the narrowest unsigned dtype."""
    width = content[0]
    planes = np.frombuffer(zstandard.decompress(content[1:]), np.uint8).reshape(
        width, -1
    )
    return np.stack(planes, axis=1).view(f"<u{width}").ravel()
