"""A single n-gram model shard, stored as an Elias-Fano trie (Pibiri and Venturini, 2017).

Each level stores the last word of every n-gram of one length, in sorted n-gram order. Monotone
`pointers` give the child range of each node in the parent level. A child's word id is offset by
the last stored value of the preceding context, which makes `words` monotone as well.

Smoothing uses interpolated absolute discounting: P(word | context) = discounted probability +
backoff weight * P(word | context without its first word). Each node stores its discounted
probability (in `shares`) and its backoff weight (in `backoffs`), quantized to one byte each.

N-grams are passed as windows: columns of a word id matrix, padded with `NO_WORD` past the end of
a text.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np

from chainloom.llm import elias_fano
from chainloom.llm.arrays import mix_hash, lengths_to_offsets, find_sorted_indices
from chainloom.llm.elias_fano import EliasFano

NO_WORD = 0
EMPTY_PREFIX_HASH = np.uint64(0x243F6A8885A308D3)

# Codes are evenly spaced in sqrt(-log10(p)), so high probabilities get the most precision.
_CODES_PER_ROOT = 64
_ZERO, _ONE = 255, 0
PROBABILITIES = np.append(10 ** -((np.arange(_ZERO) / _CODES_PER_ROOT) ** 2), 0)


def quantize(probabilities: np.ndarray) -> np.ndarray:
    codes = np.rint(np.sqrt(-np.log10(probabilities)) * _CODES_PER_ROOT)
    return np.minimum(codes, _ZERO - 1).astype(np.uint8)


def node_codes(
    counts: np.ndarray,
    context_counts: np.ndarray,
    child_counts: np.ndarray,
    discount: float,
) -> np.ndarray:
    """Return the nodes' quantized discounted probabilities and backoff weights as two rows."""
    backoffs = np.where(child_counts > 0, discount * child_counts / counts, 1)
    return np.stack(
        [quantize((counts - discount) / context_counts), quantize(backoffs)]
    )


@dataclass(frozen=True)
class HeavyPrefixes:
    """Sorted hashes and counts of heavy-hitter contexts, which are too frequent for one shard.

    Windows are sharded by their shortest non-heavy prefix. This spreads heavy contexts across
    shards and co-locates all windows of any other context, so one shard can smooth them locally.
    """

    hashes: np.ndarray
    counts: np.ndarray

    def shards_of(self, windows: np.ndarray, num_shards: int) -> np.ndarray:
        hashes = mix_hash(EMPTY_PREFIX_HASH, windows[0])
        heavy_windows = np.arange(len(hashes))
        for words in windows[1:]:
            heavy_windows = heavy_windows[
                find_sorted_indices(self.hashes, hashes[heavy_windows]) >= 0
            ]
            hashes[heavy_windows] = mix_hash(
                hashes[heavy_windows], words[heavy_windows]
            )
        return (hashes % np.uint64(num_shards)).astype(np.min_scalar_type(num_shards))


@dataclass(frozen=True)
class _TrieLevel:
    """The distinct prefixes of a given length in a set of sorted windows."""

    firsts: np.ndarray
    words: np.ndarray
    parents: np.ndarray
    heavy_places: np.ndarray
    of_window: np.ndarray


def _iter_levels(
    windows: np.ndarray, heavy_prefixes: HeavyPrefixes
) -> Iterator[_TrieLevel]:
    is_new_prefix = np.arange(windows.shape[1]) == 0
    prefix_indices = np.zeros(len(is_new_prefix), np.int64)
    hashes = np.array([EMPTY_PREFIX_HASH])
    for row in windows:
        is_new_prefix[1:] |= row[1:] != row[:-1]
        starts = np.flatnonzero(is_new_prefix)
        words = row[starts].astype(np.int64)
        parents = prefix_indices[starts]
        prefix_indices = np.cumsum(is_new_prefix) - 1
        hashes = mix_hash(hashes[parents], words)
        yield _TrieLevel(
            starts,
            words,
            parents,
            find_sorted_indices(heavy_prefixes.hashes, hashes),
            prefix_indices,
        )


def build_trie(
    windows: np.ndarray,
    counts: np.ndarray,
    heavy_prefixes: HeavyPrefixes,
    discount: float,
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Build a trie from sorted, distinct windows.

    Returns the trie's arrays and the number of light (non-heavy) children of each heavy prefix.
    """
    arrays: dict[str, np.ndarray] = {}
    light_child_counts = np.zeros(len(heavy_prefixes.hashes), np.int64)
    # State of the parent level, initialized to the root.
    is_node = np.array([True])
    totals = np.array([np.inf])
    context_totals = None
    heavy_indices = np.array([-1])
    for depth, level in enumerate(_iter_levels(windows, heavy_prefixes)):
        is_child = level.words != NO_WORD
        child_counts = np.bincount(level.parents[is_child], minlength=len(is_node))[
            is_node
        ]
        pointers = lengths_to_offsets(child_counts)
        words = level.words[is_child]
        last_words = np.where(child_counts > 0, np.append(0, words)[pointers[1:]], 0)
        bases = np.repeat(lengths_to_offsets(last_words)[:-1], child_counts)
        arrays |= elias_fano.encode(f"{depth}.pointers", pointers)
        arrays |= elias_fano.encode(f"{depth}.words", np.append(0, bases + words))
        if depth:
            codes = node_codes(
                totals[is_node], context_totals[is_node], child_counts, discount
            )
            arrays[f"{depth - 1}.shares"], arrays[f"{depth - 1}.backoffs"] = codes

        heavy_parents = heavy_indices[
            level.parents[is_child & (level.heavy_places < 0)]
        ]
        light_child_counts += np.bincount(
            heavy_parents[heavy_parents >= 0], minlength=len(light_child_counts)
        )
        is_node = is_child
        heavy_indices = level.heavy_places
        parent_totals = totals[level.parents]
        totals = np.add.reduceat(counts, level.firsts)
        totals[heavy_indices >= 0] = heavy_prefixes.counts[
            heavy_indices[heavy_indices >= 0]
        ]
        context_totals = parent_totals if depth else totals
    arrays[f"{depth}.shares"] = quantize(
        (totals - discount)[is_node] / context_totals[is_node]
    )
    return arrays, light_child_counts


def lookup_codes(
    arrays: Mapping[str, np.ndarray],
    windows: np.ndarray,
    heavy_prefixes: HeavyPrefixes,
    heavy_codes: np.ndarray,
) -> np.ndarray:
    """Look up sorted windows and return two rows of codes for each word after the first.

    The rows hold the context's backoff weight and the word's discounted probability in that
    context. Entries missing from the trie default to backoff weight 1 and probability 0.
    """
    rows, nodes = [], np.array([0])
    for depth, level in enumerate(_iter_levels(windows, heavy_prefixes)):
        nodes = _find_child_nodes(arrays, depth, nodes, level)
        found = nodes >= 0
        is_heavy = level.heavy_places >= 0
        for field, default_code, heavy_field_codes in zip(
            ("shares", "backoffs"), (_ZERO, _ONE), heavy_codes
        ):
            if (depth, field) not in ((0, "shares"), (len(windows) - 1, "backoffs")):
                codes = np.full(len(nodes), default_code, np.uint8)
                codes[found] = arrays[f"{depth}.{field}"][nodes[found]]
                codes[is_heavy] = heavy_field_codes[level.heavy_places[is_heavy]]
                rows.append(codes[level.of_window])
    return np.stack(rows)


def _find_child_nodes(
    arrays: Mapping[str, np.ndarray],
    depth: int,
    context_nodes: np.ndarray,
    level: _TrieLevel,
) -> np.ndarray:
    """Find each prefix's node by successor search on context base + word id, or -1 if missing."""
    pointers = EliasFano(arrays, f"{depth}.pointers")
    words = EliasFano(arrays, f"{depth}.words")
    in_trie = context_nodes >= 0
    bases, ends = np.zeros((2, len(context_nodes)), np.int64)
    bases[in_trie], ends[in_trie] = (
        words[pointers[context_nodes[in_trie]]],
        pointers[context_nodes[in_trie] + 1],
    )
    candidates = np.flatnonzero(in_trie[level.parents] & (level.words != NO_WORD))
    parents = level.parents[candidates]
    positions, is_match = words.successors(bases[parents] + level.words[candidates])
    nodes = np.full(len(level.words), -1)
    nodes[candidates] = np.where(
        is_match & (positions <= ends[parents]), positions - 1, -1
    )
    return nodes
