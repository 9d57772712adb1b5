"""Similarity join of 64-bit fingerprints by Hamming distance, using the anchor points algorithm.

Based on Afrati et al., "Fuzzy Joins Using MapReduce" (2012): the anchors are the codewords of a
covering code. Each fingerprint is assigned to its nearest anchor (its home) as a "resident" and
replicated as a "visitor" to every anchor within the covering radius plus the threshold. It is
therefore compared with every similar fingerprint at that fingerprint's home anchor.

A radius-1 code over all 64 bits would need about 10,000 replicas per fingerprint at threshold 3.
However, similar fingerprints differ by at most half the threshold in one of their halves. Each half
is thus covered separately by the 31-bit Hamming code plus one free bit, needing only 34 replicas.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chainloom.functions.sql import aliased_columns
from chainloom.llm.frames import broadcast_if_small, kept
from chainloom.llm.tasks import Batches, map_batches
from chainloom.operators.joins import lookup

COVERING_RADIUS = 1
TILE_SIZE = 1024

_HALF_BITS = 32


def build_anchor_edges(
    fingerprints_df: DataFrame, max_distance: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Build (`source`, `target`) edges between distinct `fingerprint` values, with the same
    connected components as the graph of all pairs within Hamming distance `max_distance`.

    Skewed anchors are split into tiles of about `tile_size` residents by `tile_size` visitors.
    Each tile returns only a spanning forest, so a dense cluster never emits all of its pairs.
    """
    assignments_df = _assign_to_anchors(fingerprints_df, max_distance // 2)
    tile_grid_df = (
        assignments_df.groupBy("anchor")
        .agg(
            *aliased_columns(
                residents="count_if(resides)", visitors="count_if(NOT resides)"
            )
        )
        .filter("residents > 0 AND visitors > 1")
        .selectExpr(
            "anchor",
            f"ceil(residents / {tile_size}) AS tile_rows",
            f"ceil(visitors / {tile_size}) AS tile_columns",
        )
    )
    row_tile_expr = "pmod(xxhash64(fingerprint), tile_rows) * tile_columns + other"
    column_tile_expr = (
        "other * tile_columns + pmod(xxhash64(fingerprint), tile_columns)"
    )
    tiles_df = (
        lookup(
            assignments_df,
            broadcast_if_small(kept(tile_grid_df, "anchors")),
            ["anchor"],
            "inner",
        )
        .selectExpr(
            "*",
            "explode(sequence(0, IF(resides, tile_columns, tile_rows) - 1)) AS other",
        )
        .groupBy(
            "anchor",
            *aliased_columns(tile=f"IF(resides, {row_tile_expr}, {column_tile_expr})"),
        )
        .agg(
            *aliased_columns(
                residents="collect_list(fingerprint) FILTER (WHERE resides)",
                visitors="collect_list(fingerprint) FILTER (WHERE NOT resides)",
            )
        )
    )
    compare = partial(_compare_tiles, max_distance)
    return map_batches(
        tiles_df.drop("anchor", "tile"), compare, "source BIGINT, target BIGINT"
    )


def build_anchor_masks(radius: int) -> list[list[int]]:
    """Return, for each syndrome, the XOR masks of up to `radius` bits that produce an anchor.

    Masks are ordered by Hamming weight, so the nearest anchor comes first. The syndrome of a
    32-bit half is the XOR of the positions of its set bits, and is zero for an anchor.
    """
    masks_by_syndrome: list[list[int]] = [[] for _ in range(_HALF_BITS)]
    for weight in range(radius + 1):
        for positions in combinations(range(_HALF_BITS), weight):
            masks_by_syndrome[reduce(xor, positions, 0)].append(
                sum(1 << pos for pos in positions)
            )
    return masks_by_syndrome


def _assign_to_anchors(fingerprints_df: DataFrame, threshold: int) -> DataFrame:
    """Replicate each `fingerprint` to every `anchor` in range.

    The home anchor of each half gets an additional row with `resides` set to true.
    """
    mask_table = [
        [masks[0], *masks] for masks in build_anchor_masks(COVERING_RADIUS + threshold)
    ]
    parity_masks = (
        (bit, sum(1 << pos for pos in range(_HALF_BITS) if pos >> bit & 1))
        for bit in range(5)
    )
    syndrome_expr = " + ".join(
        f"bit_count(half & {mask}L) % 2 * {1 << bit}" for bit, mask in parity_masks
    )
    halves_expr = (
        "array(fingerprint & 4294967295L, shiftrightunsigned(fingerprint, 32))"
    )
    masks_expr = f"from_json('{mask_table}', 'ARRAY<ARRAY<BIGINT>>')[{syndrome_expr}]"
    return (
        fingerprints_df.selectExpr(
            "fingerprint", f"posexplode({halves_expr}) AS (side, half)"
        )
        .selectExpr("*", f"posexplode({masks_expr}) AS (place, flip)")
        .selectExpr(
            "fingerprint", "(half ^ flip) * 2 + side AS anchor", "place = 0 AS resides"
        )
    )


def _compare_tiles(max_distance: int, batches: Batches) -> Batches:
    for batch in batches:
        forests = [np.empty((2, 0), np.int64)]
        for tile in zip(batch["residents"], batch["visitors"]):
            residents, visitors = (side.values.to_numpy() for side in tile)
            distances = np.bitwise_count(
                (residents[:, None] ^ visitors).view(np.uint64)
            )
            rows, columns = np.nonzero((distances > 0) & (distances <= max_distance))
            if len(rows):
                forests.append(
                    spanning_forest(np.stack([residents[rows], visitors[columns]]))
                )
        source, target = np.hstack(forests)
        yield pa.record_batch({"source": source, "target": target})


def spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce a 2 x N edge array to edges from each node to the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]
