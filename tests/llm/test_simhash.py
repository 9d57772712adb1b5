"""Test SimHash fingerprints, anchor edges and near-duplicate groups against brute force."""

from __future__ import annotations

import re
from random import Random

import numpy as np
import pytest
import xxhash

from chainloom.llm import anchors, queries, simhash
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    write_documents,
)
from tests.support import create_df, sort_rows, collect_rows


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


@pytest.fixture(scope="module")
def corpus():
    """Build a corpus of incrementally edited texts, duplicates, unrelated texts and edge cases."""
    rng, texts = Random(1), []
    for _ in range(6):
        words = generate_text(rng, 400).split()
        for _ in range(12):
            words[rng.randrange(400)] = generate_text(rng, 1)
            texts += [" ".join(words), "\n".join(words).title()][: rng.choice([1, 2])]
    texts += [generate_text(rng, 50) for _ in range(30)] + [texts[0]] * 40
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_documents(), (None, texts[0])]


def reference_groups(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    roots = find_connected_components(
        set(fingerprints), find_near_duplicate_pairs(set(fingerprints), 3)
    )
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        member_ids = [
            i
            for (i, _), other in zip(rows, fingerprints)
            if roots[other] == roots[fingerprint]
        ]
        yield doc_id, f"{fingerprint:016x}", min(
            set(member_ids) - {None}, default=None
        ), roots[fingerprint]


def test_query_matches_brute_force(spark, corpus, tmp_path):
    expected = sort_rows(row[:3] for row in reference_groups(corpus))
    assert len({row[1] for row in expected}) > len({row[2] for row in expected}) + 10
    result_df = queries.near_duplicate_components(
        spark, write_documents(tmp_path, corpus)
    )
    assert collect_rows(result_df) == expected


def test_drop_near_duplicates_keeps_one_row_per_group(spark, corpus):
    docs_df = create_documents_df(spark, corpus)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    representatives = {
        root: component for _, _, component, root in reference_groups(corpus)
    }
    assert deduplicated_df.columns == docs_df.columns
    assert collect_rows(deduplicated_df, "doc_id") == sort_rows(
        (doc_id,) for doc_id in representatives.values()
    )


@pytest.mark.parametrize(
    ("distance", "tile_size"), [(0, 1024), (3, 1024), (3, 7), (5, 50)]
)
def test_anchor_edges_preserve_connected_components(spark, distance, tile_size):
    rng, fingerprints = Random(distance), set()
    for bit_positions in (
        range(64),
        range(64),
        range(32),
        range(20, 44),
        (0, 31, 32, 63, 5, 40, 41),
    ):
        centre = rng.getrandbits(64)
        for _ in range(120):
            flipped = centre ^ sum(
                1 << n for n in rng.sample(bit_positions, rng.randrange(7))
            )
            fingerprints.add(flipped - 2**63)
    fingerprints_df = create_df(
        spark, "fingerprint BIGINT", [(value,) for value in fingerprints]
    )
    edges = collect_rows(
        anchors.build_anchor_edges(fingerprints_df, distance, tile_size)
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


def test_anchors_cover_every_fingerprint_half_within_one_bit():
    assert all(anchors.build_anchor_masks(anchors.COVERING_RADIUS))
    assert max(map(len, anchors.build_anchor_masks(anchors.COVERING_RADIUS + 1))) == 17


def test_spanning_forest_reduces_clique_to_star():
    clique = np.array(
        [(a, b) for a in range(5, 9) for b in range(5, 9) if a != b] + [(2, -1)]
    )
    assert anchors.spanning_forest(clique.T).T.tolist() == [
        [2, -1],
        [6, 5],
        [7, 5],
        [8, 5],
    ]


def test_empty_input_returns_no_groups(spark):
    assert simhash.near_duplicate_groups(create_documents_df(spark, [])).isEmpty()
