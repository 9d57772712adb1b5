"""Group near-duplicate documents by their SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.execution import release_job_resources
from chainloom.functions.sql import aliased_columns
from chainloom.llm.anchors import build_anchor_edges
from chainloom.llm.frames import document_key, kept, drop_or_deduplicate_keys
from chainloom.llm.tasks import make_text_udf
from chainloom.operators.graph import connected_components
from chainloom.operators.joins import lookup

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of `text` as a signed 64-bit integer.

    A bit is set if it is set in the XXH64 hashes of more than half the shingles. Words are split on
    ASCII whitespace, ASCII-lowercased and joined with single spaces. A text with fewer than
    `shingle_words` words forms a single shingle, and a text with no words hashes to zero.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`.

    Fingerprints within a Hamming distance of `max_distance` are linked. `component_id` is the
    smallest id in the connected component, and is null only if all its ids are null. Null text is
    treated as empty, so all texts with no words form one group. Duplicate rows are preserved.
    """
    grouped = _with_representatives(docs, shingle_words, max_distance)
    return grouped.selectExpr(
        "key.doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest `doc_id`.

    All columns are preserved. Null ids sort last, and ties are broken by a hash of the text.
    """
    duplicate_keys = (
        _with_representatives(docs, shingle_words, max_distance)
        .groupBy("key", *aliased_columns(keep_one="key = leader"))
        .count()
        .filter("NOT keep_one OR count > 1")
    )
    return drop_or_deduplicate_keys(
        docs, document_key(docs), kept(duplicate_keys, "near-duplicates")
    )


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `key`, `fingerprint` and `leader`, the key of its group's representative.

    Exact duplicates share a fingerprint, so they collapse to one row from the first shuffle until
    the final join.
    """
    if shingle_words < 1 or not 0 <= max_distance <= 7:
        raise ValueError(
            "a shingle needs a word, and the distance must be from 0 to 7 bits"
        )

    def fingerprint_batch(texts: pa.Array) -> np.ndarray:
        return np.array(
            [fingerprint(text, shingle_words) for text in texts.to_pylist()], np.int64
        )

    fingerprint_udf = make_text_udf(
        docs.sparkSession, lambda: fingerprint_batch, "bigint"
    )
    text_bytes = F.coalesce(docs["text"], F.lit("")).cast("binary")
    fingerprints = docs.select(
        document_key(docs).alias("key"),
        fingerprint_udf(text_bytes).alias("fingerprint"),
    )
    fingerprints = kept(fingerprints, "fingerprints")

    min_key_expr = "min(struct(key.doc_id IS NULL, key)).key"
    distinct = kept(
        fingerprints.groupBy("fingerprint").agg(*aliased_columns(key=min_key_expr)),
        "distinct-prints",
    )
    components = connected_components(build_anchor_edges(distinct, max_distance))
    release_job_resources(docs.sparkSession)
    members = distinct.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = members.withColumn("component", F.coalesce("component", "fingerprint"))
    representatives = members.groupBy("component").agg(
        *aliased_columns(leader=min_key_expr)
    )
    assignments = lookup(members, representatives, ["component"]).select(
        "fingerprint", "leader"
    )
    return lookup(fingerprints, assignments, ["fingerprint"])
