"""Learning from labelled texts which documents are toxic, and scoring every document.

Every subword of the training texts gets a vector. Tasks turn the texts into minibatches of bags,
each a file in the shared folder, and the numpy trainer holds only one of them at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainloom.execution import ScratchSpace, release_job_resources
from chainloom.functions.sql import aliased_columns
from chainloom.llm import blobs
from chainloom.llm.frames import broadcast_if_small
from chainloom.llm.subwords import (
    BUCKETS,
    SubwordBags,
    Minibatch,
    SubwordModel,
    Vocabulary,
)
from chainloom.llm.tasks import (
    Batches,
    map_batches,
    map_groups,
    split_batches,
    make_text_udf,
    sanitize_utf8,
)

ROWS_PER_CLASS = 8000
THRESHOLD = 0.3

_EVIDENCE_SATURATION = 15.0
_MIN_CONFIDENCE = 0.01
_MIN_STEPS = 300
_MIN_EPOCHS = 2
_MINIBATCH_BYTES = 2**18
_MINIBATCHES_AT_ONCE = 32


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, rows_per_class: int = ROWS_PER_CLASS
) -> SubwordModel:
    """Fit a model to all subwords of at most `rows_per_class` distinct texts of each class.

    `labels` has `doc_id` and `toxic`, 0 or 1. Null labels and ids are ignored, an id with both
    labels is toxic, and its label holds for each of its texts. Without toxic examples, every text
    gets a low score.

    Equal texts count once, with the label of most of their ids, or as toxic in a tie. The sample is
    then chosen by a hash of the text, so a crowd of copies takes only one place in it.
    """
    texts = docs.select("doc_id", sanitize_utf8(docs["text"]).alias("text"))
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    with ScratchSpace(docs.sparkSession) as scratch:
        known = (
            labels.filter("toxic IS NOT NULL")
            .groupBy("doc_id")
            .agg(*aliased_columns(label="max(int(boolean(toxic)))"))
            .join(texts.select("doc_id", "text_hash").distinct(), "doc_id")
            .groupBy("text_hash")
            .agg(*aliased_columns(doc_id="min(doc_id)", label="int(avg(label) >= 0.5)"))
        )
        chosen = _sample_per_class(scratch.keep("known", known), rows_per_class)
        sample = scratch.keep(
            "sample",
            texts.join(
                broadcast_if_small(scratch.keep("chosen", chosen)),
                ["doc_id", "text_hash"],
            )
            .groupBy("text_hash", "label")
            .agg(*aliased_columns(text="max(text)")),
        )
        release_job_resources(docs.sparkSession)
        vocabulary = _build_vocabulary(
            scratch.keep("counts", _count_texts_per_bucket(sample))
        )
        size, *class_sizes = sample.selectExpr(
            "sum(octet_length(text))", "count_if(label = 0)", "count_if(label = 1)"
        ).first()
        count = math.ceil((size or 1) / _MINIBATCH_BYTES)
        minibatches = _write_minibatches(sample, count, scratch.folder("bags"))
        minibatches = scratch.keep("minibatches", minibatches, folder_by="portion")
        pa.default_memory_pool().release_unused()
        release_job_resources(docs.sparkSession)
        model = SubwordModel.fit(
            vocabulary, np.array(class_sizes), _iter_training_steps(minibatches, count)
        )
    release_job_resources(docs.sparkSession)
    return model


def toxicity_score(docs: DataFrame, model: SubwordModel) -> Column:
    """The probability that the whole `text` is toxic; a null text scores as an empty one does."""
    score = make_text_udf(docs.sparkSession, model.folded().scorer, "double")
    return score(sanitize_utf8(docs["text"]))


def drop_toxic(
    docs: DataFrame, model: SubwordModel, threshold: float = THRESHOLD
) -> DataFrame:
    """The rows that score below `threshold`, with all their columns and repeats."""
    return docs.filter(toxicity_score(docs, model) < threshold)


def _sample_per_class(known: DataFrame, count: int) -> DataFrame:
    """Each task keeps the hashes that are within their class's rate, so few meet for the cut."""
    sizes = dict(known.groupBy("label").count().collect())
    clean, toxic = (
        known.filter(
            f"label = {label} AND pmod(text_hash, {sizes.get(label, 1)}) < {count}"
        )
        .orderBy(F.hash("text_hash"), "text_hash")
        .limit(count)
        for label in (0, 1)
    )
    return clean.union(toxic)


def _count_texts_per_bucket(sample: DataFrame) -> DataFrame:
    """For each `bucket`, the numbers of `clean` and of `toxic` texts that have such a subword."""

    def count(batches: Batches) -> Batches:
        counts = np.zeros((2, BUCKETS), np.int32)
        for batch in split_batches(batches, "text"):
            for label, buckets in zip(
                batch["label"].to_numpy(), SubwordBags.of(batch["text"]).sets()
            ):
                counts[label, buckets] += 1
        seen = np.flatnonzero(counts.any(axis=0)).astype(np.int32)
        yield pa.record_batch(
            {"bucket": seen, "clean": counts[0, seen], "toxic": counts[1, seen]}
        )

    counted = map_batches(sample, count, "bucket INT, clean INT, toxic INT")
    return counted.groupBy("bucket").agg(
        *aliased_columns(clean="sum(clean)", toxic="sum(toxic)")
    )


def _build_vocabulary(counts: DataFrame) -> Vocabulary:
    """Every bucket, with a trust that rises with its evidence and its share of toxic texts.

    The evidence is the log-likelihood ratio against both classes having it at the same rate.
    """
    rate = (
        counts.selectExpr("(sum(toxic) + 1) / (sum(toxic + clean) + 2)").first()[0]
        or 0.5
    )
    toxic, clean = (f"({share}D * (toxic + clean))" for share in (rate, 1 - rate))
    evidence = (
        f"toxic * nvl(ln(toxic / {toxic}), 0) + clean * nvl(ln(clean / {clean}), 0)"
    )
    trust = (
        f"least(({evidence}) / {_EVIDENCE_SATURATION}, 1) * toxic / (toxic + clean + 2)"
    )
    table = counts.selectExpr(
        "bucket",
        f"float(greatest({trust}, {_MIN_CONFIDENCE})) AS trust",
        "int(toxic + clean) AS texts",
    )
    return Vocabulary(
        *(column.to_numpy() for column in table.toArrow().sort_by("bucket").columns)
    )


def _write_minibatches(sample: DataFrame, count: int, folder: str) -> DataFrame:
    """The texts dealt by hash into `count` files in `folder`, which are listed by `portion`."""

    def prepare(batches: Batches) -> Batches:
        texts = pa.Table.from_batches(batches).sort_by("text_hash")
        minibatch = Minibatch.of(
            texts["text"].combine_chunks(), texts["label"].to_numpy()
        )
        file = f"{folder}/{blobs.write_arrays(folder, minibatch.stored())}"
        yield pa.record_batch({"place": [texts["place"][0].as_py()], "file": [file]})

    dealt = sample.selectExpr("*", f"pmod(xxhash64(text_hash), {count}) AS place")
    prepared = map_groups(dealt, "place", prepare, "place BIGINT, file STRING")
    return prepared.selectExpr("*", f"int(place div {_MINIBATCHES_AT_ONCE}) AS portion")


def _iter_training_steps(
    minibatches: DataFrame, count: int
) -> Iterator[tuple[float, Minibatch]]:
    """Whole passes over the minibatches, each with the share of all steps that came before it."""
    epochs = max(math.ceil(_MIN_STEPS / count), _MIN_EPOCHS)

    @lru_cache(maxsize=1)
    def listed(portion: int) -> list[tuple[int, str]]:
        return sorted(
            minibatches.filter(f"portion = {portion}").select("place", "file").collect()
        )

    for epoch, portion in product(
        range(epochs), range(math.ceil(count / _MINIBATCHES_AT_ONCE))
    ):
        for place, file in listed(portion):
            yield (epoch + place / count) / epochs, Minibatch.restored(
                blobs.read_arrays(file)
            )
