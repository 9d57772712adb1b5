"""Train an n-gram language model on a full corpus and score documents with it.

No n-grams are pruned. The model consists of a vocabulary table and any number of trie shards, each
a memory-mapped file. Each block of documents routes its distinct n-gram windows to the shards that
own them, for counting during training and for lookup during scoring, so no task processes more
than one block or one shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.execution import ScratchSpace
from chainloom.functions.sql import aliased_columns
from chainloom.llm import blobs, ngram_trie
from chainloom.llm.arrays import (
    distinct_columns,
    list_sums,
    mix_hash,
    lengths_to_offsets,
    pack_integers,
    find_sorted_indices,
    run_starts,
    unpack_integers,
)
from chainloom.llm.frames import kept, shuffles_released, write_and_reload
from chainloom.llm.ngram_trie import (
    EMPTY_PREFIX_HASH,
    NO_WORD,
    PROBABILITIES,
    HeavyPrefixes,
)
from chainloom.llm.tasks import Batches, map_batches, map_cogroups, map_groups
from chainloom.llm.token_blocks import (
    FIRST_WORD_ID,
    TokenBlock,
    encode_blocks,
    build_vocabulary,
    build_word_blocks,
)

ORDER = 3
DISCOUNT = 0.9
SHARD_TOKENS = 2**20


@dataclass(frozen=True)
class LanguageModel:
    """A trained n-gram model stored in a shared directory."""

    spark: SparkSession
    folder: str

    def score(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, n_tokens, n_known, train_tokens, base_score and score for each row.

        `score` is the log10 probability of the full text, including the end-of-text token, with all
        out-of-vocabulary words mapped to one symbol. `base_score` is the same under a unigram model
        with add-one smoothing. Null or empty text is scored as just the end-of-text token, and
        duplicate rows are scored separately. A model trained on no documents scores every text 0.
        """
        vocabulary = self.spark.read.parquet(f"{self.folder}/vocabulary")
        with shuffles_released(self.spark), ScratchSpace(self.spark) as scratch:
            word_blocks = scratch.keep("words", build_word_blocks(docs, F.lit(False)))
            blocks = kept(encode_blocks(word_blocks, vocabulary), "token-blocks")
        return self._score_blocks(blocks).drop("training")

    def _score_blocks(self, blocks: DataFrame) -> DataFrame:
        files_dir = f"{self.folder}/files"
        header_file = f"{files_dir}/{self.spark.read.parquet(f'{self.folder}/header').first().file}"
        shards = self.spark.read.parquet(f"{self.folder}/shards").select(
            "shard", "file"
        )
        message_schema = "shard BIGINT, block BIGINT, content BINARY"
        requests = map_batches(
            blocks, partial(_build_lookup_requests, header_file), message_schema
        )
        responses = map_cogroups(
            requests,
            shards,
            "shard",
            partial(_serve_lookup_requests, files_dir, header_file),
            message_schema,
        )
        schema = (
            "doc_id BIGINT, training BOOLEAN, n_tokens BIGINT, n_known BIGINT, "
            "train_tokens BIGINT, base_score DOUBLE, score DOUBLE"
        )
        return map_cogroups(
            blocks, responses, "block", partial(_score_block, header_file), schema
        )

    @classmethod
    def train_and_score(
        cls,
        docs: DataFrame,
        is_training: Column,
        folder: str,
        order: int = ORDER,
        discount: float = DISCOUNT,
        shard_tokens: int = SHARD_TOKENS,
    ) -> tuple[LanguageModel, DataFrame]:
        """Train on rows where `is_training` is true, including duplicates, into a new directory.

        Returns the model and the `score` output for all rows, with an extra `training` column. The
        scores are evaluated lazily and avoid a second scan of the texts.
        """
        if order < 2 or not 0 < discount < 1:
            raise ValueError(
                "the order must be at least 2, and the discount between 0 and 1"
            )
        spark = docs.sparkSession
        files_dir = f"{folder}/files"
        with shuffles_released(spark):
            with ScratchSpace(spark) as scratch:
                word_blocks = scratch.keep(
                    "words", build_word_blocks(docs, is_training)
                )
                vocabulary = write_and_reload(
                    build_vocabulary(word_blocks), f"{folder}/vocabulary"
                )
                blocks = kept(encode_blocks(word_blocks, vocabulary), "token-blocks")
            header = _ModelHeader.measure(
                blocks, vocabulary, order, discount, shard_tokens
            )
            draft_header_file = f"{files_dir}/{header.save(files_dir)}"
            ngram_counts = map_batches(
                blocks,
                partial(_counts, draft_header_file),
                "shard BIGINT, content BINARY",
            )
            schema = "shard BIGINT, file STRING, heavy_places ARRAY<BIGINT>, children ARRAY<BIGINT>"
            shards = map_groups(
                ngram_counts,
                "shard",
                partial(_build_shard, files_dir, draft_header_file),
                schema,
            )
            header_name = header.completed(
                write_and_reload(shards, f"{folder}/shards")
            ).save(files_dir)
        write_and_reload(
            spark.range(0, 1, 1, 1).select(F.lit(header_name).alias("file")),
            f"{folder}/header",
        )
        model = cls(spark, folder)
        return model, model._score_blocks(blocks)


@dataclass(frozen=True)
class _ModelHeader:
    """Model metadata shared with every task through a memory-mapped file.

    Word ids are ordered by frequency, so word counts are run-length encoded in at most sqrt(2 N)
    runs for N tokens. A prefix is heavy once its count reaches a quarter of the shard size, so each
    trie level has at most four heavy prefixes per shard.
    """

    order: int
    discount: float
    shards: int
    tokens: int
    words: int
    run_ids: np.ndarray
    run_counts: np.ndarray
    heavy_hashes: np.ndarray
    heavy_parents: np.ndarray
    heavy_counts: np.ndarray
    heavy_codes: np.ndarray

    @classmethod
    def measure(
        cls,
        blocks: DataFrame,
        vocabulary: DataFrame,
        order: int,
        discount: float,
        shard_tokens: int,
    ) -> _ModelHeader:
        runs = vocabulary.groupBy("count").agg(
            *aliased_columns(id="min(id)", words="count(*)")
        )
        counts, ids, run_lengths = (
            column.to_numpy() for column in runs.toArrow().sort_by("id").columns
        )
        num_tokens = int(counts @ run_lengths)
        heavy_threshold = math.ceil(shard_tokens / 4)
        first_light_word = FIRST_WORD_ID + int(
            run_lengths[counts >= heavy_threshold].sum()
        )
        schema = "hash BIGINT, parent BIGINT, count BIGINT"
        heavy_prefixes = (
            map_batches(
                blocks, partial(_count_prefixes, order, first_light_word), schema
            )
            .groupBy("hash", "parent")
            .agg(*aliased_columns(count="sum(count)"))
            .filter(f"count >= {heavy_threshold}")
            .toArrow()
        )
        hashes, parent_hashes = (
            heavy_prefixes[name].to_numpy().view(np.uint64)
            for name in ("hash", "parent")
        )
        sort_order = np.argsort(hashes)
        return cls(
            order=order,
            discount=discount,
            shards=max(math.ceil(num_tokens / shard_tokens), 1),
            tokens=num_tokens,
            words=int(run_lengths.sum()),
            run_ids=np.append(NO_WORD, ids),
            run_counts=np.append(0, counts),
            heavy_hashes=hashes[sort_order],
            heavy_parents=find_sorted_indices(
                hashes[sort_order], parent_hashes[sort_order]
            ),
            heavy_counts=heavy_prefixes["count"].to_numpy()[sort_order],
            heavy_codes=np.empty(0, np.uint8),
        )

    def completed(self, shards: DataFrame) -> _ModelHeader:
        """Return a copy with `heavy_codes` set, which requires child counts from all shards."""
        light_children = shards.selectExpr("inline(arrays_zip(heavy_places, children))")
        heavy_indices, light_counts = (
            light_children.groupBy("heavy_places").sum("children").toArrow().columns
        )
        parents = self.heavy_parents
        totals = self.heavy_counts
        child_counts = np.bincount(parents[parents >= 0], minlength=len(parents))
        child_counts[heavy_indices.to_numpy()] += light_counts.to_numpy()
        context_totals = np.where(parents >= 0, totals[parents], totals)
        codes = ngram_trie.node_codes(
            totals, context_totals, child_counts, self.discount
        )
        return replace(self, heavy_codes=codes)

    def save(self, folder: str) -> str:
        arrays = {name: np.array(value) for name, value in asdict(self).items()}
        return blobs.write_arrays(folder, arrays)

    @classmethod
    def load(cls, path: str) -> _ModelHeader:
        arrays = blobs.read_arrays(path)
        scalar_fields = ("order", "discount", "shards", "tokens", "words")
        return cls(**arrays | {name: arrays[name].item() for name in scalar_fields})

    @property
    def heavy(self) -> HeavyPrefixes:
        return HeavyPrefixes(self.heavy_hashes, self.heavy_counts)

    def dealt(self, windows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Partition windows by shard, yielding (shard id, window indices) in ascending order."""
        shard_ids = self.heavy.shards_of(windows, self.shards)
        sort_order = np.argsort(shard_ids, kind="stable")
        for start, end in pairwise(
            [*run_starts(shard_ids[sort_order]), len(sort_order)]
        ):
            yield int(shard_ids[sort_order[start]]), sort_order[start:end]


def _count_prefixes(order: int, first_light_word: int, batches: Batches) -> Batches:
    """Count each block's candidate heavy prefixes: contexts made up entirely of heavy words."""
    for block in TokenBlock.each_of(batches):
        windows = block.training_windows(order - 1)
        parent_hashes = np.full(windows.shape[1], EMPTY_PREFIX_HASH)
        for depth in range(order - 1):
            is_heavy_word = (windows[depth] != NO_WORD) & (
                windows[depth] < first_light_word
            )
            windows = windows.compress(is_heavy_word, axis=1)
            parent_hashes = parent_hashes[is_heavy_word]
            hashes = mix_hash(parent_hashes, windows[depth])
            unique_hashes, inverse, counts = np.unique(
                hashes, return_inverse=True, return_counts=True
            )
            prefix_parents = np.empty_like(unique_hashes)
            prefix_parents[inverse], parent_hashes = parent_hashes, hashes
            signed_hashes = {
                "hash": unique_hashes.view(np.int64),
                "parent": prefix_parents.view(np.int64),
            }
            yield pa.record_batch(signed_hashes | {"count": counts})


def _pack_shard_messages(header: _ModelHeader, matrix: np.ndarray) -> pa.RecordBatch:
    """Serialize matrix columns into one message per shard. The leading rows hold the windows."""
    rows = [
        {"shard": shard, "content": pack_integers(matrix.take(indices, axis=1))}
        for shard, indices in header.dealt(matrix[: header.order])
    ]
    return pa.RecordBatch.from_pylist(
        rows, pa.schema({"shard": "int64", "content": "binary"})
    )


def _unpack_messages(messages: pa.Table, num_rows: int) -> list[np.ndarray]:
    return [
        unpack_integers(content.as_py()).reshape(num_rows, -1)
        for content in messages["content"]
    ]


def _counts(header_file: str, batches: Batches) -> Batches:
    header = _ModelHeader.load(header_file)
    for block in TokenBlock.each_of(batches):
        windows, inverse = distinct_columns(block.training_windows(header.order))
        yield _pack_shard_messages(
            header, np.vstack([windows, np.bincount(inverse).astype(np.uint32)])
        )


def _build_shard(folder: str, header_file: str, batches: Batches) -> Batches:
    header = _ModelHeader.load(header_file)
    messages = pa.Table.from_batches(batches)
    windows_with_counts = np.hstack(_unpack_messages(messages, header.order + 1))
    windows, inverse = distinct_columns(windows_with_counts[:-1])
    counts = np.bincount(inverse, windows_with_counts[-1])
    arrays, child_counts = ngram_trie.build_trie(
        windows, counts, header.heavy, header.discount
    )
    heavy_indices = np.flatnonzero(child_counts)
    yield pa.record_batch(
        {
            "shard": [messages["shard"][0].as_py()],
            "file": [blobs.write_arrays(folder, arrays)],
            "heavy_places": [heavy_indices],
            "children": [child_counts[heavy_indices]],
        }
    )


def _build_lookup_requests(header_file: str, batches: Batches) -> Batches:
    header = _ModelHeader.load(header_file)
    for block in TokenBlock.each_of(batches):
        messages = _pack_shard_messages(
            header, distinct_columns(block.windows(header.order))[0]
        )
        yield messages.add_column(1, "block", np.full(len(messages), block.number))


def _serve_lookup_requests(
    folder: str, header_file: str, requests: pa.Table, shard: pa.Table
) -> pa.Table:
    if not len(requests):
        return requests
    header = _ModelHeader.load(header_file)
    if len(shard):
        trie = blobs.read_arrays(f"{folder}/{shard['file'][0].as_py()}")
    else:
        empty_windows = np.empty((header.order, 0), np.int64)
        trie, _ = ngram_trie.build_trie(
            empty_windows, np.empty(0), header.heavy, header.discount
        )
    requested_windows = _unpack_messages(requests, header.order)
    windows, inverse = distinct_columns(np.hstack(requested_windows))
    codes = ngram_trie.lookup_codes(
        trie, windows, header.heavy, header.heavy_codes.reshape(2, -1)
    )
    offsets = lengths_to_offsets(
        np.array([request.shape[1] for request in requested_windows])
    )
    payloads = [
        pack_integers(codes.take(inverse[start:end], axis=1))
        for start, end in pairwise(offsets)
    ]
    return requests.drop_columns("content").append_column("content", [payloads])


def _score_block(header_file: str, stored: pa.Table, answers: pa.Table) -> pa.Table:
    header = _ModelHeader.load(header_file)
    (block,) = TokenBlock.each_of(stored.to_batches())
    windows, inverse = distinct_columns(block.windows(header.order))
    codes = np.empty((2 * header.order - 2, windows.shape[1]), np.uint8)
    responses = _unpack_messages(answers.sort_by("shard"), len(codes))
    for (_, window_indices), response in zip(
        header.dealt(windows), responses, strict=True
    ):
        codes[:, window_indices] = response

    run_indices = np.searchsorted(header.run_ids, block.tokens, "right") - 1
    add_one_log_probs = np.log10(
        (header.run_counts + 1) / (header.tokens + header.words + 1)
    )
    # The probability mass discounted from known words goes to the out-of-vocabulary symbol.
    masses = np.append(
        header.discount * header.words or 1, header.run_counts[1:] - header.discount
    )
    probabilities = (masses / max(header.tokens, 1))[run_indices]
    for lag in range(header.order - 1):
        backoffs, discounted_probs = PROBABILITIES[
            codes[2 * lag : 2 * lag + 2, inverse[: -lag or None]]
        ]
        probabilities[lag:] = discounted_probs + backoffs * probabilities[lag:]
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "training": block.training,
            "n_tokens": np.diff(block.offsets),
            "n_known": list_sums(block.tokens != NO_WORD, block.offsets),
            "train_tokens": np.full(len(block.doc_ids), header.tokens),
            "base_score": list_sums(add_one_log_probs[run_indices], block.offsets),
            "score": list_sums(np.log10(np.minimum(probabilities, 1)), block.offsets),
        }
    )
