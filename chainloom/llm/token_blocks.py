"""Encode a corpus as blocks of word ids, using an exact vocabulary table of arbitrary size.

Each block holds a few million packed tokens. Only its distinct words are joined to the vocabulary,
so even the most frequent word shuffles just one row per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainloom.functions.sql import aliased_columns
from chainloom.llm.arrays import lengths_to_offsets, pack_integers, unpack_integers
from chainloom.llm.frames import numbered
from chainloom.llm.ngram_trie import NO_WORD
from chainloom.llm.tasks import Batches, map_batches, map_cogroups, split_batches
from chainloom.llm.words import dictionary_encode_words, split_on_whitespace

START_ID = 1
FIRST_WORD_ID = 2
END_WORD = ""
BLOCK_BYTES = 8 * 2**20

_BLOCK_SCHEMA = (
    "doc_ids ARRAY<BIGINT>, training ARRAY<BOOLEAN>, lengths BINARY, tokens BINARY"
)


def build_word_blocks(docs: DataFrame, is_training: Column) -> DataFrame:
    """Tokenize documents into dictionary-encoded blocks.

    Each block's `tokens` index into its own `words`, and `counts` holds each word's frequency in
    the block's training documents. Texts are ASCII-lowercased, split on ASCII whitespace and
    terminated with one `END_WORD`.
    """

    def tokenize_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text", BLOCK_BYTES):
            words = dictionary_encode_words(
                *split_on_whitespace(pc.ascii_lower(batch["text"]))
            )
            tokens = np.insert(words.ids, words.offsets[1:], len(words.distinct))
            dictionary = pa.concat_arrays(
                [words.distinct, pa.array([END_WORD], words.distinct.type)]
            )
            lengths = np.diff(words.offsets) + 1
            training_mask = np.repeat(_to_bool_mask(batch["training"]), lengths)
            yield pa.record_batch(
                {
                    "doc_ids": _to_single_list_array(batch["doc_id"]),
                    "training": _to_single_list_array(batch["training"]),
                    "lengths": [pack_integers(lengths)],
                    "tokens": [pack_integers(tokens)],
                    "words": _to_single_list_array(dictionary),
                    "counts": _to_single_list_array(
                        np.bincount(tokens[training_mask], minlength=len(dictionary))
                    ),
                }
            )

    texts = docs.select(
        docs["doc_id"].cast("bigint"),
        is_training.alias("training"),
        F.coalesce(docs["text"], F.lit("")).alias("text"),
    )
    blocks = map_batches(
        texts,
        tokenize_batches,
        f"{_BLOCK_SCHEMA}, words ARRAY<STRING>, counts ARRAY<BIGINT>",
    )
    return blocks.withColumn("block", F.monotonically_increasing_id())


def _to_single_list_array(values: pa.Array | np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _to_bool_mask(flags: pa.Array) -> np.ndarray:
    return flags.fill_null(False).to_numpy(zero_copy_only=False)


def build_vocabulary(blocks: DataFrame) -> DataFrame:
    """Return each training `word` with its `count` and an `id` assigned by descending count."""
    word_counts = (
        blocks.selectExpr("inline(arrays_zip(words, counts)) AS (word, count)")
        .filter("count > 0")
        .groupBy("word")
        .agg(*aliased_columns(count="sum(count)"))
    )
    ranked = numbered(
        word_counts, "id", F.lit(0), [-word_counts["count"], word_counts["word"]]
    )
    return ranked.withColumn("id", ranked["id"] + FIRST_WORD_ID)


def encode_blocks(blocks: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Map tokens in materialized word blocks to vocabulary ids, or `NO_WORD` for unknown words."""

    def encode_block(block: pa.Table, id_mapping: pa.Table) -> pa.Table:
        local_ids = unpack_integers(block["tokens"][0].as_py())
        vocab_ids = np.full(int(local_ids.max()) + 1, NO_WORD)
        vocab_ids[id_mapping["place"].to_numpy()] = id_mapping["id"].to_numpy()
        return block.drop_columns("tokens").append_column(
            "tokens", [[pack_integers(vocab_ids[local_ids])]]
        )

    id_mapping = (
        blocks.selectExpr("block AS owner", "posexplode(words) AS (place, word)")
        .join(vocabulary, "word")
        .selectExpr("owner AS block", "place", "id")
    )
    token_blocks = blocks.drop("words", "counts")
    return map_cogroups(
        token_blocks,
        id_mapping,
        "block",
        encode_block,
        f"block BIGINT, {_BLOCK_SCHEMA}",
    )


@dataclass(frozen=True)
class TokenBlock:
    """One unpacked row of `encode_blocks` output."""

    number: int
    doc_ids: pa.Array
    training: pa.Array
    offsets: np.ndarray
    tokens: np.ndarray

    @classmethod
    def each_of(cls, batches: Batches) -> Iterator[TokenBlock]:
        for batch in batches:
            for row in range(len(batch)):
                yield cls(
                    batch["block"][row].as_py(),
                    batch["doc_ids"][row].values,
                    batch["training"][row].values,
                    lengths_to_offsets(unpack_integers(batch["lengths"][row].as_py())),
                    unpack_integers(batch["tokens"][row].as_py()),
                )

    def windows(self, order: int) -> np.ndarray:
        """Return sliding n-gram windows, one column per token.

        Each column holds the previous token (or `START_ID`), the token itself and those after it.
        """
        windows = np.stack(
            [np.roll(self.tokens, 1 - position) for position in range(order)]
        )
        windows[0, self.offsets[:-1]] = START_ID
        for pad_start in range(2, order):
            windows[
                pad_start:,
                np.maximum(self.offsets[1:] - pad_start + 1, self.offsets[:-1]),
            ] = NO_WORD
        return windows

    def training_windows(self, order: int) -> np.ndarray:
        training_mask = np.repeat(_to_bool_mask(self.training), np.diff(self.offsets))
        return self.windows(order).compress(training_mask, axis=1)
