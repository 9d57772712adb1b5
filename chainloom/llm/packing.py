"""Tokenize documents and pack them into fixed-capacity training sequences.

Packing uses the algorithm from Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing"
(2006). Token ids are serialized in binary columns as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable
from functools import partial
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chainloom.functions.sql import aliased_columns, quote_identifier
from chainloom.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges
from chainloom.llm.frames import kept, repartition_work
from chainloom.llm.tasks import (
    Batches,
    map_batches,
    map_groups,
    split_batches,
    sanitize_utf8,
)
from chainloom.llm.words import (
    WordCache,
    strings_to_buffers,
    dictionary_encode_words,
    split_on_whitespace,
    buffers_to_strings,
)

TOKEN_ID_DTYPE = np.dtype("<u4")
PIECES_PER_GROUP = 8_000

_WORDS_PER_CALL = 200

# Maps an array of texts to their concatenated token ids and per-text offsets.
_Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize documents, append `end_id`, and return rows of doc_id, piece, start, length and ids.

    Only documents longer than `capacity` tokens are split, into full pieces plus a remainder. Null
    or empty text yields just `end_id`. Every row produces its own pieces, including duplicate rows
    and rows with a null id.

    Set `by_word` if the tokenizer discards whitespace and never merges across it. Each distinct
    word is then tokenized once per task, which produces the same ids several times faster.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_bytes()
    )

    def tokenize_partition(batches: Batches) -> Batches:
        tokenizer = Tokenizer.from_buffer(tokenizer_broadcast.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encode = (
            _make_word_encoder(tokenizer)
            if by_word
            else partial(_encode_texts, tokenizer)
        )
        for batch in split_batches(batches, "text"):
            ids, offsets = encode(batch["text"])
            terminated_ids = np.insert(ids, offsets[1:], end_id)
            yield _split_into_pieces(
                batch["doc_id"], terminated_ids, np.diff(offsets) + 1, capacity
            )

    texts = docs.select(
        docs["doc_id"].cast("bigint"), sanitize_utf8(docs["text"]).alias("text")
    )
    schema = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
    return map_batches(texts, tokenize_partition, schema)


def _encode_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    encoded = [
        np.array(tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_ID_DTYPE)
        for text in texts.to_pylist()
    ]
    return np.concatenate(encoded), lengths_to_offsets(
        np.array([len(ids) for ids in encoded])
    )


def _make_word_encoder(tokenizer: Tokenizer) -> _Encoder:
    def encode_word_batch(words: tuple[str, ...]) -> list[bytes]:
        encoding = tokenizer.encode(" ".join(words), add_special_tokens=False)
        word_starts = lengths_to_offsets(np.fromiter(map(len, words), np.int64) + 1)
        token_starts = [start for start, _ in encoding.offsets]
        byte_offsets = (
            np.searchsorted(token_starts, word_starts) * TOKEN_ID_DTYPE.itemsize
        )
        ids = np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()
        return [ids[start:end] for start, end in pairwise(byte_offsets.tolist())]

    token_id_cache = WordCache(
        lambda words: list(
            chain.from_iterable(map(encode_word_batch, batched(words, _WORDS_PER_CALL)))
        )
    )

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = dictionary_encode_words(*split_on_whitespace(texts))
        buffer, offsets = strings_to_buffers(
            pa.array(token_id_cache(words.distinct), pa.binary()).take(words.ids)
        )
        return (
            buffer.view(TOKEN_ID_DTYPE),
            offsets[words.offsets] // TOKEN_ID_DTYPE.itemsize,
        )

    return encode


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = parent_indices(lengths_to_offsets(piece_counts))
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    piece_lengths = np.minimum(
        doc_lengths[doc_indices] - piece_indices * capacity, capacity
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": piece_lengths,
            "ids": buffers_to_strings(
                token_ids,
                lengths_to_offsets(piece_lengths) * TOKEN_ID_DTYPE.itemsize,
                pa.binary(),
            ),
        }
    )


def pack(
    pieces: DataFrame, capacity: int, group_pieces: int = PIECES_PER_GROUP
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` in it, replacing those columns if present.

    Only `length` is read, and it must be between 1 and `capacity`; other columns pass through.
    Pieces are hash-partitioned by input position into groups of about `group_pieces`, so duplicate
    rows cannot make a group too large for a task. Each group is packed independently, longest piece
    first, with ties broken by input order. Empty input returns no rows.
    """
    pieces = pieces.drop("sequence_id", "offset")
    indexed_pieces = pieces.select(
        F.struct("*").alias("row"), F.monotonically_increasing_id().alias("at")
    )
    indexed_pieces = kept(indexed_pieces, "pieces")
    num_groups = max(math.ceil(indexed_pieces.count() / group_pieces), 1)

    def pack_group(batches: Batches) -> Batches:
        group = pa.Table.from_batches(batches)
        lengths = group["length"].to_numpy()
        if not np.all((lengths >= 1) & (lengths <= capacity)):
            raise ValueError(f"every piece needs a length from 1 to {capacity}")
        sort_order = np.lexsort((group["at"].to_numpy(), -lengths))
        bins, offsets = np.empty((2, len(sort_order)), np.int64)
        bins[sort_order], offsets[sort_order] = pack_sum_of_squares(
            lengths[sort_order].tolist(), capacity
        )
        sequence_ids = bins * num_groups + group["group"][0].as_py()
        result = pa.table(
            {"row": group["row"], "sequence_id": sequence_ids, "offset": offsets}
        )
        yield from result.to_batches()

    grouped_pieces = indexed_pieces.selectExpr(
        "*",
        "CAST(row.length AS BIGINT) AS length",
        f"pmod(xxhash64(at), {num_groups}) AS group",
    )
    schema = f"{indexed_pieces.select('row').schema.toDDL()}, sequence_id BIGINT, offset BIGINT"
    return map_groups(
        repartition_work(grouped_pieces, num_groups, "group"),
        "group",
        pack_group,
        schema,
    ).selectExpr(
        *(f"row.{quote_identifier(column)}" for column in pieces.columns),
        "sequence_id",
        "offset",
    )


def pack_sum_of_squares(
    lengths: list[int], capacity: int
) -> tuple[list[int], list[int]]:
    """Pack items of the given lengths in order and return each item's bin and offset.

    Each item is placed to minimize the sum of N(g)^2, where N(g) is the number of open bins with
    remaining capacity (gap) g. Ties go to the tightest fit, with a new bin as the last choice.

    The standard algorithm reserves gaps for future items, which wastes space at the end of the
    input. So once the bins' total capacity covers all items, a new bin is opened only for an item
    that fits in no existing bin.
    """
    bins_by_gap: dict[int, list[int]] = defaultdict(list)
    # Change in the objective from adding or removing a bin at each gap; excludes full and new bins.
    add_cost = np.ones(capacity + 1)
    remove_cost = np.full(capacity + 1, np.inf)
    add_cost[0] = remove_cost[capacity] = 0
    bins = []
    offsets = []
    num_bins = 0
    total_length = sum(lengths)
    for length in lengths:
        if num_bins * capacity >= total_length:
            remove_cost[capacity] = 2 * len(lengths) + 1
        new_gap = int(
            (add_cost[: capacity - length + 1] + remove_cost[length:]).argmin()
        )
        gap = new_gap + length
        bins.append(num_bins if gap == capacity else bins_by_gap[gap].pop())
        offsets.append(capacity - gap)
        num_bins += gap == capacity
        bins_by_gap[new_gap].append(bins[-1])
        for changed_gap in (new_gap, gap):
            if 0 < changed_gap < capacity:
                count = len(bins_by_gap[changed_gap])
                add_cost[changed_gap] = 2 * count + 1
                remove_cost[changed_gap] = 1 - 2 * count if count else np.inf
    return bins, offsets


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids` and its pieces' ordered `doc_ids` and `offsets`."""
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(
            *aliased_columns(
                pieces="sort_array(collect_list(struct(offset, doc_id, ids)))"
            )
        )
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
