"""Token counts under a unigram vocabulary, by a Viterbi search that never builds the tokens.

An Aho-Corasick automaton lists the pieces that end at each character. The search keeps, for each
prefix of the text, only the best score and the number of pieces that reach it. As in the
SentencePiece and Hugging Face unigram tokenizers, of paths with equal scores the one whose last
piece is longest wins, and a character that is no piece scores 10 below the worst piece.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from chainloom.llm.arrays import list_sums
from chainloom.llm.tasks import make_text_udf, sanitize_utf8
from chainloom.llm.words import (
    WordCache,
    strings_to_buffers,
    dictionary_encode_words,
    buffers_to_strings,
)

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class UnigramVocabulary:
    """Pieces with their scores.

    With `byte_fallback`, a character that no piece covers counts one token per UTF-8 byte.
    Without it, a whole run of such characters counts one.

    Texts are normalised as the SentencePiece `model` prescribes. Without one, they only get a
    leading space.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = False
    model: bytes | None = None

    @classmethod
    def from_sentencepiece(cls, path: str) -> UnigramVocabulary:
        """The ordinary pieces and the scores of a SentencePiece model file."""
        model = SentencePieceProcessor(model_file=path)
        reserved = (model.is_control, model.is_unknown, model.is_unused, model.is_byte)
        ids = range(model.get_piece_size())
        ordinary = [n for n in ids if not any(test(n) for test in reserved)]
        scores = {model.id_to_piece(n): model.get_score(n) for n in ordinary}
        return cls(scores, any(map(model.is_byte, ids)), model.serialized_model_proto())


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """All rows and columns, with the whole text's `n_tokens` in place of any such column.

    Null and empty texts have 0. Rows are counted one by one, repeated ones too, without a shuffle.
    """
    count = make_text_udf(docs.sparkSession, lambda: TokenCounter(vocabulary), "bigint")
    return docs.withColumn("n_tokens", count(sanitize_utf8(docs["text"])))


class TokenCounter:
    """Counts the tokens of texts within one task.

    Every path has a boundary between two characters that stand side by side in no piece. Texts are
    cut at such places into chunks, mostly words, and each distinct chunk is searched only once.
    """

    def __init__(self, vocabulary: UnigramVocabulary) -> None:
        pieces = {
            key.replace(SPACE_MARKER, " "): score
            for key, score in vocabulary.scores.items()
        }
        self._byte_fallback = vocabulary.byte_fallback
        self._model = vocabulary.model and SentencePieceProcessor(
            model_proto=vocabulary.model
        )
        self._unknown_score = min(pieces.values()) - _UNKNOWN_PENALTY
        self._automaton = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._cuts = _build_safe_split_table(pieces, vocabulary.byte_fallback).ravel()
        self._counts = WordCache(lambda chunks: list(map(self._search, chunks)))

    def __call__(self, texts: pa.Array) -> np.ndarray:
        content, offsets = strings_to_buffers(
            pc.replace_substring(self._normalised(texts), SPACE_MARKER, " ")
        )
        is_cut = np.zeros(len(content) + 1, bool)
        is_cut[1:-1] = self._cuts[content[:-1].astype(np.uint16) << 8 | content[1:]]
        is_cut[offsets] = True
        cuts = np.flatnonzero(is_cut)
        chunks = dictionary_encode_words(
            buffers_to_strings(content, cuts), np.searchsorted(cuts, offsets)
        )
        counts = np.array(self._counts(chunks.distinct), np.int64)
        return list_sums(counts[chunks.ids], chunks.offsets)

    def _normalised(self, texts: pa.Array) -> pa.Array:
        if self._model:
            return pa.array(self._model.normalize(texts.to_pylist()), pa.string())
        return pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )

    def _search(self, chunk: str) -> int:
        best = [0.0] + [-math.inf] * len(chunk)
        pieces = [0] * (len(chunk) + 1)
        settled, last_unknown = 0, -1

        def pass_unknown_characters(upto: int) -> None:
            nonlocal last_unknown
            for start in range(settled, upto):
                if (score := best[start] + self._unknown_score) > best[start + 1]:
                    size = len(chunk[start].replace(" ", SPACE_MARKER).encode())
                    added = size if self._byte_fallback else int(last_unknown != start)
                    best[start + 1], pieces[start + 1] = score, pieces[start] + added
                    last_unknown = start + 1

        # Matches come by their last character, the longest first, so only a higher score replaces.
        for last, (length, score) in self._automaton.iter(chunk):
            if settled < last:
                pass_unknown_characters(last)
                settled = last
            end = last + 1
            score += best[end - length]
            if score > best[end]:
                best[end], pieces[end] = score, pieces[end - length] + 1
            if length == 1:
                settled = end
        pass_unknown_characters(len(chunk))
        return pieces[-1]


def _build_safe_split_table(
    pieces: Mapping[str, float], byte_fallback: bool
) -> np.ndarray:
    """For each pair of bytes, whether a cut between them leaves the count as it is."""
    cuts = np.full((256, 256), byte_fallback)
    # Without byte fallback a cut must not part two unknown characters, which count as one.
    known = [ord(piece) for piece in pieces if len(piece) == 1 and piece.isascii()]
    cuts[known, :] = cuts[:, known] = True
    cuts[:, 0x80:0xC0] = False
    for piece in pieces:
        content = list(piece.encode())
        cuts[content[:-1], content[1:]] = False
    return cuts
