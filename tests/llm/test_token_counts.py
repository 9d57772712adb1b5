"""Test token counts against the Hugging Face and SentencePiece unigram tokenizers."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from chainloom.llm import queries
from chainloom.llm.token_counts import (
    SPACE_MARKER,
    TokenCounter,
    UnigramVocabulary,
    count_tokens,
)
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    read_rows,
    write_documents,
)
from tests.support import sort_rows, collect_rows

MODEL_FILE = queries.get_tokenizer_path("piece_bpe_32k.model")
# Appending this protobuf field to a serialized model sets its model type to unigram.
UNIGRAM_MODEL_OVERRIDE = b"\x12\x02\x18\x01"


def reference_token_counts(vocabulary, texts):
    reserved = ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    pieces = [*((piece, 0.0) for piece in reserved), *vocabulary.scores.items()]
    tokenizer = Tokenizer(models.Unigram(pieces, 0, vocabulary.byte_fallback))
    normalized_texts = [
        f" {text}".replace(" ", SPACE_MARKER) if text else "" for text in texts
    ]
    return [len(tokenizer.encode(text)) for text in normalized_texts]


def test_query_matches_reference_tokenizer(spark, sample_dir, tmp_path):
    rows = read_rows(
        sample_dir, "documents", "doc_id", "text"
    ) + make_edge_case_documents(5000)
    rows += [(6000, f"  runs   of{' ' * 40}spaces {SPACE_MARKER}marked\r\n")]
    counts = reference_token_counts(
        UnigramVocabulary.from_sentencepiece(MODEL_FILE), [t for _, t in rows]
    )
    result_df = queries.document_token_counts(spark, write_documents(tmp_path, rows))
    assert collect_rows(result_df) == sort_rows(
        (doc_id, count) for (doc_id, _), count in zip(rows, counts)
    )


def test_counts_match_sentencepiece_in_unigram_mode():
    model = sentencepiece.SentencePieceProcessor(
        model_proto=Path(MODEL_FILE).read_bytes() + UNIGRAM_MODEL_OVERRIDE
    )
    texts = [
        "Counting tokens, without building them.",
        "Größe\nder Wörter",
        "a\U0001fa90b",
        "",
    ]
    counter = TokenCounter(UnigramVocabulary.from_sentencepiece(MODEL_FILE))
    assert counter(pa.array(texts)).tolist() == list(map(len, model.encode(texts)))


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.dictionaries(
        st.text(f"abé{SPACE_MARKER}", min_size=1, max_size=3),
        st.sampled_from([-1.0, -2.0, -3.0, -13.0]),
        min_size=1,
        max_size=25,
    ),
    st.booleans(),
    st.lists(st.text("aabbéx ", max_size=25), min_size=1, max_size=6),
)
def test_ties_and_unknown_characters_match_reference_tokenizer(
    scores, byte_fallback, texts
):
    vocabulary = UnigramVocabulary(scores, byte_fallback)
    assert TokenCounter(vocabulary)(pa.array(texts)).tolist() == reference_token_counts(
        vocabulary, texts
    )


def test_score_ties_are_broken_by_longest_final_piece():
    scores = {
        SPACE_MARKER: -1.0,
        "a": -1.0,
        "b": -1.0,
        "d": -1.0,
        "cd": -2.0,
        "abc": -3.0,
    }
    assert TokenCounter(UnigramVocabulary(scores))(pa.array(["abcd"])).tolist() == [4]


def test_count_tokens_preserves_columns_and_handles_empty_input(spark):
    vocabulary = UnigramVocabulary({"a": -1.0})
    docs_df = create_documents_df(spark, [(1, "aa")]).selectExpr(
        "*", "'old' AS n_tokens"
    )
    result_df = count_tokens(docs_df, vocabulary)
    assert result_df.columns == docs_df.columns and collect_rows(
        result_df, "n_tokens"
    ) == [(3,)]
    assert count_tokens(create_documents_df(spark, []), vocabulary).isEmpty()
