"""Test token counts against two independent unigram tokenizers."""

import os
import struct
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from marketloom.llm import queries
from marketloom.llm.token_counts import TokenCountCache, UnigramVocabulary, count_tokens
from tests.compare import sample_data
from tests.llm.corpora import make_documents_df, count_by

# Appending these bytes to a serialized SentencePiece model sets its type to unigram without changing its pieces.
UNIGRAM_MODEL_TYPE_PROTO = b"\x12\x02\x18\x01"


def unigram_model(vocabulary: UnigramVocabulary) -> Unigram:
    min_score = min(vocabulary.scores.values())
    fallback_pieces = [
        (f"<0x{byte:02X}>", min_score)
        for byte in range(256)
        if vocabulary.byte_fallback
    ]
    return Unigram(
        [("<unk>", min_score), *fallback_pieces, *vocabulary.scores.items()],
        0,
        vocabulary.byte_fallback,
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=3),
        st.integers(-4, -1).map(float),
        min_size=1,
        max_size=12,
    ),
    st.text("abéx😀", min_size=1, max_size=12),
    st.booleans(),
)
def test_ties_and_unknown_characters_match_reference_tokenizer(
    scores, word, byte_fallback
):
    vocabulary = UnigramVocabulary(scores, byte_fallback)
    assert TokenCountCache(vocabulary)[word] == len(
        unigram_model(vocabulary).tokenize(word)
    )


def test_tie_break_prefers_longer_last_piece():
    assert (
        TokenCountCache(UnigramVocabulary({"a": -1.0, "b": -1.0, "ab": -2.0}))["ab"]
        == 1
    )
    assert (
        TokenCountCache(UnigramVocabulary({"a": -1.0, "b": -1.0, "ab": -2.5}))["ab"]
        == 2
    )


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def sample_texts():
    table = pq.read_table(f"{sample_data('sf0.001')}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def test_document_token_counts_match_tokenizers_library(
    spark, model_file, sample_texts
):
    normalize = SentencePieceProcessor(model_proto=model_file.read_bytes()).normalize
    model = unigram_model(UnigramVocabulary.from_sentencepiece(str(model_file)))
    counts = dict(queries.token_count_report(spark, sample_data("sf0.001")).collect())
    assert counts == {
        doc_id: len(model.tokenize(normalize(text)))
        for doc_id, text in sample_texts.items()
    }


def test_word_token_counts_match_sentencepiece_best_lattice_path(
    model_file, sample_texts
):
    model = SentencePieceProcessor(
        model_proto=model_file.read_bytes() + UNIGRAM_MODEL_TYPE_PROTO
    )
    counts = TokenCountCache(UnigramVocabulary.from_sentencepiece(str(model_file)))
    for word in {
        word
        for text in sample_texts.values()
        for word in text.split()
        if word.isascii() and word.isalpha()
    }:
        assert counts[model.normalize(word)] == len(
            model.nbest_encode(word, nbest_size=2)[0]
        )


def test_document_token_counts_match_sentencepiece(
    spark, tmp_path, model_file, sample_texts
):
    # Replace the model's -1e9 placeholder scores, which make SentencePiece's encoder miss the best lattice path.
    patched_proto = (
        model_file.read_bytes().replace(
            struct.pack("<f", -1e9), struct.pack("<f", -4e4)
        )
        + UNIGRAM_MODEL_TYPE_PROTO
    )
    (tmp_path / "unigram.model").write_bytes(patched_proto)
    model = SentencePieceProcessor(model_proto=patched_proto)
    counts = dict(
        queries.token_count_report(
            spark, sample_data("sf0.001"), f"{tmp_path}/unigram.model"
        ).collect()
    )
    assert counts == {
        doc_id: len(model.encode(text)) for doc_id, text in sample_texts.items()
    }


@pytest.mark.parametrize(
    "spanning, long_count", [({}, 400_000), ({"b▁ab": -1.0}, 200_000)]
)
def test_handles_edge_case_rows(spark, spanning, long_count):
    vocabulary = UnigramVocabulary({"▁": -3.0, "▁a": -1.0, "b": -2.0} | spanning)
    rows = [
        (1, None),
        (2, ""),
        (None, "ab"),
        (3, "xyz"),
        (3, "xyz"),
        (4, "  "),
        (5, " ".join(["ab"] * 200_000)),
    ]
    expected = {
        (1, 0): 1,
        (2, 0): 1,
        (None, 2): 1,
        (3, 2): 2,
        (4, 3): 1,
        (5, long_count): 1,
    }
    assert (
        count_by(count_tokens(make_documents_df(spark, rows), vocabulary)) == expected
    )
    assert count_tokens(make_documents_df(spark, []), vocabulary).collect() == []
