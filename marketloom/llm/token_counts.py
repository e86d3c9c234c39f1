"""Token counting for a unigram tokenizer (Kudo, 2018) without materialising the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a word. The Viterbi pass over those matches tracks only
the best score and its token count, so it needs no lattice or backtracking.
"""

import heapq
import math
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from operator import itemgetter
from pathlib import Path

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from marketloom.llm.text_arrays import TextKernel, map_texts

# The whitespace marker of unigram tokenizers, and the penalty for an unknown character relative to the rarest piece.
SPACE = "▁"
UNKNOWN_PENALTY = 10.0

_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_CROSS_WORD_PATTERN = re.compile(f"[^{SPACE}]{SPACE}")
_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_LENGTH = 40


@dataclass(frozen=True)
class UnigramVocabulary:
    """Vocabulary pieces and scores. With ``byte_fallback``, an unknown character takes one token per UTF-8 byte."""

    scores: Mapping[str, float]
    byte_fallback: bool = False
    # Serialised SentencePiece model used for normalisation. If None, spaces become SPACE and one is prepended.
    normalizer: bytes | None = None

    @classmethod
    def from_sentencepiece(cls, model_path: str) -> "UnigramVocabulary":
        """Load pieces, scores and normalisation from a SentencePiece model file, which only the driver needs."""
        model_proto = Path(model_path).read_bytes()
        model = SentencePieceProcessor(model_proto=model_proto)
        ids = range(model.vocab_size())
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        scores = {
            model.id_to_piece(i): model.get_score(i)
            for i in ids
            if not any(check(i) for check in reserved_checks)
        }
        return cls(scores, any(map(model.is_byte, ids)), model_proto)


class TokenCountCache(dict):
    """A lazily computed mapping from normalised word to token count. Only short words are cached."""

    def __init__(self, vocabulary: UnigramVocabulary):
        self._automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self._automaton.add_word(piece, (len(piece), score, True))
        self._automaton.make_automaton()
        self._alphabet = {piece for piece in vocabulary.scores if len(piece) == 1}
        self._unknown = (1, min(vocabulary.scores.values()) - UNKNOWN_PENALTY, False)
        self._byte_fallback = vocabulary.byte_fallback

    def __missing__(self, word: str) -> int:
        count = self._viterbi(word)
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            if len(self) >= _MAX_CACHED_WORDS:
                self.clear()
            self[word] = count
        return count

    def _matches(self, word: str) -> Iterator[tuple[int, tuple[int, float, bool]]]:
        """Return matches as (last index, (length, score, is_known)), ordered by last index and then longest first."""
        piece_matches = self._automaton.iter(word)
        if self._alphabet.issuperset(word):
            return piece_matches
        unknown_matches = (
            (i, self._unknown)
            for i, character in enumerate(word)
            if character not in self._alphabet
        )
        return heapq.merge(piece_matches, unknown_matches, key=itemgetter(0))

    def _viterbi(self, word: str) -> int:
        """Count the tokens in the best segmentation. The strict comparison breaks ties by longest final piece."""
        best_scores = [0.0] + [-math.inf] * len(word)
        counts = [0] * len(best_scores)
        unknown_ends = set()
        for last_index, (length, score, is_known) in self._matches(word):
            start = last_index + 1 - length
            end = last_index + 1
            if best_scores[start] + score > best_scores[end]:
                best_scores[end] = best_scores[start] + score
                if is_known:
                    counts[end] = counts[start] + 1
                elif self._byte_fallback:
                    counts[end] = counts[start] + len(word[last_index].encode())
                else:
                    counts[end] = counts[start] + (start not in unknown_ends)
                    unknown_ends.add(end)
        return counts[-1]


def token_count(text: Column, vocabulary: UnigramVocabulary) -> Column:
    """Count the tokens in the full text, excluding BOS and EOS tokens. Null and empty texts count as 0.

    Scores are summed in double precision. Without byte fallback, a run of unknown characters is one token.
    """
    if not vocabulary.scores:
        raise ValueError("The vocabulary has no pieces")

    def make_kernel() -> TextKernel:
        get_count = TokenCountCache(vocabulary).__getitem__
        can_split_words = not any(map(_CROSS_WORD_PATTERN.search, vocabulary.scores))
        model_proto = vocabulary.normalizer
        normalize = (
            SentencePieceProcessor(model_proto=model_proto).normalize
            if model_proto
            else _escape_spaces
        )

        def kernel(texts: pa.Array) -> pa.Array:
            normalized = map(normalize, texts.to_pylist())
            return pa.array(
                [
                    sum(
                        map(get_count, _WORD.findall(doc) if can_split_words else [doc])
                    )
                    for doc in normalized
                ],
                pa.int64(),
            )

        return kernel

    return map_texts(text, make_kernel, "long")


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` for every row, without a shuffle.

    Texts are never truncated. Null and duplicate ids are preserved, and empty input yields an empty result.
    """
    return docs.select("doc_id", token_count(col("text"), vocabulary).alias("n_tokens"))


def _escape_spaces(text: str) -> str:
    return text and SPACE + text.replace(" ", SPACE)
