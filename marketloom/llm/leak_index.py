"""Search texts for benchmark passages within a small word-level edit distance.

Each passage is indexed by its seeds: the whole passage, or equal segments of a long one. If a passage matches within
the allowed edit ratio, at least one seed does too. A prefilter selects candidate windows to embed, and CGK walks and
LSH match them to seeds. The text around each collision is then verified against the full passage by exact edit
distance.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketloom.llm.cgk import WindowIndex, closest_match, walks_for_recall
from marketloom.llm.rare_grams import RareGramScreen
from marketloom.llm.text_arrays import (
    RangeHasher,
    expand_ranges,
    split_normalized_words,
    raw_bytes,
    mix_bits,
)

LEAKS_TYPE = "array<struct<item_id: long, edits: int, item_words: int, end_word: int, share: double>>"
_ARROW_LEAKS_TYPE = pa.list_(
    pa.struct(
        {
            "item_id": pa.int64(),
            "edits": pa.int32(),
            "item_words": pa.int32(),
            "end_word": pa.int32(),
            "share": pa.float64(),
        }
    )
)
MAX_SEED_WORDS = 64
# The Unicode blocks of scripts written without spaces: Thai and Lao, Myanmar, Khmer, kana, and Han.
UNSPACED = (
    r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{FF66}-\x{FF9F}"
    r"\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{323AF}"
)

# Seeds are bucketed by length using this ratio. Seeds in the same bucket share a window width.
_LENGTH_RATIO = 4 / 3


def tokenize_for_matching(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize like ``split_normalized_words``, treating each character of an unspaced script as a separate word."""
    may_have_unspaced = raw_bytes(texts)[0].max(initial=0) >= 0xE0
    return split_normalized_words(
        pc.replace_substring_regex(texts, f"[{UNSPACED}]", r" \0 ")
        if may_have_unspaced
        else texts
    )


class LeakIndex:
    """Index of passages encoded as token ids. ``shares`` gives the fraction of its item each covers (default 1.0)."""

    def __init__(
        self,
        item_ids: Sequence[int | None],
        passages: pa.Array,
        max_edit_ratio: float,
        target_recall: float,
        seed: int,
        shares: Sequence[float] | None = None,
    ):
        words, self._bounds = tokenize_for_matching(passages)
        encoded = words.dictionary_encode()
        self._words = encoded.indices.to_numpy() + 1
        self._lexicon = encoded.dictionary
        self._item_ids = item_ids
        self._shares = shares or [1.0] * len(item_ids)
        self._edit_share = max_edit_ratio

        lengths = np.diff(self._bounds)
        n_seeds = -(-lengths // MAX_SEED_WORDS)
        self._passages, segment_idx = expand_ranges(np.zeros_like(n_seeds), n_seeds)
        start, end = (
            i * lengths[self._passages] // n_seeds[self._passages]
            for i in (segment_idx, segment_idx + 1)
        )
        self._starts = self._bounds[self._passages] + start
        self._sizes = end - start
        self._screen = RareGramScreen(
            self._words, self._starts, self._sizes, self._max_edits(self._sizes)
        )

        rng, self._walks = np.random.default_rng(seed), {}
        self._grades = np.floor(np.log(self._sizes) / np.log(_LENGTH_RATIO)).astype(
            np.int8
        )
        for bucket in np.unique(self._grades).tolist():
            bucket_seeds = np.flatnonzero(self._grades == bucket)
            max_edits = self._max_edits(self._sizes[bucket_seeds])
            self._walks[bucket] = walks_for_recall(
                self._patterns(bucket_seeds), max_edits, target_recall, rng
            )

    def search(self, texts: pa.Array) -> pa.Array:
        """Return a ``LEAKS_TYPE`` array per text, with the closest match of each passage found (earliest on ties)."""
        words, bounds = tokenize_for_matching(texts)
        token_ids = pc.index_in(words, self._lexicon).fill_null(-1).to_numpy() + 1
        leaks: list[dict] = [{} for _ in range(len(texts))]
        for text_idx, passage, start, end in self._regions(token_ids, bounds):
            pattern = self._words[self._bounds[passage] : self._bounds[passage + 1]]
            edits, match_end = _verify_match(pattern, token_ids[start:end])
            if edits <= self._max_edits(len(pattern)):
                end_word = start + match_end - int(bounds[text_idx])
                leak = (
                    self._item_ids[passage],
                    edits,
                    len(pattern),
                    end_word,
                    self._shares[passage],
                )
                leaks[text_idx][passage] = min(leak, leaks[text_idx].get(passage, leak))
        return pa.array(
            [list(text_leaks.values()) for text_leaks in leaks], _ARROW_LEAKS_TYPE
        )

    def _regions(self, token_ids: np.ndarray, bounds: np.ndarray) -> list[list[int]]:
        """Return merged (text, passage, start, end) token ranges around seed collisions that may contain a passage."""
        spans = set()
        for seeds, starts, width in self._collisions(
            token_ids, *self._likely_starts(token_ids, bounds)
        ):
            text_ids = (
                np.searchsorted(
                    bounds, np.minimum(starts + width // 2, len(token_ids) - 1), "right"
                )
                - 1
            )
            low, high = (
                end.clip(bounds[text_ids], bounds[text_ids + 1])
                for end in self._surroundings(seeds, starts)
            )
            spans.update(
                zip(
                    *(
                        column.tolist()
                        for column in (text_ids, self._passages[seeds], low, high)
                    )
                )
            )
        regions: list[list[int]] = []
        for text_idx, passage, low, high in sorted(spans):
            if (
                regions
                and regions[-1][:2] == [text_idx, passage]
                and low <= regions[-1][3]
            ):
                regions[-1][3] = max(high, regions[-1][3])
            else:
                regions.append([text_idx, passage, low, high])
        return regions

    def _surroundings(
        self, seeds: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token range that would contain each seed's full passage, given the seed's approximate start."""
        low, high = (
            starts - self._starts[seeds] + self._bounds[self._passages[seeds] + side]
            for side in (0, 1)
        )
        margin = self._max_edits(high - low) + self._max_edits(self._sizes[seeds])
        return low - margin, high + margin

    def _likely_starts(
        self, token_ids: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the seeds and start offsets that pass the prefilter.

        Candidates with the same seed and context within a text are deduplicated, keeping the first.
        """
        seeds, starts = self._screen.likely_starts(token_ids)
        low, high = (
            end.clip(0, len(token_ids)) for end in self._surroundings(seeds, starts)
        )
        first_texts = np.searchsorted(bounds, low, "left")
        last_texts = np.searchsorted(bounds, high, "right")
        dedup_scope = np.where(
            first_texts == last_texts, first_texts, len(bounds) + np.arange(len(seeds))
        )
        context_hashes = RangeHasher(mix_bits(token_ids))(low, high)
        _, unique_idx = np.unique(
            context_hashes + mix_bits(seeds << 32 | dedup_scope), return_index=True
        )
        passing_idx = unique_idx[
            self._screen.keeps_enough_pairs(
                token_ids, seeds[unique_idx], starts[unique_idx]
            )
        ]
        return seeds[passing_idx], starts[passing_idx]

    def _collisions(
        self,
        token_ids: np.ndarray,
        candidates: np.ndarray,
        candidate_starts: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Yield seeds, the start offsets of windows that share an LSH key with them, and the window width.

        The window at each candidate start is probed first; nearby windows are probed only if it misses its seed.
        LSH tables for all seeds would be many times larger than the benchmark, so they are built only for candidates.
        """
        for bucket in np.unique(self._grades[candidates]).tolist():
            pending, offsets = (
                column[self._grades[candidates] == bucket]
                for column in (candidates, candidate_starts)
            )
            seeds = np.unique(pending)
            index = WindowIndex(self._patterns(seeds), self._walks[bucket])
            for margin_factor in (0, 2):
                margins = margin_factor * self._max_edits(self._sizes[pending])
                starts = np.unique(
                    expand_ranges(offsets - margins, 2 * margins + 1)[1].clip(
                        0, len(token_ids) - 1
                    )
                )
                window_idx, seed_idx = index.collisions(token_ids, starts)
                yield seeds[seed_idx], starts[window_idx], index.walks.width
                unmatched = ~np.isin(
                    (pending << 32) + offsets,
                    (seeds[seed_idx] << 32) + starts[window_idx],
                )
                pending = pending[unmatched]
                offsets = offsets[unmatched]

    def _patterns(self, seeds: np.ndarray) -> list[np.ndarray]:
        return [
            self._words[start : start + size]
            for start, size in zip(self._starts[seeds], self._sizes[seeds])
        ]

    def _max_edits(self, n_words: np.ndarray | int) -> np.ndarray:
        return np.floor(n_words * self._edit_share + 1e-9).astype(np.int64)


def _verify_match(pattern: np.ndarray, token_ids: np.ndarray) -> tuple[int, int]:
    """Return the ``closest_match`` result, trying a much faster byte search first because most leaks are verbatim."""
    start, remainder = divmod(
        token_ids.tobytes().find(pattern.tobytes()), token_ids.itemsize
    )
    return (
        (0, start + len(pattern))
        if remainder == 0
        else closest_match(pattern.tolist(), token_ids.tolist())
    )
