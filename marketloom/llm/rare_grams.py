"""An n-gram prefilter, with no false negatives, for approximate matching of many word sequences.

An edit breaks at most two word bigrams. Of any 2k + c bigrams in a sequence, at least c therefore survive k edits, and
the start positions they imply agree to within k words. Indexing each sequence's rarest bigrams keeps false positives
low, and requiring several hits per sequence removes nearly all of them, regardless of the number of sequences.
Sequences that are too short for this are indexed by unigrams instead.

Words are encoded as integer ids starting at 1; 0 marks a word that appears in no sequence.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketloom.llm.text_arrays import expand_ranges, mix_bits, slice_by_size

TARGET_HITS = 4

_HITS_PER_BATCH = 1 << 21


class RareGramScreen:
    """Index of the rarest n-grams of each sequence in ``words``, given its start, size and ``max_edits``."""

    def __init__(
        self,
        words: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        max_edits: np.ndarray,
    ):
        gram_sizes = np.where(sizes - 1 > 2 * max_edits, 2, 1)
        n_grams = sizes - gram_sizes + 1
        max_broken = gram_sizes * max_edits
        self._needed = np.minimum(n_grams - max_broken, TARGET_HITS)
        self._max_edits = max_edits
        self._words = words
        self._starts = starts
        self._sizes = sizes
        self._reach = int((sizes + max_edits).max(initial=0))
        self._has_single_words = bool((gram_sizes == 1).any())

        sequence_ids, positions = expand_ranges(starts, n_grams)
        first = words[positions]
        last = words[positions + gram_sizes[sequence_ids] - 1]
        grams = _grams(first, np.where(gram_sizes[sequence_ids] == 2, last, 0))
        offsets = positions - starts[sequence_ids]
        _, gram_ids, gram_counts = np.unique(
            grams, return_inverse=True, return_counts=True
        )
        word_counts = np.bincount(words)
        rarity_order = np.lexsort(
            (
                word_counts[first] * word_counts[last],
                gram_counts[gram_ids],
                sequence_ids,
            )
        )
        rarest_idx = rarity_order[offsets < (max_broken + self._needed)[sequence_ids]]
        rarest_idx = rarest_idx[np.argsort(grams[rarest_idx])]
        self._grams = grams[rarest_idx]
        self._owners = sequence_ids[rarest_idx].astype(np.int32)
        self._offsets = offsets[rarest_idx].astype(np.int32)
        # A hash bitmap rejects most of a text's n-grams before the more expensive binary search.
        self._is_taken = np.zeros(1 << (8 * len(rarest_idx)).bit_length(), bool)
        self._is_taken[self._slots(self._grams)] = True

    def likely_starts(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate sequence ids and start positions. Every match starts within ``max_edits`` of a candidate."""
        positions, entry_starts, entry_counts = self._find_grams(words)
        candidates = [np.zeros(0, np.int64)]
        for batch in slice_by_size(entry_counts, _HITS_PER_BATCH):
            batch = slice(
                batch.start,
                np.searchsorted(
                    positions, positions[batch.stop - 1] + self._reach, "right"
                ),
            )
            hit_idx, entry_idx = expand_ranges(entry_starts[batch], entry_counts[batch])
            implied_starts = (
                positions[batch][hit_idx] - self._offsets[entry_idx] + self._reach
            )
            hits = np.sort(
                self._owners[entry_idx].astype(np.int64) << 32 | implied_starts
            )
            last_required_idx = np.arange(len(hits)) + self._needed[hits >> 32] - 1
            spread = (
                np.append(hits, np.iinfo(np.int64).max).take(
                    last_required_idx, mode="clip"
                )
                - hits
            )
            candidates.append(np.unique(hits[spread <= self._max_edits[hits >> 32]]))
        sequence_ids, starts = np.divmod(np.concatenate(candidates), 1 << 32)
        return sequence_ids, starts - self._reach

    def keeps_enough_pairs(
        self, words: np.ndarray, sequence_ids: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Check whether the window around each candidate shares enough bigrams with the full sequence to be a match."""
        sizes = self._sizes[sequence_ids]
        max_edits = self._max_edits[sequence_ids]
        n_shared = np.zeros(len(starts))
        for batch in slice_by_size(sizes, _HITS_PER_BATCH):
            unique_ids = np.unique(sequence_ids[batch])
            sequence_hashes = _keyed_bigram_hashes(
                self._words,
                unique_ids,
                self._starts[unique_ids],
                self._sizes[unique_ids],
            )[1]
            candidate_idx, window_hashes = _keyed_bigram_hashes(
                words,
                sequence_ids[batch],
                (starts - max_edits)[batch],
                (sizes + 3 * max_edits)[batch],
            )
            n_shared[batch] = np.bincount(
                candidate_idx,
                pc.is_in(window_hashes, pa.array(sequence_hashes)),
                batch.stop - batch.start,
            )
        return n_shared >= sizes - 1 - 2 * max_edits

    def _find_grams(
        self, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted positions of indexed n-grams, each with its first index entry and entry count."""
        positions = np.flatnonzero((words[:-1] > 0) & (words[1:] > 0))
        grams = _grams(words[positions], words[positions + 1])
        if self._has_single_words:
            known_positions = np.flatnonzero(words)
            positions, grams = np.append(positions, known_positions), np.append(
                grams, _grams(words[known_positions], 0)
            )
        candidate_idx = np.flatnonzero(self._is_taken[self._slots(grams)])
        candidate_idx = candidate_idx[
            np.argsort(positions[candidate_idx], kind="stable")
        ]
        entry_starts, entry_ends = (
            np.searchsorted(self._grams, grams[candidate_idx], side)
            for side in ("left", "right")
        )
        is_indexed = entry_starts < entry_ends
        return (
            positions[candidate_idx][is_indexed],
            entry_starts[is_indexed],
            (entry_ends - entry_starts)[is_indexed],
        )

    def _slots(self, grams: np.ndarray) -> np.ndarray:
        return (mix_bits(grams) & np.uint64(len(self._is_taken) - 1)).view(np.int64)


def _grams(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    return first.astype(np.int64) << 32 | second


def _keyed_bigram_hashes(
    words: np.ndarray, keys: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each bigram in the given spans, return its span index and a hash of the span's key and the bigram."""
    span_idx, positions = expand_ranges(starts, sizes - 1)
    bigrams = _grams(
        words.take(positions, mode="clip"), words.take(positions + 1, mode="clip")
    )
    return span_idx, bigrams + mix_bits(keys).view(np.int64)[span_idx]
