"""An edit-distance index for word sequences, using CGK embedding and bit-sampling LSH.

The embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence. Each step emits the
current word, and a random hash bit of that word and step decides whether to advance. Walks over two similar
sequences realign after an edit, so a small edit distance becomes a small Hamming distance. Each hash
table is then keyed on a few sampled steps of one walk (as in Zhang and Zhang, 2017).

Words are integer ids starting at 1; 0 represents an out-of-vocabulary word, one that appears in no pattern.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from marketloom.llm.text_arrays import expand_ranges, sizes_to_offsets, mix_bits

TABLES_PER_WALK = 4
SAMPLED_STEPS = 4
RECALL_PROBES = 400
MAX_WALKS = 1024

_WINDOW_WALKS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class Walks:
    """Random parameters for ``width``-word windows: a hash multiplier per walk and step, and sampled steps per table."""

    width: int
    coins: np.ndarray
    sampled: np.ndarray

    @classmethod
    def draw(cls, width: int, n_walks: int, rng: np.random.Generator) -> "Walks":
        """Generate walks, which average two steps per word. Sampled steps are stratified so that few share a word."""
        n_steps = max(2 * width, SAMPLED_STEPS)
        multipliers = rng.integers(
            2**64, size=(n_steps, n_walks, 1), dtype=np.uint64
        ) | np.uint64(1)
        strata = np.linspace(0, n_steps, SAMPLED_STEPS + 1).astype(int)
        sampled_steps = rng.integers(
            strata[:-1], strata[1:], size=(n_walks * TABLES_PER_WALK, SAMPLED_STEPS)
        )
        return cls(
            width,
            multipliers,
            (sampled_steps == np.arange(n_steps)[:, None, None]).any(axis=2),
        )

    def keys(
        self, words: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of parallel arrays (window ids, hash keys), with one entry per window and table."""
        n_walks = self.coins.shape[1]
        n_tables = self.sampled.shape[1]
        batch_size = _WINDOW_WALKS_PER_BATCH // n_walks
        for offset in range(0, len(starts), batch_size):
            ids = np.arange(offset, min(offset + batch_size, len(starts)))
            windows = np.zeros((len(ids), len(self.coins)), np.uint64)
            windows[:, : self.width] = mix_bits(
                words.take(starts[ids, None] + np.arange(self.width), mode="clip")
            )
            positions = np.tile(np.arange(len(ids)) * len(self.coins), (n_walks, 1))
            keys = np.tile(mix_bits(np.arange(n_tables))[:, None], len(ids))
            for multiplier, tables in zip(
                self.coins, map(np.flatnonzero, self.sampled)
            ):
                hashes = windows.take(positions) * multiplier
                keys[tables] += hashes[tables // TABLES_PER_WALK]
                positions += hashes.view(np.int64) < 0
            yield np.tile(ids, n_tables), keys.ravel()


class WindowIndex:
    """LSH tables for patterns of similar length. The shortest pattern determines the window width."""

    def __init__(self, patterns: list[np.ndarray], walks: Walks):
        self.walks = walks
        starts = sizes_to_offsets([len(pattern) for pattern in patterns])[:-1]
        pattern_ids, keys = map(
            np.concatenate, zip(*walks.keys(np.concatenate(patterns), starts))
        )
        order = np.argsort(keys)
        self._keys = keys[order]
        self._owners = pattern_ids[order].astype(np.int32)

    def collisions(
        self, words: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (window id, pattern id) pairs that share a key in at least one table."""
        pairs = [np.zeros(0, np.int64)]
        for window_ids, keys in self.walks.keys(words, starts):
            left = np.searchsorted(self._keys, keys)
            hit = self._keys.take(left, mode="clip") == keys
            probes, entries = expand_ranges(
                left[hit], np.searchsorted(self._keys, keys[hit], "right") - left[hit]
            )
            pairs.append(
                np.unique(window_ids[hit][probes] << 32 | self._owners[entries])
            )
        return np.divmod(np.concatenate(pairs), 1 << 32)


def walks_for_recall(
    patterns: list[np.ndarray],
    max_edits: np.ndarray,
    target_recall: float,
    rng: np.random.Generator,
) -> Walks:
    """Increase the number of walks until ``target_recall`` is reached on copies with the maximum allowed edits."""
    width, n_walks = min(map(len, patterns)), 4
    sample = rng.integers(len(patterns), size=RECALL_PROBES)
    unique_ids, expected = np.unique(sample, return_inverse=True)
    padding = int(max_edits.max())
    copies = [
        np.pad(edited_copy(patterns[i], max_edits[i], rng), (padding, 2 * padding))
        for i in sample
    ]
    first_starts = (
        sizes_to_offsets([len(copy) for copy in copies])[:-1]
        + padding
        - max_edits[sample]
    )
    copy_ids, starts = expand_ranges(first_starts, 2 * max_edits[sample] + 1)
    while n_walks <= MAX_WALKS:
        walks = Walks.draw(width, n_walks, rng)
        windows, hits = WindowIndex(
            [patterns[i] for i in unique_ids], walks
        ).collisions(np.concatenate(copies), starts)
        if (
            len(np.unique(copy_ids[windows][hits == expected[copy_ids[windows]]]))
            >= target_recall * RECALL_PROBES
        ):
            return walks
        n_walks += (n_walks + 1) // 2
    raise ValueError(
        f"{MAX_WALKS} walks do not reach a recall of {target_recall}; allow fewer edits"
    )


def edited_copy(
    pattern: np.ndarray, n_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a copy of the pattern with ``n_edits`` words deleted, replaced by 0, or followed by an inserted 0."""
    segments = [[word] for word in pattern.tolist()]
    for position, edit_type in zip(
        rng.choice(len(pattern), n_edits, replace=False), rng.integers(3, size=n_edits)
    ):
        segments[position] = ([], [0], [*segments[position], 0])[edit_type]
    return np.array([word for segment in segments for word in segment], pattern.dtype)


def closest_match(pattern: list[int], words: list[int]) -> tuple[int, int]:
    """Return the minimum edit distance from the pattern to any span of ``words``, and the end of the first such span.

    Uses the exact bit-parallel algorithm of Myers (1999).
    """
    match_masks: dict[int, int] = {}
    for position, word in enumerate(pattern):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    high_bit = 1 << (len(pattern) - 1)
    full_mask = (1 << len(pattern)) - 1
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    best_distance, best_end = distance, 0
    for end, word in enumerate(words, 1):
        match_mask = match_masks.get(word, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & high_bit) - bool(h_neg & high_bit)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero & full_mask
        if distance < best_distance:
            best_distance, best_end = distance, end
    return best_distance, best_end
