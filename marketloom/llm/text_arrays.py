"""Vectorised text operations that process a task's input in chunks of about one megabyte.

A longer text gets its own chunk, so task memory scales with the longest document rather than the partition size.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

SLICE_BYTES = 1 << 20

# The increment and the two multipliers of SplitMix64 (Steele, Lea and Flood, 2014).
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB

_ASCII_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
_NON_ASCII_SEPARATORS = r"[^\x00-\x7f\pL\pN\pM]"

TextKernel = Callable[[pa.Array], pa.Array]


def map_texts(
    text: Column,
    make_kernel: Callable[[], TextKernel],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply a kernel to a text column in chunks, creating the kernel once per task.

    Nulls are passed to the kernel as empty strings, and invalid UTF-8 bytes are replaced with U+FFFD.
    """

    @arrow_udf(result_type)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = make_kernel()
        for texts in batches:
            for chunk in slice_texts(texts, slice_bytes):
                yield kernel(texts[chunk])
        # Workers are reused, so release memory to keep an idle worker from retaining its peak allocation.
        pa.default_memory_pool().release_unused()

    return apply_kernel(make_valid_utf8(coalesce(text.cast("string"), lit(""))))


def slice_texts(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of ``texts`` of about ``limit`` bytes each."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), limit)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most ``limit``. An oversized entry gets its own slice."""
    bounds, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets in the flattened array, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the range index and value of every element in the given ranges."""
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - sizes_to_offsets(sizes)[:-1])[range_indices],
    )


def window_starts(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the list index and start offset of every sliding window of ``width`` entries that fits in one list."""
    return expand_ranges(bounds[:-1], np.maximum(np.diff(bounds) - width + 1, 0))


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words and the offsets that delimit each text's words."""
    tokens = pc.ascii_split_whitespace(texts)
    is_nonempty = pc.binary_length(tokens.values).to_numpy() > 0
    return (
        tokens.values.filter(is_nonempty),
        sizes_to_offsets(is_nonempty)[tokens.offsets.to_numpy()],
    )


def split_normalized_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into lowercase alphanumeric words, in the same format as ``split_words``."""
    data, offsets = raw_bytes(
        pc.replace_substring_regex(pc.utf8_lower(texts), _NON_ASCII_SEPARATORS, " ")
    )
    normalized = pa.py_buffer(data.tobytes().translate(_ASCII_PUNCTUATION_TO_SPACE))
    return split_words(
        pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), normalized)
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a 64-bit bijection in which every output bit depends on all input bits."""
    values = values.astype(np.uint64) + np.uint64(_GOLDEN)
    values = (values ^ (values >> 30)) * np.uint64(_FIRST_MIX)
    values = (values ^ (values >> 27)) * np.uint64(_SECOND_MIX)
    return values ^ (values >> 31)


class RangeHasher:
    """A 64-bit rolling hash of array ranges, O(1) per range. Equal contents have the same hash in any array."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            (values + np.uint64(1))
            * np.cumprod(np.full(len(values), _GOLDEN, np.uint64)),
            out=self._sums[1:],
        )
        self._unshift = np.cumprod(
            np.full(len(values) + 1, pow(_GOLDEN, -1, 2**64), np.uint64)
        )

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix_bits((self._sums[ends] - self._sums[starts]) * self._unshift[starts])


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    data, offsets = raw_bytes(words)
    return RangeHasher(data)(offsets[:-1], offsets[1:])
