"""Conversions between NumPy arrays and the Arrow tables that Spark passes to tasks."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

CACHE_LINE_BYTES = 64


def to_matrix(table: pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Stack the given columns into a float64 matrix."""
    return np.column_stack([table[name].to_numpy() for name in columns]).astype(
        np.float64, copy=False
    )


def sliding_windows(steps: np.ndarray, length: int) -> np.ndarray:
    """Return a zero-copy view of all windows of ``length`` consecutive rows, shaped (window, step, feature)."""
    return sliding_window_view(steps, length, axis=0).swapaxes(1, 2)


def from_lists(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel()))


def to_ragged_lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Split values into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        np.append(0, sizes.cumsum()).astype(np.int32), pa.array(values)
    )


def positions_of(values: pa.Array | pa.ChunkedArray, *targets: str) -> np.ndarray:
    """Return the indices where a string column equals any of ``targets``."""
    return np.flatnonzero(pc.is_in(values, pa.array(targets, values.type)))


def retain_freed_memory() -> None:
    """Prevent the C allocator from returning each freed scratch array to the OS.

    The allocator retains up to twice the size of the largest block freed so far. Allocating and freeing one large,
    untouched block saves about a thousand page faults per training step, a third of its runtime.
    """
    np.empty(24 << 20, np.uint8)


def aligned_zeros(size: int, dtype: np.dtype) -> np.ndarray:
    """Allocate a cache-line-aligned zero vector so SIMD loads and stores don't cross cache lines."""
    n_bytes = size * np.dtype(dtype).itemsize
    buffer = np.zeros(n_bytes + CACHE_LINE_BYTES, np.uint8)
    offset = -buffer.ctypes.data % CACHE_LINE_BYTES
    return buffer[offset : offset + n_bytes].view(dtype)


class BufferPool:
    """Named scratch buffers. Arrays with the same name share memory regardless of shape, until the buffer must grow."""

    def __init__(self, dtype: np.dtype):
        self._dtype = dtype
        self._blocks: dict[str, np.ndarray] = {}

    def array(self, name: str, *shape: int) -> np.ndarray:
        """Return a view of the named buffer. Its contents are not cleared between uses."""
        size = math.prod(shape)
        if name not in self._blocks or len(self._blocks[name]) < size:
            self._blocks[name] = aligned_zeros(size, self._dtype)
        return self._blocks[name][:size].reshape(shape)
