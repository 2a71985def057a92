"""Conversions between ragged Arrow columns and flat NumPy arrays.

``bounds`` holds row offsets and has one more entry than there are rows: row ``i`` is
``values[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and row bounds of a string or binary column."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def flatten_values(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened elements and row bounds of a list column. Null lists are treated as empty."""
    sizes = column.value_lengths().fill_null(0).to_numpy()
    return column.flatten().to_numpy(zero_copy_only=False), sizes_to_bounds(sizes)


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a 2D array."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Wrap ``data`` as an Arrow binary array split at ``bounds``. Zero-copy if ``data`` is contiguous."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def sizes_to_bounds(sizes: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def positions_in_row(bounds: np.ndarray) -> np.ndarray:
    """Return the position of each element within its row."""
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the bounds of the runs over which all ``keys`` are constant. The arrays must have equal length."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def iter_chunk_ranges(bounds: np.ndarray, chunk_size: int) -> Iterator[tuple[int, int]]:
    """Iterate over ``(start, end)`` row ranges of at most ``chunk_size`` elements, not counting each one's last row."""
    return pairwise(run_bounds(bounds[:-1] // chunk_size).tolist())


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of each sliding 8-byte window as a big-endian integer."""
    return np.ndarray((len(data) - 7,), ">i8", data, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIER_2
    return values ^ (values >> np.uint64(31))


def reduce_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values with ``combine``, doubling the covered length in each pass."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` values, based only on the window's contents."""

    def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        combined = left >> np.uint64(29)
        combined ^= left
        combined += right
        combined *= _MIX_MULTIPLIER_1
        return combined

    return reduce_windows(mix64(values.astype(np.uint64)), width, combine)
