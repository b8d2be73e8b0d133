"""NumPy helpers for hashing and ragged arrays (variable-length lists stored in one flat array)."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

# 2**64 divided by the golden ratio: an odd number whose multiples are evenly distributed.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finaliser. Distinct inputs never collide."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def random_uint64(count: int, seed: int = 0) -> np.ndarray:
    """Generate pseudo-random 64-bit integers that are reproducible across machines."""
    return mix(
        np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        + mix(np.array([seed]))
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list of integers, returning 0 for empty lists. Unsigned sums wrap on overflow."""
    prefix_sums = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all ``columns``."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return is_boundary.nonzero()[0]


def batch_ranges(lengths: np.ndarray, batch_size: int) -> list[tuple[int, int]]:
    """Group lists into index ranges of ``batch_size`` elements each, to within one list."""
    return list(
        pairwise(run_offsets(lengths_to_offsets(lengths)[:-1] // batch_size).tolist())
    )


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a membership mask for ``keys`` and the index of each match in ``sorted_keys``."""
    indices = np.searchsorted(sorted_keys, keys)
    found = indices < len(sorted_keys)
    found[found] = sorted_keys[indices[found]] == keys[found]
    return found, indices[found]


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary column from the raw bytes of each list."""
    byte_offsets = (offsets * values.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_column(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow column with one list per row."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(np.arange(n_rows + 1) * width, matrix.ravel())


def column_to_matrix(column: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)
