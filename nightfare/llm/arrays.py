"""NumPy helpers for row batches represented as ragged arrays."""

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive rows equal in all columns."""
    n_rows = len(columns[0])
    is_run_start = np.ones(n_rows, dtype=bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    run_starts = np.flatnonzero(is_run_start)
    return run_starts, np.diff(run_starts, append=n_rows)


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of integers.

    As a fast path, small values are bit-packed with their indices and sorted directly.
    """
    index_bits = len(values).bit_length()
    if int(np.bitwise_or.reduce(values)) >> (63 - index_bits):
        return np.argsort(values, kind="stable")
    order = np.left_shift(values, index_bits, dtype=np.int64)
    order |= np.arange(len(values))
    order.sort()
    order &= (1 << index_bits) - 1
    return order


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first-occurrence indices and inverse indices of the sorted unique integers."""
    order = stable_argsort(values)
    sorted_values = values[order]
    is_first = np.ones(len(values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    inverse = np.empty(len(values), np.int32)
    inverse[order] = is_first.cumsum(dtype=np.int32) - 1
    return order[is_first], inverse


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )
