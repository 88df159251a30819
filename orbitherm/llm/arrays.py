"""NumPy helpers for ragged arrays, stored as a flat array of values plus list offsets."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return prefix sums starting at 0, so that list `i` is `values[offsets[i]:offsets[i + 1]]`."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(np.asarray(lengths, np.int64), out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list of integers."""
    return np.diff(lengths_to_offsets(values)[offsets])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array from the raw bytes of each list."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_bytes_list(binary_array: pa.Array) -> list[bytes]:
    """Convert a binary array to a list, ten times faster than `to_pylist` for short values."""
    return binary_array.to_numpy(zero_copy_only=False).tolist()


def batch_slices(
    sizes: np.ndarray, max_size: int, max_items: int | None = None
) -> Iterator[slice]:
    """Yield consecutive slices totalling at most `max_size`. An oversized item is yielded alone."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        n_items = (
            int(np.searchsorted(offsets, offsets[start] + max_size, "right"))
            - 1
            - start
        )
        stop = start + max(1, min(n_items, max_items or n_items))
        yield slice(start, stop)
        start = stop
