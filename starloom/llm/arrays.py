"""Small NumPy and Arrow idioms that the tasks of this package share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Well-spread unsigned hashes of 64-bit integers, by the SplitMix64 step."""
    values = values.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def assign_shards(hashes: np.ndarray, shards: int) -> np.ndarray:
    """A number below ``shards`` from the high half of each hash."""
    return ((hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).view(
        np.int64
    )


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive parts of these sizes start, followed by where the last one ends."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """For consecutive parts of these sizes, the part that each element belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """``range(start, start + size)`` for each pair, one after the other."""
    bounds = offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it. The first one does."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and sizes of the runs of equal values."""
    starts = np.flatnonzero(run_start_mask(values))
    return starts, np.diff(starts, append=len(values))


def sort_key(columns: Iterable[np.ndarray]) -> np.ndarray:
    """One integer per row that compares as these non-negative columns do, first column first."""
    key, *others = columns
    for column in others:
        width = int(column.max(initial=0)) + 1
        if (int(key.max(initial=0)) + 1) * width >= 2**63:
            key = np.unique(key, return_inverse=True)[1]
        key = key * width + column
    return key


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """The stable ``argsort`` of non-negative integers.

    Sorting values is several times faster than sorting indexes, so each key carries its place in
    its low bits. A key too wide for that is sorted in several digits, lowest first.
    """
    place_bits = len(keys).bit_length()
    order = np.arange(len(keys))
    places = np.arange(len(keys), dtype=np.uint64)
    for shift in range(0, int(keys.max(initial=0)).bit_length(), 64 - place_bits):
        tagged = keys.take(order).astype(np.uint64) >> shift << place_bits | places
        tagged.sort()
        order = order.take(tagged.view(np.int64) & (1 << place_bits) - 1)
    return order


def distinct_rows(columns: Sequence[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """The distinct rows of non-negative columns in sorted order, and how often each occurs."""
    bits = max(int(column.max(initial=1)).bit_length() for column in columns)
    if bits * len(columns) > 63:
        _, firsts, counts = np.unique(
            sort_key(columns), return_index=True, return_counts=True
        )
        return [column[firsts] for column in columns], counts
    shifts = range(bits * (len(columns) - 1), -1, -bits)
    rows = np.sort(sum(column << shift for column, shift in zip(columns, shifts)))
    starts, counts = runs(rows)
    distinct = rows[starts]
    return [distinct >> shift & (1 << bits) - 1 for shift in shifts], counts


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to ``limit`` at most, or that hold a single item."""
    bounds = offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Each index's smallest connected index, once ``left`` is linked with ``right`` as well."""
    roots = roots.copy()
    while (apart := roots[left] != roots[right]).any():
        left = roots[left[apart]]
        right = roots[right[apart]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(jumped := roots[roots], roots):
            roots = jumped
    return roots


def whole(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """A column of a table or batch as one array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def byte_view(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column without nulls, and the offsets of its values in them."""
    values = whole(column.cast(pa.large_binary()))
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, index, data = values.buffers()
    bounds = np.frombuffer(index, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_column(data: np.ndarray | bytes, bounds: np.ndarray) -> pa.Array:
    """The binary column that ``byte_view`` would take apart into these."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def list_column(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.Array:
    """Consecutive parts of ``values`` as a column of lists."""
    return pa.ListArray.from_arrays(offsets(sizes).astype(np.int32), values)


def column_to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    values = whole(column).flatten().to_numpy()
    return values.reshape(len(column), len(values) // max(len(column), 1))


def matrix_to_column(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as a column of lists."""
    return list_column(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))
