"""Compact serialization of integer rows for shuffles.

Some jobs shuffle several integers per word of the corpus. As Spark rows these would be many times
larger than the corpus, so each task emits one *packet* per shard: its rows for that shard, encoded
as varints with seven data bits per byte.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from starloom.llm.arrays import binary_column, byte_view, offsets, runs, stable_argsort

PACKET_SCHEMA = "shard long, payload binary"

# Values encoded or decoded per batch; small enough to fit in the CPU cache.
_BATCH_SIZE = 1 << 16


def build_packets(shards: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
    """Build one packet per shard from rows that are already sorted by shard."""
    starts, sizes = runs(shards)
    return pa.record_batch({"shard": shards[starts], "payload": pack(rows, sizes)})


def partition_into_packets(shards: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
    """Sort rows by shard, then encode them with ``build_packets``."""
    order = stable_argsort(shards)
    return build_packets(shards[order], rows.take(order, axis=0))


def pack(rows: np.ndarray, sizes: np.ndarray | None = None) -> pa.Array:
    """Encode one payload per group of ``sizes`` consecutive rows, or one in total by default."""
    values = rows.astype(np.int64, copy=False).ravel().view(np.uint64)
    chunks = [
        _encode_varints(values[start : start + _BATCH_SIZE])
        for start in range(0, len(values) + 1, _BATCH_SIZE)
    ]
    data, widths = map(np.concatenate, zip(*chunks))
    row_bytes = widths.reshape(rows.shape).sum(axis=1) if rows.ndim > 1 else widths
    group_bounds = [0, len(rows)] if sizes is None else offsets(sizes)
    return binary_column(data, offsets(row_bytes)[group_bounds])


def unpack(
    payloads: pa.Array | pa.ChunkedArray, num_columns: int | None = None
) -> np.ndarray:
    """Decode all payloads in order, reshaping to rows of ``num_columns`` integers if given."""
    data, _ = byte_view(payloads)
    values = np.flatnonzero(data < 128)
    previous = -1
    for start in range(0, len(values), _BATCH_SIZE):
        last_offsets = values[start : start + _BATCH_SIZE].copy()
        values[start : start + _BATCH_SIZE] = _decode_varints(
            data, last_offsets, np.diff(last_offsets, prepend=previous)
        )
        previous = last_offsets[-1]
    return values.reshape(-1, num_columns) if num_columns else values


def row_counts(payloads: pa.Array | pa.ChunkedArray, num_columns: int) -> np.ndarray:
    """Return the number of rows in each payload."""
    data, bounds = byte_view(payloads)
    return np.diff(np.searchsorted(np.flatnonzero(data < 128), bounds)) // num_columns


def _encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    widths = np.ones(len(values), np.int8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >= np.uint64(1 << shift)
    bounds = offsets(widths)
    data = np.empty(bounds[-1], np.uint8)
    positions = bounds[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        pending = np.flatnonzero(has_more)
        values = values[pending] >> np.uint64(7)
        positions = positions[pending] + 1
    return data, widths


def _decode_varints(
    data: np.ndarray, last_offsets: np.ndarray, widths: np.ndarray
) -> np.ndarray:
    values = data[last_offsets].astype(np.int64)
    for lookback in range(1, widths.max()):
        pending = np.flatnonzero(widths > lookback)
        values[pending] = (
            values[pending] << 7 | data[last_offsets[pending] - lookback] & 127
        )
    return values
