"""Exact substring deduplication using suffix arrays.

A *window* is ``length`` consecutive bytes of a text. It is *repeated* if the same bytes also start
earlier: in a text with a smaller ``doc_id``, or at a lower offset in the same text.

1. Each window gets a key that depends only on its bytes: its minimum substring hash (its
   *anchor*). Adjacent windows usually share a key, and a run of them is a *segment*.
2. Keys are shuffled without the text. A segment whose key is unique in the corpus has no repeats.
3. The remaining candidate segments are deduplicated and their bytes shuffled by key, which
   co-locates equal windows. Each shard sorts its suffixes bucket by bucket (``suffix_sort``) and
   finds the first occurrence among adjacent suffixes with a common prefix of ``length`` bytes.
4. Every candidate window that is not a first occurrence is repeated.

Hashes are only used for partitioning. Duplicates are confirmed by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    desc,
    inline,
    sort_array,
    struct,
)

from starloom.llm.arrays import (
    byte_view,
    run_start_mask,
    splitmix64,
    offsets,
    concat_ranges,
    runs,
    assign_shards,
)
from starloom.llm.frames import (
    never_broadcast,
    deduplicate_by_id,
    settle,
    shard_count,
    total,
)
from starloom.llm.packets import PACKET_SCHEMA, partition_into_packets, unpack
from starloom.llm.suffix_sort import SuffixSorter
from starloom.llm.words import text_blocks, text_bytes
from starloom.sources.scratch import work_folder

_TEXT_BYTES_PER_KEY_SHARD = 24 << 20
_WINDOWS_PER_SORT_SHARD = 1 << 20
_SUFFIXES_PER_BUCKET = 1 << 17
_WINDOWS_PER_BATCH = 1 << 16
# An anchor is hot if it starts at least this many segments in this sample fraction of the texts.
_HOT_SIGHTINGS = 16
_PLANNING_SHARE = 1 / 128
_MOST_HOT_ANCHORS = 1 << 16
# Sentinel key for segments whose real key is already known to be non-unique.
_SHARED_KEY = 0
_KEY_MASK = np.uint64((1 << 35) - 1)
_RUN_SCHEMA = "doc_id long, start long, end long"
_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])


def find_repeated_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for each document that contains a repeated window.

    Spans are the maximal UTF-8 byte ranges covered by repeated windows, as ``start`` and exclusive
    ``end``, in order. Matches never cross documents, may overlap, and refer to the original input.
    Null text is treated as empty. Rows with a null ``doc_id`` are dropped, and duplicate ids are
    deduplicated by keeping the greatest text. Other columns are ignored.
    """
    return _compute_spans(
        deduplicate_by_id(docs.select("doc_id", "text"), "doc_id", "text"), length
    )


def remaining_bytes(docs: DataFrame, length: int = 100) -> DataFrame:
    """Return each document's ``doc_id``, ``n_bytes``, repeated ``spans`` and ``kept`` bytes."""
    docs = deduplicate_by_id(docs.select("doc_id", "text"), "doc_id", "text")
    spans = coalesce("spans", array())
    return docs.join(_compute_spans(docs, length), "doc_id", "left").select(
        "doc_id",
        F.length(text_bytes()).cast("long").alias("n_bytes"),
        spans.alias("spans"),
        _remove_spans(text_bytes(), spans, bytes).alias("kept"),
    )


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove repeated spans from ``text``, preserving all other columns.

    A partially covered character is removed entirely, so the text stays valid UTF-8. A text may
    become empty; null text stays null. Ids are handled as in ``find_repeated_spans``.
    """
    docs = deduplicate_by_id(docs, "doc_id", "text")
    repeats = _compute_spans(docs, length)
    deduplicated = _remove_spans(
        text_bytes(),
        repeats["spans"],
        lambda part: part.decode(errors="ignore").encode(),
    )
    joined = docs.join(repeats, docs["doc_id"] == repeats["doc_id"], "left")
    text = coalesce(deduplicated.cast("string"), docs["text"])
    return joined.withColumn("text", text).drop(repeats["doc_id"], repeats["spans"])


def _compute_spans(docs: DataFrame, length: int) -> DataFrame:
    if length < 1:
        raise ValueError("length must be positive")
    spark = docs.sparkSession
    texts = docs.select(col("doc_id").cast("long"), text_bytes())
    segmenter = _AnchorSegmenter(length, np.zeros(0, np.uint64))
    segmenter = replace(segmenter, hot=_find_hot_anchors(texts, segmenter))
    with work_folder(spark) as work_dir:
        num_shards = shard_count(
            spark, total(texts, F.length("text")), _TEXT_BYTES_PER_KEY_SHARD
        )
        candidates = settle(
            _collect_per_document(
                _find_candidate_runs(texts, segmenter, num_shards), "suspects"
            ),
            work_dir,
        )
        num_windows = total(
            candidates.select(inline("suspects")), col("end") - col("start")
        )
        num_shards = shard_count(spark, num_windows, _WINDOWS_PER_SORT_SHARD)
        candidate_docs = texts.join(never_broadcast(candidates), "doc_id")
        segments = settle(
            _deduplicate_segments(candidate_docs, segmenter, num_shards), work_dir
        )
        first_runs = segments.groupBy("shard").applyInArrow(
            lambda t: _find_first_occurrence_runs(t, length), _RUN_SCHEMA
        )
        doc_runs = candidates.join(
            _collect_per_document(first_runs, "firsts"), "doc_id", "left"
        )
        schema = "doc_id long, spans array<struct<start: long, end: long>>"
        spans = settle(
            doc_runs.mapInArrow(
                lambda batches: _compute_covered_spans(batches, length), schema
            )
        )
    return never_broadcast(spans)


@dataclass(frozen=True)
class _AnchorSegmenter:
    """Splits texts into segments of consecutive windows that share a key.

    A ``hot`` anchor, such as one in a line common to many texts, would cause skew by sending all
    its distinct contexts to one shard. Windows with a hot anchor are keyed by all their bytes.
    """

    length: int
    hot: np.ndarray

    def segments(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each segment's start window, exclusive end window and key, in batches."""
        split_points = np.union1d(bounds, bounds - self.length + 1)
        for offset in range(0, len(data) - self.length + 1, _WINDOWS_PER_BATCH):
            keys, key_at_end = self._keys(
                data[offset : offset + _WINDOWS_PER_BATCH + self.length - 1]
            )
            is_start = run_start_mask(keys)
            is_start[
                split_points[
                    slice(*np.searchsorted(split_points, [offset, offset + len(keys)]))
                ]
                - offset
            ] = True
            # A segment whose anchor recurs may repeat itself. Split it so its key is counted twice.
            recurrences = np.flatnonzero(key_at_end & ~is_start)
            is_start[
                recurrences[
                    run_start_mask(
                        np.searchsorted(np.flatnonzero(is_start), recurrences)
                    )
                ]
            ] = True
            starts = offset + np.flatnonzero(is_start)
            ends = np.append(starts[1:], offset + len(keys))
            in_bounds = (
                starts + self.length <= bounds[np.searchsorted(bounds, starts, "right")]
            )
            yield starts[in_bounds], ends[in_bounds], splitmix64(
                keys[starts[in_bounds] - offset]
            )

    def _keys(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's key, and whether the bytes hashed for it end at the window's end."""
        anchor_length = max(self.length // 3, 1)
        hashes = _widen_windows(data.astype(np.uint64), 1, anchor_length, _hash_pair)
        keys = _widen_windows(
            hashes,
            anchor_length,
            self.length,
            lambda left, right, _: np.minimum(left, right),
        )
        key_at_end = keys == hashes[self.length - anchor_length :]
        starts, sizes = runs(keys)
        lower, upper = (
            np.searchsorted(self.hot, splitmix64(keys[starts]), side)
            for side in ("left", "right")
        )
        is_hot = np.repeat(lower < upper, sizes)
        if is_hot.any():
            keys = np.where(
                is_hot,
                _widen_windows(hashes, anchor_length, self.length, _hash_pair),
                keys,
            )
        return keys, key_at_end | is_hot


def _widen_windows(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Extend a sliding-window aggregate from ``width`` to ``target_width`` bytes by doubling."""
    num_combined = 1
    while width < target_width:
        shift = min(num_combined, target_width - width)
        values = combine(values[:-shift], values[shift:], width)
        num_combined = num_combined + shift
        width = width + shift
    return values


def _hash_pair(left: np.ndarray, right: np.ndarray, seed: int) -> np.ndarray:
    inner_multiplier, outer_multiplier = splitmix64(
        np.array([seed, -seed])
    ) | np.uint64(1)
    hashes = left * inner_multiplier
    hashes += right
    hashes *= outer_multiplier
    return hashes


def _find_hot_anchors(texts: DataFrame, segmenter: _AnchorSegmenter) -> np.ndarray:
    """Return the most frequent anchors in a sample. They affect shard balance, not results."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, keys in segmenter.segments(*byte_view(batch["text"])):
                yield pa.record_batch({"key": keys.view(np.int64)})

    grouped = (
        texts.sample(_PLANNING_SHARE, seed=0)
        .mapInArrow(extract_anchors, "key long")
        .groupBy("key")
    )
    hot_anchors = grouped.count().filter(col("count") >= _HOT_SIGHTINGS)
    top_anchors = hot_anchors.orderBy(desc("count")).limit(_MOST_HOT_ANCHORS)
    return np.sort(top_anchors.toArrow()["key"].to_numpy().view(np.uint64))


def _find_candidate_runs(
    texts: DataFrame, segmenter: _AnchorSegmenter, num_shards: int
) -> DataFrame:
    """Return the runs of windows whose key is not unique in the corpus."""

    def emit_key_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            data, bounds = byte_view(block["text"])
            if len(data) < segmenter.length:
                continue
            starts, ends, keys = map(
                np.concatenate, zip(*segmenter.segments(data, bounds))
            )
            doc_indices = np.searchsorted(bounds, starts, "right") - 1
            short_keys = (keys & _KEY_MASK).view(np.int64)
            doc_ids = block["doc_id"].to_numpy()[doc_indices]
            rows = np.column_stack(
                [short_keys, doc_ids, starts - bounds[doc_indices], ends - starts]
            )
            # Emit a key that repeats within the block only once, with an empty window range.
            _, first_indices, inverse, counts = np.unique_all(keys)
            shared_runs = _merge_runs(rows[counts[inverse] > 1, 1:])
            rows[first_indices[counts > 1], 1:] = 0
            rows = np.vstack(
                [rows[first_indices], np.insert(shared_runs, 0, _SHARED_KEY, axis=1)]
            )
            shard_keys = np.append(
                keys[first_indices],
                splitmix64(
                    splitmix64(shared_runs[:, 0]).view(np.int64) + shared_runs[:, 1]
                ),
            )
            yield partition_into_packets(assign_shards(shard_keys, num_shards), rows)

    def select_candidates(shard: pa.Table) -> pa.Table:
        rows = unpack(shard["payload"], 4)
        _, inverse, counts = np.unique(
            rows[:, 0], return_inverse=True, return_counts=True
        )
        is_candidate = (counts[inverse] > 1) | (rows[:, 0] == _SHARED_KEY)
        return _run_table(rows[is_candidate & (rows[:, 3] > 0), 1:])

    return (
        texts.mapInArrow(emit_key_packets, PACKET_SCHEMA)
        .groupBy("shard")
        .applyInArrow(select_candidates, _RUN_SCHEMA)
    )


def _deduplicate_segments(
    candidate_docs: DataFrame, segmenter: _AnchorSegmenter, num_shards: int
) -> DataFrame:
    """Return each distinct candidate ``segment`` with its ``shard`` and first occurrence."""

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            block = block.sort_by("doc_id")
            data, bounds = byte_view(block["text"])
            doc_indices, starts, sizes = _merge_runs(_flatten_runs(block["suspects"])).T
            sizes = sizes + segmenter.length - 1
            run_bytes = b"".join(
                data[offset : offset + size]
                for offset, size in zip(bounds[doc_indices] + starts, sizes)
            )
            doc_ids, bounds = block["doc_id"].to_numpy()[doc_indices], offsets(sizes)
            for segment_starts, segment_ends, keys in segmenter.segments(
                np.frombuffer(run_bytes, np.uint8), bounds
            ):
                first_seen: dict[bytes, int] = {}
                for index, (start, end) in enumerate(
                    zip(segment_starts.tolist(), segment_ends.tolist())
                ):
                    first_seen.setdefault(
                        run_bytes[start : end + segmenter.length - 1], index
                    )
                first_indices = np.fromiter(first_seen.values(), np.int64)
                run_indices = (
                    np.searchsorted(bounds, segment_starts[first_indices], "right") - 1
                )
                yield pa.record_batch(
                    {
                        "shard": assign_shards(keys[first_indices], num_shards),
                        "segment": pa.array(first_seen.keys(), pa.binary()),
                        "doc_id": doc_ids[run_indices],
                        "start": starts[run_indices]
                        + segment_starts[first_indices]
                        - bounds[run_indices],
                    }
                )

    segments = candidate_docs.mapInArrow(
        extract_segments, "shard long, segment binary, doc_id long, start long"
    )
    first_occurrence = F.min(struct("doc_id", "start")).alias("first")
    return (
        segments.groupBy("segment", "shard")
        .agg(first_occurrence)
        .select("shard", "segment", "first.*")
    )


def _find_first_occurrence_runs(shard: pa.Table, length: int) -> pa.Table:
    """Return the runs of windows in a shard that are the first occurrence of their bytes."""
    # Sort so that offsets in the shard's text follow corpus order.
    shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    text, bounds = byte_view(shard["segment"])
    positions = concat_ranges(bounds[:-1], np.diff(bounds) - length + 1)
    windows = sliding_window_view(text, length)
    first_chunks, carry = [], positions[:0]
    for bucket in SuffixSorter(text).buckets(positions, _SUFFIXES_PER_BUCKET):
        # Carry over the last group of equal windows, which may continue in the next bucket.
        suffixes = np.append(carry, bucket)
        group_starts, _ = runs(windows[suffixes].view(f"S{length}").ravel())
        min_positions = np.minimum.reduceat(suffixes, group_starts)
        first_chunks.append(min_positions[:-1])
        carry = min_positions[-1:]
    first_positions = np.sort(np.concatenate([*first_chunks, carry]))
    segment_indices = np.searchsorted(bounds, first_positions, "right") - 1
    starts = (
        shard["start"].to_numpy()[segment_indices]
        + first_positions
        - bounds[segment_indices]
    )
    rows = np.column_stack(
        [shard["doc_id"].to_numpy()[segment_indices], starts, np.ones_like(starts)]
    )
    return _run_table(_merge_runs(rows))


def _compute_covered_spans(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield per-document byte spans covered by candidate windows that are not first occurrences."""
    for batch in batches:
        doc_indices, starts, sizes = np.vstack(
            [_flatten_runs(batch[name]) for name in ("suspects", "firsts")]
        ).T
        stride = int((starts + sizes).max(initial=0)) + length + 1
        starts = starts + doc_indices * stride
        # First-occurrence runs lie within candidate runs, so endpoints that occur twice cancel out.
        endpoints, counts = np.unique(
            np.append(starts, starts + sizes), return_counts=True
        )
        starts, ends = endpoints[counts % 2 == 1].reshape(-1, 2).T + [[0], [length - 1]]
        is_new_span = starts > np.append(-1, ends)[:-1]
        doc_indices, starts = np.divmod(starts[is_new_span], stride)
        spans = pa.StructArray.from_arrays(
            [starts, ends[np.roll(is_new_span, -1)] % stride], type=_SPAN_TYPE
        )
        list_starts, _ = runs(doc_indices)
        span_lists = pa.ListArray.from_arrays(
            np.append(list_starts, len(doc_indices)), spans
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices[list_starts]),
                "spans": span_lists,
            }
        )


def _collect_per_document(window_runs: DataFrame, output_column: str) -> DataFrame:
    sorted_runs = sort_array(collect_list(struct("start", "end")))
    return (
        window_runs.repartition("doc_id")
        .groupBy("doc_id")
        .agg(sorted_runs.alias(output_column))
    )


def _flatten_runs(run_lists: pa.ListArray) -> np.ndarray:
    """Flatten lists of runs into (list index, start, size) rows."""
    starts, ends = (field.to_numpy() for field in run_lists.flatten().flatten())
    return np.column_stack(
        [run_lists.value_parent_indices().to_numpy(), starts, ends - starts]
    )


def _merge_runs(rows: np.ndarray) -> np.ndarray:
    """Merge contiguous runs in sorted (document, start, size) rows."""
    doc_keys, starts, sizes = rows.T
    group_starts = np.flatnonzero(
        run_start_mask(doc_keys) | (starts != np.roll(starts + sizes, 1))
    )
    return np.column_stack(
        [
            doc_keys[group_starts],
            starts[group_starts],
            np.add.reduceat(sizes, group_starts),
        ]
    )


def _run_table(rows: np.ndarray) -> pa.Table:
    doc_ids, starts, sizes = rows.T
    return pa.table({"doc_id": doc_ids, "start": starts, "end": starts + sizes})


def _remove_spans(
    text: Column, spans: Column, sanitize: Callable[[bytes], bytes]
) -> Column:
    """Remove the spans and apply ``sanitize`` to each remaining part; null if ``spans`` is null."""

    def remove_from_text(content: bytes, doc_spans: list[dict] | None) -> bytes | None:
        if doc_spans is None:
            return None
        starts = [0, *(span["end"] for span in doc_spans)]
        ends = [*(span["start"] for span in doc_spans), len(content)]
        return b"".join(
            sanitize(content[start:end]) for start, end in zip(starts, ends)
        )

    @arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(remove_from_text, (t.as_py() for t in texts), span_lists.to_pylist()),
            pa.binary(),
        )

    return remove_spans_udf(text, spans)
