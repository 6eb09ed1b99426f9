"""Store token ids as packed binary matrices that can be memory-mapped for training.

Packing uses best-fit decreasing with a segment tree over remaining capacity, as in Ding et al.,
"Fewer Truncations Improve Language Modeling" (ICML 2024). Documents are split only if they exceed
the sequence length. Each piece is one *segment* of a sequence, and segments must not attend to
each other.

The output folder contains these ``.npy`` files for each shard:

- ``input_ids``: a (sequences, positions) matrix, padded with the end-of-text (EOT) id;
- ``position_resets``: a bit-packed mask of the same shape, set where a segment or padding starts;
- ``cu_seqlens``: 0 and the cumulative segment lengths of each sequence, concatenated.

The folder's ``index`` is a Parquet table with one row per sequence. It is written last, so its
presence marks the folder as complete.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, spark_partition_id

from starloom.llm.arrays import byte_view, list_column, matrix_to_column, offsets, runs
from starloom.llm.blobs import map_array, write_array
from starloom.llm.frames import total
from starloom.llm.tokenizer import Tokenizer
from starloom.llm.words import text_blocks, text_bytes
from starloom.session import get_shuffle_partitions
from starloom.sources.files import Files

_PIECE_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "doc_id": pa.int64(),
        "doc_offset": pa.int64(),
        "ids": pa.binary(),
    }
)
_INDEX_SCHEMA = (
    "shard long, row long, n_tokens int,"
    " cu_seqlens array<int>, doc_ids array<long>, doc_offsets array<long>"
)
_IDS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class TokenShard:
    """The memory-mapped arrays of one shard."""

    input_ids: np.ndarray
    position_resets: np.ndarray
    cu_seqlens: np.ndarray

    @classmethod
    def open(cls, folder: str, shard: int) -> TokenShard:
        """Memory-map a shard written by ``write_token_files``."""
        return cls(
            *(
                map_array(_shard_file_path(folder, shard, name))
                for name in cls.__annotations__
            )
        )

    def segment_bounds(self) -> list[np.ndarray]:
        """Split ``cu_seqlens`` into one array per sequence."""
        return np.split(self.cu_seqlens, np.flatnonzero(self.cu_seqlens == 0)[1:])

    def resets(self, rows: np.ndarray) -> np.ndarray:
        """Return a mask of the tokens where the position resets to 0 in the given sequences."""
        return np.unpackbits(
            self.position_resets[rows], 1, self.input_ids.shape[1]
        ).view(bool)

    def position_ids(self, rows: np.ndarray) -> np.ndarray:
        """Return each token's position within its segment for the given sequences."""
        positions = np.arange(self.input_ids.shape[1])
        return positions - np.maximum.accumulate(self.resets(rows) * positions, axis=1)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: Tokenizer,
    sequence_length: int = 2048,
    text_bytes_per_shard: int = 24 << 20,
) -> DataFrame:
    """Tokenize and pack each ``text``, untruncated, into a new ``folder`` and return the index.

    Each index row identifies a sequence by ``shard`` and ``row``. The sequence has ``n_tokens``
    ids, in segments bounded by ``cu_seqlens`` that start at ``doc_offsets`` within ``doc_ids``.

    All rows are packed, including duplicates and rows with a null id. Every document ends with the
    EOT id, so a null or empty text yields only that id. Other columns are ignored. Empty input
    produces an empty index. If rows are distinct, the files are independent of input order and
    partitioning.
    """
    if sequence_length < 1 or text_bytes_per_shard < 1:
        raise ValueError("sequence_length and text_bytes_per_shard must be positive")
    spark = docs.sparkSession
    folder = Files(spark).create_folder(folder)
    texts = docs.select(col("doc_id").cast("long"), text_bytes())
    num_shards = total(texts, length("text") + 1) // text_bytes_per_shard + 1
    padding = np.full(sequence_length, tokenizer.end_id, tokenizer.dtype)
    pieces = _tokenize_into_pieces(
        texts, tokenizer, sequence_length, num_shards
    ).groupBy("shard")
    index = pieces.applyInArrow(
        lambda shard: _write_shard(shard, folder, padding), _INDEX_SCHEMA
    )
    index.write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's index, which has one row per sequence and no token ids."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def read_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index and add each sequence's ``input_ids`` and ``position_resets`` offsets."""
    folder = Files(spark).qualify(folder)

    def load_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None
        for batch in batches:
            shard = shard or TokenShard.open(folder, batch["shard"][0].as_py())
            chunk_size = _IDS_PER_BATCH // shard.input_ids.shape[1] + 1
            for start in range(0, len(batch), chunk_size):
                chunk = batch.slice(start, chunk_size)
                rows = chunk["row"].to_numpy()
                resets = shard.resets(rows)
                ids = matrix_to_column(shard.input_ids[rows].astype(np.int32))
                indices = list_column(
                    np.nonzero(resets)[1].astype(np.int32), resets.sum(axis=1)
                )
                yield chunk.append_column("input_ids", ids).append_column(
                    "position_resets", indices
                )

    schema = f"{_INDEX_SCHEMA}, input_ids array<int>, position_resets array<int>"
    # The index is tiny relative to the token data, so without an explicit repartition Spark would
    # coalesce it into a few tasks.
    index = read_index(spark, folder).repartition(
        get_shuffle_partitions(spark), "shard"
    )
    return index.groupBy("shard").applyInArrow(load_tokens, schema)


class CapacitySegmentTree:
    """A max segment tree that indexes open sequences by remaining capacity."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = defaultdict(list)

    def add(self, sequence: int, remaining: int) -> None:
        """Insert a sequence with the given remaining capacity."""
        self._with_room[remaining].append(sequence)
        self._set(remaining, remaining)

    def take(self, size: int) -> tuple[int, int] | None:
        """Pop the best fit for ``size`` as (sequence, remaining capacity), or None if none fits."""
        if self._most[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most[2 * node] < size)
        remaining = node - self._leaves
        sequence = self._with_room[remaining].pop()
        if not self._with_room[remaining]:
            self._set(remaining, 0)
        return sequence, remaining

    def _set(self, remaining: int, value: int) -> None:
        node = self._leaves + remaining
        while node and self._most[node] != value:
            self._most[node] = value
            value = max(value, self._most[node ^ 1])
            node //= 2


def best_fit_placements(sizes: list[int], capacity: int) -> list[tuple[int, int]]:
    """Pack pieces in the given order using best fit and return each one's (sequence, offset)."""
    tree = CapacitySegmentTree(capacity)
    num_sequences = 0
    placements = []
    for size in sizes:
        sequence, remaining = tree.take(size) or (num_sequences, capacity)
        num_sequences += sequence == num_sequences
        placements.append((sequence, capacity - remaining))
        if remaining > size:
            tree.add(sequence, remaining - size)
    return placements


def _tokenize_into_pieces(
    texts: DataFrame, tokenizer: Tokenizer, seq_len: int, num_shards: int
) -> DataFrame:
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer.encoder()
        digest_counts = Counter()
        for block in text_blocks(batches):
            pieces = []
            for doc_id, text, partition in zip(
                *(column.to_pylist() for column in block.columns)
            ):
                digest = xxhash.xxh3_64_intdigest(text, doc_id or 0)
                # Salt duplicate rows to spread them across shards and avoid skew.
                salt = digest_counts[digest] and (digest_counts[digest], partition)
                digest_counts[digest] += 1
                ids = encode(text)
                for start in range(0, len(ids), seq_len):
                    shard = (
                        xxhash.xxh3_64_intdigest(f"{salt} {start}".encode(), digest)
                        % num_shards
                    )
                    pieces.append(
                        (shard, doc_id, start, ids[start : start + seq_len].tobytes())
                    )
            yield pa.record_batch(list(zip(*pieces)), _PIECE_SCHEMA)

    with_partition = texts.withColumn("partition", spark_partition_id())
    return with_partition.mapInArrow(
        tokenize, "shard long, doc_id long, doc_offset long, ids binary"
    )


def _write_shard(pieces: pa.Table, folder: str, padding: np.ndarray) -> pa.Table:
    """Pack the pieces of a shard, write its files, and return its index rows."""
    pieces = pieces.sort_by(
        [(name, "ascending") for name in ("doc_id", "doc_offset", "ids")]
    )
    data, bounds = byte_view(pieces["ids"])
    ids = data.view(padding.dtype)
    bounds = bounds // padding.itemsize
    sizes = np.diff(bounds)
    size_order = np.argsort(-sizes, kind="stable")
    placements = np.empty((len(sizes), 2), np.int64)
    placements[size_order] = best_fit_placements(
        sizes[size_order].tolist(), len(padding)
    )

    input_ids = np.tile(padding, (placements[:, 0].max() + 1, 1))
    for (row, offset), start, end in zip(placements, bounds, bounds[1:]):
        input_ids[row, offset : offset + end - start] = ids[start:end]
    order = np.lexsort(placements.T[::-1])
    rows = placements[order, 0]
    ends = (placements[:, 1] + sizes)[order].astype(np.int32)
    resets = np.zeros((len(input_ids), len(padding) + 1), bool)
    resets[:, 0] = resets[rows, ends] = True
    row_starts, segment_counts = runs(rows)
    output = TokenShard(
        input_ids, np.packbits(resets[:, :-1], axis=1), np.insert(ends, row_starts, 0)
    )
    shard = pieces["shard"][0].as_py()
    for name, array in vars(output).items():
        write_array(_shard_file_path(folder, shard, name), array)
    return pa.table(
        {
            "shard": np.full(len(input_ids), shard),
            "row": np.arange(len(input_ids)),
            "n_tokens": ends[offsets(segment_counts)[1:] - 1],
            "cu_seqlens": list_column(output.cu_seqlens, segment_counts + 1),
            "doc_ids": list_column(
                pieces["doc_id"].take(order).combine_chunks(), segment_counts
            ),
            "doc_offsets": list_column(
                pieces["doc_offset"].to_numpy()[order], segment_counts
            ),
        }
    )


def _shard_file_path(folder: str, shard: int, name: str) -> str:
    return f"{folder}/shard-{shard:07d}.{name}.npy"
