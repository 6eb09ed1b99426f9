"""Best-fit packing of documents into sequences of several allowed lengths.

Implements variable-sized bin packing, following Friesen and Langston (SIAM J. Comput. 1986). Pieces
are placed longest first, each into the open sequence, of any length, with the tightest fit. If none
has space, a new one is opened with the length that fits the piece at the lowest cost per token.
Finally, each sequence is shrunk to the cheapest length that fits its contents.

Pieces are hash-partitioned into shards of bounded size, which are packed independently. Each shard
has the corpus's length distribution, so sharding wastes about one sequence per shard.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from starloom.llm.frames import settle, total
from starloom.sources.scratch import work_folder

_COPIES_PER_ROW = 1 << 12
_PLACEMENT_SCHEMA = (
    "doc_id long, copy long, doc_offset long, n_tokens long,"
    " sequence_id long, sequence_offset long, capacity long"
)


def training_costs(
    lengths: Iterable[int] = (512, 1024, 2048, 4096, 8192),
    overhead: float = 128,
    model_width: int = 4096,
) -> dict[int, float]:
    """Estimate the transformer cost of each sequence length, in dense-layer token equivalents.

    Attention adds ``length / (6 * model_width)`` per token, and each sequence has a fixed overhead.
    """
    return {
        length: overhead + length * (1 + length / (6 * model_width))
        for length in lengths
    }


def pack_documents(
    docs: DataFrame,
    length: Column,
    costs: Mapping[int, float] | None = None,
    pieces_per_shard: int = 8192,
) -> DataFrame:
    """Pack documents of ``length`` tokens into sequences whose lengths are the keys of ``costs``.

    Returns one row per piece: ``n_tokens`` tokens starting at ``doc_offset`` in document ``doc_id``
    are placed at ``sequence_offset`` in sequence ``sequence_id``, of size ``capacity``. A document
    is split only if it exceeds the maximum sequence length, and no tokens are dropped.

    Rows with a null id are packed too. Rows with the same id and length get a zero-based ``copy``
    index. A null or non-positive length produces no pieces. Other columns are ignored, ties are
    broken by id, and the result is independent of input order and partitioning.
    """
    costs = dict(training_costs() if costs is None else costs)
    if not costs or min(costs) < 1 or pieces_per_shard < 1:
        raise ValueError("sequence lengths and pieces_per_shard must be positive")
    doc_lengths = docs.select(
        col("doc_id").cast("long"), length.cast("long").alias("length")
    )
    with work_folder(docs.sparkSession) as work_dir:
        doc_lengths = settle(doc_lengths, work_dir).filter("length > 0")
        num_pieces = total(doc_lengths, ceil(col("length") / max(costs)))
        shard = pmod(
            xxhash64("doc_id", "copy", "doc_offset"), num_pieces // pieces_per_shard + 1
        )
        shards = (
            _split_into_pieces(doc_lengths, max(costs))
            .withColumn("shard", shard)
            .groupBy("shard")
        )
        return settle(
            shards.applyInArrow(
                lambda pieces: _pack_shard(pieces, costs), _PLACEMENT_SCHEMA
            )
        )


def pack_best_fit(
    sizes: list[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack in input order; return each piece's sequence and offset, and each sequence's length."""
    loads: list[int] = []
    open_sequences: list[tuple[int, int]] = []
    sequence_ids, starts = [], []
    remaining_tokens = sum(sizes)
    for size in sizes:
        best_fit_index = bisect_left(open_sequences, (size, 0))
        if best_fit_index < len(open_sequences):
            free_space, sequence_id = open_sequences.pop(best_fit_index)
        else:
            candidates = (length for length in sorted(costs) if length >= size)
            free_space = min(
                candidates,
                key=lambda length: costs[length] / min(length, remaining_tokens),
            )
            sequence_id = len(loads)
            loads.append(0)
        sequence_ids.append(sequence_id)
        starts.append(loads[sequence_id])
        loads[sequence_id] += size
        remaining_tokens -= size
        if free_space > size:
            insort(open_sequences, (free_space - size, sequence_id))
    lengths_by_cost = sorted(costs, key=lambda length: (costs[length], length))
    return (
        sequence_ids,
        starts,
        [next(n for n in lengths_by_cost if n >= load) for load in loads],
    )


def _split_into_pieces(doc_lengths: DataFrame, max_length: int) -> DataFrame:
    """Number duplicate rows, in two stages to avoid skew, and split documents that are too long."""
    copy_counts = doc_lengths.groupBy("doc_id", "length").count()
    first_copy = explode(sequence(lit(0), col("count") - 1, lit(_COPIES_PER_ROW)))
    copy_ranges = copy_counts.withColumn("first", first_copy).repartition(
        "doc_id", "length", "first"
    )
    last_copy = least(col("first") + _COPIES_PER_ROW, "count") - 1
    starts = sequence(lit(0), col("length") - 1, lit(max_length))
    pieces = copy_ranges.withColumn("copy", explode(sequence("first", last_copy)))
    pieces = pieces.withColumn("doc_offset", explode(starts))
    size = least(col("length") - col("doc_offset"), lit(max_length))
    return pieces.select("doc_id", "copy", "doc_offset", size.alias("n_tokens"))


def _pack_shard(pieces: pa.Table, costs: Mapping[int, float]) -> pa.Table:
    tie_breakers = [(name, "ascending") for name in ("copy", "doc_id", "doc_offset")]
    pieces = pieces.sort_by([("n_tokens", "descending"), *tie_breakers])
    sequence_ids, starts, capacities = map(
        np.array, pack_best_fit(pieces["n_tokens"].to_pylist(), costs)
    )
    return (
        pieces.drop_columns("shard")
        .append_column("sequence_id", [pieces["shard"].to_numpy() << 32 | sequence_ids])
        .append_column("sequence_offset", [starts])
        .append_column("capacity", [capacities[sequence_ids]])
    )
