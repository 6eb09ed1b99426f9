"""Global row numbering and range bucketing without moving a table into a single partition."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate
from math import inf
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from starloom.errors import IntegrityError
from starloom.session import get_shuffle_partitions
from starloom.sources.scratch import materialize

# `monotonically_increasing_id` stores the row's index within its partition in this many low bits.
_ROW_BITS = 33
_MAX_ID = 2**63 - 1
_TAG = "_tag"

# The column that tells `number_sequences` which sequence a row belongs to.
SEQUENCE = "_sequence"


class NumberedRows(NamedTuple):
    """Numbered rows and the ``last`` number allocated."""

    rows: DataFrame
    last: int


def number_rows(
    df: DataFrame,
    output_col: str,
    after: int = 0,
    order_by: Sequence[str] = (),
    work: str | None = None,
) -> DataFrame:
    """Add consecutive row numbers starting at ``after + 1``, ordered by ``order_by`` if given.

    Each partition counts its own rows, and only the partition sizes are collected. The rows are
    materialized under ``work``, so their numbers are stable across recomputation.
    """
    with_sequence = df.withColumn(SEQUENCE, lit(output_col))
    return number_sequences(with_sequence, {output_col: after}, order_by, work)[
        output_col
    ].rows


def number_sequences(
    df: DataFrame,
    after: Mapping[str, int],
    order_by: Sequence[str] = (),
    work: str | None = None,
) -> dict[str, NumberedRows]:
    """Number several sequences in one pass. ``after`` maps each name to its last used number."""
    if order_by:
        df = df.repartitionByRange(SEQUENCE, *order_by)
    if order_by or len(after) > 1:
        df = df.sortWithinPartitions(SEQUENCE, *order_by)
    tagged = materialize(df.withColumn(_TAG, monotonically_increasing_id()), work)
    partition = shiftright(_TAG, _ROW_BITS).cast("int")
    row_index = col(_TAG).bitwiseAND(2**_ROW_BITS - 1)
    stats = (
        tagged.groupBy(SEQUENCE, partition)
        .agg(F.min(row_index), F.count("*"))
        .collect()
    )
    numbered = {}
    for name, last_id in after.items():
        offsets = {}
        for _, partition_id, first_index, count in sorted(
            row for row in stats if row[0] == name
        ):
            offsets[partition_id] = last_id + 1 - first_index
            last_id += count
        if last_id > _MAX_ID:
            raise IntegrityError(
                f"no unused values of {name} are left above {after[name]}"
            )
        offset = _literal_at(
            (offsets.get(i, 0) for i in range(max(offsets, default=0) + 1)), partition
        )
        sequence_rows = tagged.filter(col(SEQUENCE) == name).withColumn(
            name, row_index + offset
        )
        numbered[name] = NumberedRows(sequence_rows.drop(SEQUENCE, _TAG), last_id)
    return numbered


def with_range_bucket(
    df: DataFrame, column: str, output_col: str, population: DataFrame | None = None
) -> DataFrame:
    """Add the quantile bucket index of ``column``, with buckets in ascending order of value.

    There is one bucket per shuffle partition, and each holds about the same share of
    ``population``. This defaults to ``df``; pass a superset if that is cheaper to scan.
    """
    num_buckets = max(2, get_shuffle_partitions(df.sparkSession))
    probabilities = [index / num_buckets for index in range(1, num_buckets)]
    quantile_source = df if population is None else population
    bounds = quantile_source.approxQuantile(
        column, probabilities, 0.25 / num_buckets
    ) or [0.0]
    splits = [-inf, *sorted(set(bounds)), inf]
    bucketed = Bucketizer(
        splits=splits, inputCol=column, outputCol=output_col
    ).transform(df)
    return bucketed.withColumn(output_col, col(output_col).cast("int"))


def bitmap_word_index(column: str) -> Column:
    """Return the index of the 64-bit bitmap word that holds an integer's bit."""
    return shiftright(column, 6).alias("word")


def bitmap_word_agg(column: str) -> Column:
    """Aggregate integers that share a word index into a 64-bit word with their bits set."""
    return bit_or(
        call_function("shiftleft", lit(1).cast("long"), _bit_offset(column))
    ).alias("bits")


def build_position_index(bitmap: DataFrame, work: str | None = None) -> DataFrame:
    """Add a ``before`` column to the bitmap with the number of set bits in all preceding words.

    Numbering a whole log to find the positions of a few rows would need a global sort. A bitmap
    of its ordering column is up to 64 times smaller, and is built before any shuffle.
    """
    bucketed = with_range_bucket(bitmap, "word", "range")
    bit_count = F.bit_count("bits")
    bucket_sizes = dict(bucketed.groupBy("range").agg(F.sum(bit_count)).collect())
    local_offset = (
        F.sum(bit_count).over(Window.partitionBy("range").orderBy("word")) - bit_count
    )
    global_offset = _partition_offset(col("range"), bucket_sizes) + local_offset
    return materialize(
        bucketed.select("word", "bits", global_offset.alias("before")), work
    )


def with_position(
    df: DataFrame, column: str, index: DataFrame, output_col: str
) -> DataFrame:
    """Add the 1-based position of ``column`` among the indexed values, which must include it."""
    rank_in_word = F.bit_count(
        call_function("shiftleft", col("bits"), 63 - _bit_offset(column))
    )
    joined = df.select("*", bitmap_word_index(column)).join(index, "word")
    return joined.select(*df.columns, (col("before") + rank_in_word).alias(output_col))


def _bit_offset(column: str) -> Column:
    return col(column).bitwiseAND(63).cast("int")


def _partition_offset(partition_id: Column, sizes: Mapping[int, int]) -> Column:
    """Return the total size of the partitions that precede ``partition_id``."""
    ordered_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0)))
    return _literal_at(accumulate(ordered_sizes, initial=0), partition_id)


def _literal_at(numbers: Iterable[int], index: Column) -> Column:
    literals = ", ".join(f"{number}L" for number in numbers)
    return get(expr(f"array({literals})"), index)
