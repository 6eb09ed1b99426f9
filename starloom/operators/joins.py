"""Skew-aware joins that use broadcasting and key salting."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    isnull,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from starloom.operators.sizing import estimated_bytes
from starloom.schema import DIMENSIONS, Dimension
from starloom.session import get_shuffle_partitions
from starloom.sources.tables import Tables

# Hot key detection: the fraction of rows to sample, and a key's minimum count in that sample.
_SAMPLE_FRACTION = 1 / 64
_MIN_SAMPLE_COUNT = 16
# A stream cannot be sampled in advance, so every key gets this many salt buckets.
_STREAM_SALTS = 8
_SALT, _ORIGIN = "_salt", "_origin"


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def join_lookup(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a smaller lookup table: ``inner``, ``left``, ``left_semi`` or ``left_anti``.

    A lookup within the broadcast threshold is broadcast to avoid shuffling ``df``. Otherwise,
    ``df`` is sampled to detect hot keys. Only those keys are salted, each in proportion to its
    share of the rows, and only their lookup rows are replicated.
    """
    return join_lookups(df, [(lookup, join_keys)], how)


def join_lookups(
    df: DataFrame,
    lookups: Iterable[tuple[DataFrame, Sequence[str]]],
    how: str = "inner",
) -> DataFrame:
    """Join several ``(lookup, join_keys)`` pairs in turn, as described in ``join_lookup``.

    The salt is derived from a row's source partition id. This distributes identical rows and is
    deterministic across task retries.
    """
    joined = df
    for lookup, join_keys in lookups:
        if fits_broadcast(lookup):
            joined = joined.join(broadcast(lookup), list(join_keys), how)
            continue
        num_salts = salts_needed(
            df if set(join_keys) <= set(df.columns) else joined, join_keys
        )
        if num_salts is None:
            joined = joined.join(lookup, list(join_keys), how)
        else:
            if _ORIGIN not in joined.columns:
                joined = joined.withColumn(_ORIGIN, spark_partition_id())
            salted = joined.withColumn(_SALT, col(_ORIGIN) % num_salts)
            replicated = lookup.withColumn(
                _SALT, explode(sequence(lit(0), num_salts - 1))
            )
            joined = salted.join(replicated, [*join_keys, _SALT], how).drop(_SALT)
    return joined.drop(_ORIGIN)


def salts_needed(df: DataFrame, join_keys: Sequence[str]) -> Column | None:
    """Return the salt count per key (at most half a partition per salt), or None if not skewed."""
    if df.isStreaming:
        return lit(_STREAM_SALTS)
    max_salts = 2 * get_shuffle_partitions(df.sparkSession)
    key_hash = xxhash64(
        *(col(name).try_cast(df.schema[name].dataType) for name in join_keys)
    )
    sample = df.select(key_hash.alias("digest")).sample(_SAMPLE_FRACTION, seed=0)
    frequent = sample.rollup("digest").count().filter(col("count") >= _MIN_SAMPLE_COUNT)
    counts = dict(frequent.orderBy(desc("count")).limit(max_salts + 1).collect())
    total = counts.pop(None, 0)
    hot_keys = {
        h: ceil(n * max_salts / total)
        for h, n in counts.items()
        if n * max_salts > total
    }
    if not hot_keys:
        return None
    salt_counts = expr(
        "map({})".format(", ".join(f"{h}L, {n}" for h, n in hot_keys.items()))
    )
    return when(key_hash.isin(*hot_keys), salt_counts[key_hash]).otherwise(1)


def join_dimensions(
    facts: DataFrame,
    tables: Tables,
    dimensions: Sequence[Dimension] = DIMENSIONS,
    how: str = "inner",
) -> DataFrame:
    """Join each dimension on its primary key. An inner join drops null and unknown ids."""
    lookups = [
        (tables[dimension.name], [dimension.primary_key]) for dimension in dimensions
    ]
    return join_lookups(facts, lookups, how)


def exclude_stored_keys(
    df: DataFrame, stored: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Drop rows whose key exists in ``stored``. Expects ``df`` aggregated to one row per key.

    Uses an outer join because Catalyst may push an anti join below the aggregation, where it
    would shuffle every raw row by its key.
    """
    existing = stored.select(*join_keys).distinct().withColumn("_stored", lit(True))
    return (
        df.join(existing, list(join_keys), "left")
        .filter(isnull("_stored"))
        .select(*df.columns)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
