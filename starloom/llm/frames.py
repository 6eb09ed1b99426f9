"""DataFrame helpers shared by the operators in this package."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)

from starloom.operators.joins import join_lookup
from starloom.session import settings, get_shuffle_partitions
from starloom.sources.scratch import materialize

_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Rows can be several megabytes, so the writer must check the page size from the first row.
    "parquet.page.size.row.check.min": "1",
}

TILE_COLUMNS = ("tile_row", "tile_column")


def settle(df: DataFrame, work_dir: str | None = None) -> DataFrame:
    """Materialize a DataFrame to shared storage and let Spark clean up upstream shuffle files."""
    with settings(df.sparkSession, _MATERIALIZE_CONF):
        return materialize(df, work_dir)


def never_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a side that grows with the corpus, so the plan is stable at any scale."""
    return df.hint("merge")


def shard_count(spark: SparkSession, num_items: int, max_per_shard: int) -> int:
    """Return enough shards to stay within ``max_per_shard`` items each and fully use the cluster."""
    return max(get_shuffle_partitions(spark), -(-num_items // max_per_shard))


def total(df: DataFrame, column: Column | str) -> int:
    """Return the sum of ``column``, or 0 if the DataFrame is empty."""
    return df.agg(F.sum(column)).first()[0] or 0


def deduplicate_by_id(df: DataFrame, id_column: str, order_column: str) -> DataFrame:
    """Return one row per id.

    Rows with a null id are dropped. For duplicate ids, the row with the greatest ``order_column``
    is kept. If there are no duplicates, only the ids are shuffled.
    """
    df = df.filter(isnotnull(id_column))
    if df.groupBy(id_column).count().filter("count > 1").isEmpty():
        return df
    packed_df = df.select(col(id_column).alias("id"), struct("*").alias("row"))
    sort_key = struct(col("row")[order_column], to_json("row"))
    return (
        packed_df.groupBy("id")
        .agg(max_by("row", sort_key).alias("row"))
        .select("row.*")
    )


def bounded_sample(
    df: DataFrame, id_column: str, size: int, seed: int = 0
) -> DataFrame:
    """Deterministically sample about ``size`` rows by id (never more), or all if there are fewer."""
    sample_key = deterministic_uniform(lit(seed), col(id_column))
    return (
        df.filter(sample_key <= size / max(df.count(), 1))
        .orderBy(sample_key)
        .limit(size)
    )


def deterministic_uniform(*columns: Column) -> Column:
    """Hash the columns to a deterministic pseudo-random value in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / 2.0**52


def replicate_to_tiles(
    df: DataFrame,
    bucket_columns: Sequence[str],
    id_column: str,
    weight: Column,
    work_dir: str,
    in_core: Column | None = None,
) -> DataFrame:
    """Replicate each bucket's rows into tiles so that every pair of rows shares a tile.

    A bucket is split into chunks with a total ``weight`` of about 1. A tile (``TILE_COLUMNS``)
    pairs two chunks, or a chunk with itself, and ``chunk`` holds each row's assigned chunk. Most
    buckets fit in one tile, while a hot bucket becomes many tasks of bounded size. Two ``in_core``
    rows are not guaranteed to share a tile.
    """
    df = df.withColumn("in_core", lit(False) if in_core is None else in_core)
    bucket_weights_df = df.groupBy(*bucket_columns).agg(
        F.sum(when(col("in_core"), 0).otherwise(weight)).alias("loose"),
        F.sum(when(col("in_core"), weight).otherwise(0)).alias("core"),
    )
    hot_buckets_df = settle(
        bucket_weights_df.filter(col("loose") + col("core") > 1), work_dir
    )
    noncore_chunks = coalesce(ceil("loose"), lit(1))
    core_chunks = coalesce(ceil("core"), lit(0))
    in_core_chunk = col("in_core") & (core_chunks > 0)
    id_hash = xxhash64(id_column)
    replicated_df = join_lookup(df, hot_buckets_df, bucket_columns, "left").select(
        *df.drop("in_core").columns,
        when(in_core_chunk, noncore_chunks + pmod(id_hash, core_chunks))
        .otherwise(pmod(id_hash, noncore_chunks))
        .alias("chunk"),
        explode(
            sequence(
                lit(0),
                noncore_chunks + when(in_core_chunk, 0).otherwise(core_chunks) - 1,
            )
        ).alias("met"),
    )
    tile_coordinates = (least("chunk", "met"), greatest("chunk", "met"))
    return replicated_df.withColumns(dict(zip(TILE_COLUMNS, tile_coordinates))).drop(
        "met"
    )
