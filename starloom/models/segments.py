"""Cluster places into segments with a similar platform mix."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, greatest, lit, struct

from starloom.functions.measures import sums
from starloom.operators.attempts import filter_countable
from starloom.operators.joins import join_lookup
from starloom.operators.vectors import index_categories, sparse_vector
from starloom.schema import PLACE
from starloom.sources.scratch import materialize, work_folder

_PLACE_KEY = list(PLACE.natural_key)
_PLATFORM_COLUMN = "nombre_plataforma"


def place_segments(
    log: DataFrame, segments: int = 6, min_attempts: int = 20, seed: int = 1
) -> DataFrame:
    """Segment places with at least ``min_attempts`` attempts using k-means on platform shares.

    Each platform is a separate feature. ``distance`` is the squared Euclidean distance from the
    place's share vector to its segment centroid.
    """
    attempts = F.sum("count").over(Window.partitionBy(*_PLACE_KEY))
    shares = (
        filter_countable(log)
        .groupBy(*_PLACE_KEY, _PLATFORM_COLUMN)
        .count()
        .withColumn("attempts", attempts)
        .filter(col("attempts") >= min_attempts)
        .select(
            *_PLACE_KEY,
            "attempts",
            _PLATFORM_COLUMN,
            (col("count") / col("attempts")).alias("share"),
        )
    )
    with work_folder(log.sparkSession) as work_dir:
        shares = materialize(shares, work_dir)
        assignments = _assign_segments(shares, segments, seed, work_dir)
        return _with_centroid_distances(
            materialize(shares.join(assignments, _PLACE_KEY))
        )


def _assign_segments(
    shares: DataFrame, num_segments: int, seed: int, work_dir: str
) -> DataFrame:
    platforms = index_categories(shares, _PLATFORM_COLUMN, work_dir)
    num_features = platforms.count()
    if num_features == 0:
        return shares.select(*_PLACE_KEY, lit(0).alias("segment"))

    entries = collect_list(struct("index", col("share").alias("value")))
    per_place = join_lookup(shares, platforms, [_PLATFORM_COLUMN]).groupBy(*_PLACE_KEY)
    features = per_place.agg(sparse_vector(num_features, entries).alias("features"))
    vectors = materialize(features.sortWithinPartitions(*_PLACE_KEY), work_dir)
    # The block solver fails when there are fewer distinct vectors than segments.
    k_means = KMeans(
        k=num_segments, seed=seed, maxIter=50, solver="row", predictionCol="segment"
    )
    return k_means.fit(vectors).transform(vectors).select(*_PLACE_KEY, "segment")


def _with_centroid_distances(shares: DataFrame) -> DataFrame:
    """Compute each place's squared distance to its segment centroid.

    Absent platforms need no rows: they contribute the remainder of the centroid's squared norm.
    """
    segment_window = Window.partitionBy("segment")
    share, mean = col("share"), col("mean")
    # Each place's shares sum to 1, so a segment's total share equals its number of places.
    centroids = (
        shares.groupBy("segment", _PLATFORM_COLUMN)
        .agg(*sums("share"))
        .select(
            "segment",
            _PLATFORM_COLUMN,
            (share / F.sum(share).over(segment_window)).alias("mean"),
        )
        .withColumn("length", F.sum(mean**2).over(segment_window))
    )
    absent_platform_term = greatest(F.max("length") - F.sum(mean**2), lit(0.0))
    return (
        join_lookup(shares, centroids, ["segment", _PLATFORM_COLUMN])
        .groupBy(*_PLACE_KEY, "attempts", "segment")
        .agg((F.sum((share - mean) ** 2) + absent_platform_term).alias("distance"))
    )
