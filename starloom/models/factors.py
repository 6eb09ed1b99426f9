"""Estimate multiplicative failure rate factors for each platform, device and place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

from starloom.functions.faults import all_not_null
from starloom.functions.measures import sums
from starloom.operators.joins import join_lookup, union_all
from starloom.schema import DEVICE, FAILURES, PLACE, PLATFORM, SUCCESSES, Dimension
from starloom.sources.scratch import materialize, work_folder

_PAIR_KEY = (PLATFORM.primary_key, DEVICE.primary_key)
_CELL_KEY = (*_PAIR_KEY, PLACE.primary_key)


def fit_failure_factors(facts: DataFrame, num_passes: int = 10) -> DataFrame:
    """Fit one factor per dimension member using iterative proportional fitting.

    A fact's expected failures are the product of its attempts, the overall failure rate, and its
    platform, device and place factors. Each pass rescales the platform, device and place factors
    in that order so that every member's expected failures match its observed failures.

    Platform and device factors depend on places only through one weight per (platform, device)
    pair, and place factors can be derived from the other two. Each pass is therefore a single scan
    of cells that stay partitioned by place, and the only state between passes is the small table
    of pairs.
    """
    if num_passes < 1:
        raise ValueError("at least one pass is needed")
    spark = facts.sparkSession
    # AQE does not resize cached partitions, so derive the partition count from the input.
    num_partitions = max(
        facts.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism
    )
    successes = col(SUCCESSES)
    failures = col(FAILURES)
    cells = (
        facts.filter(all_not_null(*_CELL_KEY) & (successes >= 0) & (failures >= 0))
        .groupBy(*_CELL_KEY)
        .agg(
            F.sum(successes + failures).alias("attempts"),
            F.sum(failures).alias("failures"),
        )
        .repartition(num_partitions, PLACE.primary_key)
        .sortWithinPartitions(PLACE.primary_key)
        .persist()
    )
    try:
        base_rate = (
            cells.agg(try_divide(F.sum("failures"), F.sum("attempts"))).first()[0]
            or 0.0
        )
        with work_folder(spark) as work_dir:
            fitted = cells.withColumns(
                {d.name: lit(1.0) for d in (PLATFORM, DEVICE, PLACE)}
            )
            for _ in range(num_passes):
                pairs = materialize(_fit_pairs(fitted, base_rate), work_dir)
                fitted = _fit_places(cells, pairs, base_rate)
            sources = ((pairs, PLATFORM), (pairs, DEVICE), (fitted, PLACE))
            return materialize(
                union_all(_aggregate_by_member(*source) for source in sources)
            )
    finally:
        cells.unpersist()


def _fit_pairs(fitted: DataFrame, base_rate: float) -> DataFrame:
    """Update the platform and device factors. Each factor column is named after its dimension."""
    weight = F.sum(col("attempts") * col(PLACE.name)).alias("weight")
    expected = base_rate * col("weight") * col(PLATFORM.name) * col(DEVICE.name)
    return (
        fitted.groupBy(*_PAIR_KEY, PLATFORM.name, DEVICE.name)
        .agg(weight, *sums("attempts", "failures"))
        .withColumn(
            PLATFORM.name, col(PLATFORM.name) * _correction_ratio(PLATFORM, expected)
        )
        .withColumn(DEVICE.name, col(DEVICE.name) * _correction_ratio(DEVICE, expected))
    )


def _fit_places(cells: DataFrame, pairs: DataFrame, base_rate: float) -> DataFrame:
    """Recompute the place factors from scratch, since their previous values cancel out."""
    expected = base_rate * col("attempts") * col(PLATFORM.name) * col(DEVICE.name)
    factors = pairs.select(*_PAIR_KEY, PLATFORM.name, DEVICE.name)
    return join_lookup(cells, factors, _PAIR_KEY).withColumn(
        PLACE.name, _correction_ratio(PLACE, expected)
    )


def _correction_ratio(dimension: Dimension, expected: Column) -> Column:
    """Return each member's ratio of observed to expected failures, or 1 if none are expected."""
    window = Window.partitionBy(dimension.primary_key)
    ratio = try_divide(F.sum("failures").over(window), F.sum(expected).over(window))
    return coalesce(ratio, lit(1.0))


def _aggregate_by_member(df: DataFrame, dimension: Dimension) -> DataFrame:
    return df.groupBy(
        lit(dimension.name).alias("table_name"),
        col(dimension.primary_key).alias("member_id"),
    ).agg(*sums("attempts", "failures"), F.max(dimension.name).alias("factor"))
