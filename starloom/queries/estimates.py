"""Approximate reports and statistical models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.models import factors, failure_risk, forecast, segments, spikes
from starloom.queries.trial import read_log
from starloom.reports import sketches
from starloom.schema import FACT
from starloom.sources.tables import TableFolder


def approx_platform_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct places per platform, by month and overall."""
    return sketches.platform_reach(read_log(spark, data_dir))


def approx_attempt_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of attempts per fact by platform, to evaluate the status thresholds."""
    return sketches.attempt_quantiles(TableFolder(spark, data_dir))


def approx_failure_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the place and platform pairs that account for the most failures."""
    return sketches.failure_hotspots(read_log(spark, data_dir))


def failure_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the multiplicative effect of each platform, device and place on the failure rate."""
    return factors.fit_failure_factors(TableFolder(spark, data_dir)[FACT.name])


def failure_model(
    spark: SparkSession, data_dir: str, split_day: date = date(2024, 7, 1)
) -> DataFrame:
    """Train a failure probability model on earlier attempts and score later ones."""
    return failure_risk.score_later_attempts(read_log(spark, data_dir), split_day)


def demand_forecast(
    spark: SparkSession, data_dir: str, first_day: date = date(2024, 12, 1)
) -> DataFrame:
    """Forecast each platform's daily attempts four weeks ahead."""
    return forecast.demand_forecast(read_log(spark, data_dir), first_day)


def place_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment places by their platform usage mix."""
    return segments.place_segments(read_log(spark, data_dir))


def explain_failure_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect failure spikes and identify the main traffic slices contributing to each."""
    return spikes.explain_failure_spikes(read_log(spark, data_dir))
