"""Time-series reports computed from the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.queries.trial import read_log
from starloom.reports import streaks, trends


def year_quarter_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank (year, quarter) periods and include a year-over-year comparison."""
    return trends.year_quarter_ranking(read_log(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarter-over-quarter update status transitions of (place, platform, device) keys."""
    return trends.status_transitions(read_log(spark, data_dir))


def platform_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each platform's monthly share of attempts and its gained and retained places."""
    return trends.platform_share_trend(read_log(spark, data_dir))


def rolling_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling seven-day failure rate per platform and province."""
    return trends.rolling_failure_rate(read_log(spark, data_dir))


def outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive days on which most of a platform's attempts failed."""
    return trends.outage_episodes(read_log(spark, data_dir))


def device_os_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each device's operating system history, with validity periods."""
    return trends.device_os_history(read_log(spark, data_dir))


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find long streaks of failed retries, and whether they ended in a success."""
    return streaks.failure_streaks(read_log(spark, data_dir))


def retry_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each platform's retry success rate after one, two or more failures."""
    return streaks.retry_recovery(read_log(spark, data_dir))
