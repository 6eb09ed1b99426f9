"""Reporting queries over the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from starloom.plans import views
from starloom.queries.trial import create_store_with_tables
from starloom.reports import overlap, status, warehouse
from starloom.schema import GRAIN, STAR
from starloom.sources.tables import TableFolder


def quarter_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank quarters by total connection attempts in the warehouse."""
    return warehouse.quarter_ranking(TableFolder(spark, data_dir))


def successes_by_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum successful connections per operating system."""
    return warehouse.successes_by_os(TableFolder(spark, data_dir))


def failures_by_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum failed attempts per operating system."""
    return warehouse.failures_by_os(TableFolder(spark, data_dir))


def connection_status_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize attempts and update status per grain, and return the view sorted by device."""
    view = views.store_status_view(create_store_with_tables(spark, data_dir, STAR))
    # Secondary sort keys reduce skew by spreading a dominant device type across tasks.
    return view.orderBy(asc_nulls_last("tipo_dispositivo"), *GRAIN)


def top_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five platforms by attempts from the materialized status view."""
    return status.top_platforms(
        views.store_status_view(create_store_with_tables(spark, data_dir, STAR))
    )


def export_flat_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the facts and their dimension attributes as a denormalized table for analysts."""
    return views.export_flat_star(create_store_with_tables(spark, data_dir, STAR))


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up successes and failures to city, province and grand totals."""
    return warehouse.geography_rollup(TableFolder(spark, data_dir))


def platform_os_quarter_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum measures and count distinct places by platform, OS and quarter, with all subtotals."""
    return warehouse.platform_os_quarter_cube(TableFolder(spark, data_dir))


def top_platforms_per_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five platforms by attempts for each place."""
    return warehouse.top_platforms_per_place(TableFolder(spark, data_dir))


def outdated_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the status view by device type to show which types most need an update."""
    return status.outdated_devices(status.status_view(TableFolder(spark, data_dir)))


def status_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the status view rows that would be up to date under alternative thresholds."""
    return status.threshold_sweep(TableFolder(spark, data_dir))


def platform_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Jaccard similarity of platform pairs based on the places they are used in."""
    return overlap.platform_overlap(TableFolder(spark, data_dir))
