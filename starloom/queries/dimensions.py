"""Dimension maintenance. Each query returns the full updated table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, struct, when

from starloom.plans import dimension_updates
from starloom.plans.dimension_updates import DimensionUpdate
from starloom.queries.trial import read_log, create_store_with_tables
from starloom.schema import DEVICE, INCOMING_PLACES, PLACE, PLATFORM, TIME, Dimension
from starloom.sources.tables import TableFolder


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new places from the log into the place dimension, assigning surrogate keys."""
    return _extend_dimension(spark, data_dir, PLACE)


def dim_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new platforms from the log, each with the connection flag of its first row."""
    return _extend_dimension(spark, data_dir, PLATFORM)


def dim_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new devices from the log, each with the operating system of its first row."""
    return _extend_dimension(spark, data_dir, DEVICE)


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new dates from the log, each with its quarter."""
    return _extend_dimension(spark, data_dir, TIME)


def update_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming places only if none of their values appears anywhere in the dimension."""
    return _update_place_dimension(spark, data_dir, "cell")


def update_dimension_by_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming places that are missing from the dimension, comparing whole rows."""
    return _update_place_dimension(spark, data_dir, "row")


def update_dimension_by_pk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming places whose caller-supplied primary keys are not yet in the dimension."""
    store = create_store_with_tables(spark, data_dir, [PLACE])
    incoming = TableFolder(spark, data_dir)[INCOMING_PLACES.name]
    key = PLACE.primary_key
    update = dimension_updates.update_dimension_by_key(store, PLACE.name, incoming, key)
    return _mark_added(update, key).select(*PLACE.columns, "is_new")


def _extend_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    store = create_store_with_tables(spark, data_dir, [dimension])
    update = dimension_updates.extend_from_log(
        store, dimension, read_log(spark, data_dir)
    )
    key = dimension.primary_key
    first_seq = col("added.seq").alias("first_seq")
    return _mark_added(update, key).select(
        key, "stored_id", first_seq, *dimension.values
    )


def _update_place_dimension(
    spark: SparkSession, data_dir: str, match: dimension_updates.Match
) -> DataFrame:
    store = create_store_with_tables(spark, data_dir, [PLACE])
    incoming = TableFolder(spark, data_dir)[INCOMING_PLACES.name]
    key = PLACE.primary_key
    update = dimension_updates.update_dimension(store, PLACE.name, incoming, key, match)
    return _mark_added(update, key).select(key, "stored_id", *PLACE.values)


def _mark_added(update: DimensionUpdate, key: str) -> DataFrame:
    """Return the updated table with an ``is_new`` flag and, for existing rows, ``stored_id``."""
    added = update.added.select(key, struct("*").alias("added"))
    is_new = isnotnull("added")
    audit_columns = {"is_new": is_new, "stored_id": when(~is_new, col(key))}
    return update.table.join(added, key, "left").withColumns(audit_columns)
