"""Data quality audits of the stored tables, the log and the delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.models import conflicts
from starloom.operators import constraints
from starloom.operators.joins import union_all
from starloom.quality import changes, log_audits, losses, places, replays
from starloom.queries.trial import read_log
from starloom.schema import (
    CSV_LINES,
    DEVICE,
    FACT,
    INCOMING_PLACES,
    PLACE,
    PLATFORM,
    STAGED,
    STAR,
)
from starloom.sources.tables import TableFolder


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate natural and fact keys, and primary key violations in the incoming places."""
    tables = TableFolder(spark, data_dir)
    duplicate_keys = [
        constraints.find_duplicate_keys(tables[table.name], table) for table in STAR
    ]
    pk_violations = constraints.find_primary_key_violations(
        tables[INCOMING_PLACES.name], INCOMING_PLACES
    )
    return union_all([*duplicate_keys, pk_violations]).drop("last_id")


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored and staged facts that reference a missing dimension member."""
    tables = TableFolder(spark, data_dir)
    return union_all(
        constraints.find_foreign_key_violations(tables[table.name], table, tables)
        for table in (FACT, STAGED)
    )


def check_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored and incoming names that exceed the warehouse's 255-character limit."""
    tables = TableFolder(spark, data_dir)
    return union_all(
        constraints.find_length_violations(tables[table.name], table)
        for table in (PLACE, PLATFORM, DEVICE, INCOMING_PLACES)
    )


def check_staged_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per extract whose names differ from the dimension members they reference."""
    tables = TableFolder(spark, data_dir)
    return changes.misnamed_rows(tables[STAGED.name], tables)


def unused_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dimension members that are not referenced by any fact."""
    return constraints.unused_members(TableFolder(spark, data_dir))


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the log's totals with the aggregated totals and break down the difference."""
    return losses.reconcile_totals(read_log(spark, data_dir))


def lost_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the failures missing from reports because their grain has no successes."""
    return losses.lost_failures(read_log(spark, data_dir))


def load_mode_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each load mode's result with the actual counts, loading one batch per delivery."""
    return losses.load_mode_difference(read_log(spark, data_dir))


def os_attribution_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the OS reported in the log with the OS stored in the device dimension."""
    devices = TableFolder(spark, data_dir)[DEVICE.name]
    return losses.os_attribution_gap(read_log(spark, data_dir), devices)


def profile_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw log's columns: nulls, distinct values, lengths and skew."""
    return log_audits.profile_log(read_log(spark, data_dir))


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each delivery for malformed, late and already delivered rows."""
    return log_audits.delivery_audit(read_log(spark, data_dir))


def delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how many months it takes for all of a month's attempts to be delivered."""
    return log_audits.delivery_lag(read_log(spark, data_dir))


def replayed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate CSV files that were resent under a different name."""
    return replays.find_replayed_files(TableFolder(spark, data_dir)[CSV_LINES.name])


def repair_missing_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the missing province of log rows that contain only a city."""
    stored_places = TableFolder(spark, data_dir)[PLACE.name]
    return places.repair_missing_province(read_log(spark, data_dir), stored_places)


def place_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster spelling variants of stored places, linked transitively by single-character edits."""
    return places.spelling_clusters(TableFolder(spark, data_dir)[PLACE.name])


def platform_os_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find platform and OS pairs that fail far more often than either factor alone predicts."""
    return conflicts.platform_os_conflicts(read_log(spark, data_dir))
