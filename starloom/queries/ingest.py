"""Ingest delivered files and prepare the log for loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.operators import attempts, dimensions
from starloom.plans import csv_intake, extract, resent
from starloom.queries.trial import (
    create_empty_store,
    read_log,
    restore_deliveries,
    create_store_with_tables,
)
from starloom.schema import COMBINATION, CSV_LINES, FACT_KEY, FLAG, STAR, TIME
from starloom.sources.tables import TableFolder

UNCOUNTABLE_ROWS = "uncountable_rows"


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read CSV files with different layouts into one table and report skipped input."""
    return csv_intake.scan_folder(
        create_empty_store(spark), restore_deliveries(spark, data_dir)
    )


def validate_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each CSV file before loading and report its first invalid record."""
    lines = TableFolder(spark, data_dir)[CSV_LINES.name]
    return csv_intake.validate_files(lines).drop("reason")


def normalize_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse well-formed log rows into typed rows with date parts, city and province."""
    normalized = attempts.normalize(read_log(spark, data_dir))
    return normalized.select(
        "seq", *TIME.values, *COMBINATION, "sistema_operativo", FLAG
    )


def quarantine_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine log rows that cannot be counted, with their rejection reason and raw values."""
    with create_empty_store(spark).publish() as draft:
        return draft.append(
            UNCOUNTABLE_ROWS, attempts.uncountable_rows(read_log(spark, data_dir))
        )


def drop_resent_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate row sequences resent by later deliveries and store the resulting log."""
    return resent.drop_resent_rows(create_empty_store(spark), read_log(spark, data_dir))


def grain_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successes and failures per grain, including the failure-only grains that loads skip."""
    return attempts.count_outcomes(read_log(spark, data_dir))


def resolve_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the four surrogate keys of each well-formed log row; unmatched keys are null."""
    normalized = attempts.normalize(read_log(spark, data_dir))
    return dimensions.resolve_keys(normalized, TableFolder(spark, data_dir)).select(
        "seq", *FACT_KEY
    )


def export_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the log's counts and surrogate keys to CSV and read them back as typed rows."""
    return extract.export_extract(
        create_store_with_tables(spark, data_dir, STAR), read_log(spark, data_dir)
    )
