"""Ingest delivered CSV files, either strictly for loading or permissively for inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from starloom.operators.csv_records import (
    accepted_records,
    file_verdicts,
    parse_records,
    read_layouts,
    rejection_verdicts,
    skipped_input,
)
from starloom.schema import RAW_VALUES
from starloom.session import run_concurrently
from starloom.sources.deliveries import read_lines, find_skipped_files
from starloom.sources.scratch import materialize, work_folder
from starloom.sources.store import Transaction, TableStore

FILE_VERDICTS = "file_verdicts"
SCANNED_RECORDS = "scanned_records"
SKIPPED_INPUT = "skipped_input"


def validate_files(lines: DataFrame) -> DataFrame:
    """Return the validation result for each file without loading any data."""
    layouts = materialize(read_layouts(lines))
    return file_verdicts(parse_records(lines, layouts), layouts)


def validate_and_report_files(
    txn: Transaction, lines: DataFrame, skipped_files: DataFrame, work: str
) -> DataFrame:
    """Report validation results for all files, even skipped ones, and return accepted records."""
    records, layouts = _parse(lines, work)
    results = file_verdicts(records, layouts).unionByName(
        rejection_verdicts(skipped_files)
    )
    return accepted_records(records, txn.report(FILE_VERDICTS, results))


def read_folder(spark: SparkSession, folder: str, work: str) -> list[DataFrame]:
    """Return the lines read from a folder's files, and the skipped files that yielded no lines."""
    return run_concurrently(
        spark,
        lambda: read_lines(spark, folder, work),
        lambda: find_skipped_files(spark, folder),
    )


def scan_folder(store: TableStore, folder: str) -> DataFrame:
    """Store and return every parseable record in a folder, and report the skipped input.

    Unlike a load, this keeps the valid records of an invalid file and does not validate dates,
    places or lengths.
    """
    with work_folder(store.spark) as work:
        lines, skipped_files = read_folder(store.spark, folder, work)
        records, layouts = _parse(lines, work)
        skipped = skipped_input(records, layouts).unionByName(
            skipped_files, allowMissingColumns=True
        )
        readable = records.filter(isnull("unreadable")).select("archivo", *RAW_VALUES)
        with store.publish() as txn:
            run_concurrently(
                store.spark,
                lambda: txn.replace(SCANNED_RECORDS, readable),
                lambda: txn.report(SKIPPED_INPUT, skipped),
            )
    return txn[SCANNED_RECORDS]


def _parse(lines: DataFrame, work: str) -> tuple[DataFrame, DataFrame]:
    """Return the records and file layouts, materialized so that each line is parsed only once."""
    layouts = materialize(read_layouts(lines), work)
    return materialize(parse_records(lines, layouts), work), layouts
