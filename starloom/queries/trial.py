"""Input readers and scratch stores for running a job on a folder of tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.warehouse import adopt_tables
from starloom.schema import CSV_LINES, LOG, STAGED, Table
from starloom.sources.deliveries import restore_files
from starloom.sources.scratch import new_folder
from starloom.sources.store import TableStore
from starloom.sources.tables import TableFolder


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw attempt log from ``data_dir``."""
    return TableFolder(spark, data_dir)[LOG.name]


def read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staging extracts from ``data_dir``."""
    return TableFolder(spark, data_dir)[STAGED.name]


def create_empty_store(spark: SparkSession) -> TableStore:
    """Create an empty store. It is left on disk because results are read from it lazily."""
    return TableStore(spark, new_folder(spark, "store"))


def create_store_with_tables(
    spark: SparkSession, data_dir: str, tables: Sequence[Table]
) -> TableStore:
    """Create a store seeded with the given tables from ``data_dir``."""
    store = create_empty_store(spark)
    adopt_tables(store, TableFolder(spark, data_dir), tables)
    return store


def restore_deliveries(spark: SparkSession, data_dir: str) -> str:
    """Restore the CSV files archived in ``data_dir`` to a new folder and return its path."""
    output_dir = new_folder(spark, "deliveries") + "/files"
    restore_files(TableFolder(spark, data_dir)[CSV_LINES.name], output_dir)
    return output_dir
