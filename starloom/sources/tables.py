"""Read tables stored in a single folder as ``<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from starloom.schema import TABLES, Table
from starloom.sources.files import Files

# Limit the input per micro-batch so that a stream processes a backlog incrementally.
BYTES_PER_TRIGGER = 256 * 1024**3


class Tables(Protocol):
    """A lookup from table name to DataFrame, such as a ``TableFolder``, a snapshot or a dict."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


def read_table(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a Parquet file or folder with the table's declared schema."""
    return spark.read.schema(table.schema).parquet(Files(spark).require(path))


def stream_table(
    spark: SparkSession,
    path: str,
    table: Table,
    bytes_per_trigger: int = BYTES_PER_TRIGGER,
) -> DataFrame:
    """Stream a Parquet file, or the files of a folder as they arrive."""
    parent, _, name = Files(spark).require(path).rpartition("/")
    reader = spark.readStream.schema(table.schema).option(
        "maxBytesPerTrigger", bytes_per_trigger
    )
    # The file source accepts a single file only if its path is a glob pattern.
    return reader.parquet(f"{parent}/{{{name}}}")


@dataclass(frozen=True)
class TableFolder:
    """Read-only access to a folder of tables, each a Parquet file or a folder of part files."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), TABLES[name])

    def stream(self, name: str) -> DataFrame:
        """Read the named table as a streaming DataFrame."""
        return stream_table(self.spark, self.path(name), TABLES[name])
