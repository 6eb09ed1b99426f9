"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.schema import LOG, TABLES


def attempt(
    flag=1,
    day="2024-01-15",
    place="Salta, Salta",
    platform="A",
    device="TV",
    system="OS",
    delivery=date(2024, 2, 1),
) -> tuple:
    """Build a log row without the ``seq`` column. The defaults produce a valid row."""
    return delivery, day, place, platform, device, system, flag


def add_row_numbers(rows: Iterable[tuple], start: int = 1) -> list[tuple]:
    return [(row_number, *row) for row_number, row in enumerate(rows, start)]


def make_log_df(spark: SparkSession, attempts: Iterable[tuple]) -> DataFrame:
    return make_df(spark, add_row_numbers(attempts), LOG.schema)


def make_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow(rows, schema), schema)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, in the order Spark returns them."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def assert_rows(result: DataFrame | Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match, ignoring order but counting duplicates.

    Floats are compared to ten significant digits.
    """
    actual_counts = _to_multiset(
        collect_rows(result) if isinstance(result, DataFrame) else result
    )
    expected_counts = _to_multiset(expected)
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert (
        not extra and not missing
    ), f"{len(extra)} extra rows, such as {extra[:3]}; {len(missing)} missing: {missing[:3]}"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return pa.table(connection.sql(sql))


def sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return _to_tuples(run_sql(sql, data_dir))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame's column names, types and rows match the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names, actual.schema
    assert actual.schema.types == expected.schema.types, actual.schema
    assert_rows(_to_tuples(actual), _to_tuples(expected))


def write_part(table_dir: Path, rows: Sequence[tuple], schema: StructType) -> None:
    """Write the rows to a new Parquet part file in ``table_dir``."""
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow(rows, schema),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_tables(
    data_dir: Path, tables: Mapping[str, Sequence[tuple]], parts: int = 1
) -> str:
    """Write each table to ``data_dir``, distributing rows round-robin across ``parts`` files."""
    for name, rows in tables.items():
        for part in range(parts):
            write_part(
                data_dir / f"{name}.parquet", rows[part::parts], TABLES[name].schema
            )
    return str(data_dir)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def measure_max_stage_tasks(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the maximum task count across its stages."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setJobGroup(job_group, "")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = filter(None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group)))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    return max(stage.numTasks for stage in stages if stage)


def _to_arrow(rows: Sequence[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _to_multiset(rows: Iterable[tuple]) -> Counter:
    return Counter(
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )
