"""Read and write staging extracts as CSV files for manual review and editing.

Each export is written to a new folder ``export-<number>`` under the caller's path and supersedes
earlier exports as soon as it is complete. Nothing under that path is ever deleted. Within an
export, an extract is a folder of part files, each with a header. Any other CSV file under the path
is treated as a separate extract.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    get,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    nvl2,
    regexp_extract,
    regexp_replace,
    struct,
    transform,
)

from starloom.functions.faults import first_matching_rule
from starloom.operators.joins import join_lookup
from starloom.schema import EXTRACT_COLUMNS, FACT_KEY, FAILURES, SUCCESSES
from starloom.sources.deliveries import delivery_name, find_skipped_files
from starloom.sources.files import Files
from starloom.sources.scratch import materialize
from starloom.sources.store import FORMAT_OPTIONS

_EXPORT_FOLDER_PATTERN = re.compile(r"export-[0-9]{10}")
_SUCCESS_MARKER = "_SUCCESS"
# On a local disk, Hadoop would otherwise write checksum files and reject any file edited later.
_WRITE_OPTIONS = {
    **FORMAT_OPTIONS["csv"],
    "quoteAll": True,
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}
# Read headers as data rows, since Spark would apply one file's column order to all files.
_READ_OPTIONS = {"escape": '"', "multiLine": True, "recursiveFileLookup": True}
_REQUIRED_COLUMNS = (*FACT_KEY, SUCCESSES)
_NUMERIC_COLUMNS = (*_REQUIRED_COLUMNS, FAILURES)


def write_extract_files(staged_df: DataFrame, path: str) -> str:
    """Write one extract per ``lote`` of staged rows under ``path`` and return the export folder."""
    fs = Files(staged_df.sparkSession)
    export_number = (
        max((int(name[-10:]) for name in _list_exports(fs, path)), default=0) + 1
    )
    folder = f"{fs.qualify(path)}/export-{export_number:010d}"
    extracts_df = staged_df.select(
        *EXTRACT_COLUMNS, concat(lit("lote-"), "lote").alias("archivo")
    )
    writer = extracts_df.hint("rebalance", "archivo").write.partitionBy("archivo")
    writer.options(**_WRITE_OPTIONS).csv(folder)
    fs.create_text(f"{folder}/{_SUCCESS_MARKER}", "")
    return folder


def read_extract_files(spark: SparkSession, path: str, work_dir: str) -> DataFrame:
    """Read the extracts at ``path`` as ``archivo``, the four key columns and both measures.

    ``unreadable`` holds a row's validation error, if any. A file without a valid header yields at
    least one error row. Columns are resolved by name per file, and missing failure counts are 0.
    """
    fs = Files(spark)
    root, current_names = _current(fs, fs.require(path))
    parsed_df = _parse_numeric_columns(
        _read_record_fields(
            spark, [f"{root}/{name}" for name in current_names], work_dir
        )
    )
    extracts_df = parsed_df.withColumn(
        "archivo", delivery_name(col("path"), fs.depth(root))
    ).drop("path")
    skipped_df = find_skipped_files(spark, root, current_names).withColumnRenamed(
        "reason", "unreadable"
    )
    return extracts_df.unionByName(skipped_df, allowMissingColumns=True)


def _current(fs: Files, path: str) -> tuple[str, list[str]]:
    """Return a root folder and the entries to read, excluding superseded or incomplete exports.

    If ``path`` is a single file, return its parent folder and its name.
    """
    if not fs.is_folder(path):
        folder, _, name = path.rpartition("/")
        return folder, [name]
    exports = _list_exports(fs, path)
    complete_exports = (
        name
        for name in reversed(exports)
        if fs.exists(f"{path}/{name}/{_SUCCESS_MARKER}")
    )
    latest_export = next(complete_exports, None)
    names = [
        name
        for name in fs.children(path)
        if name == latest_export or name not in exports
    ]
    if not names:
        raise FileNotFoundError(f"no extracts at {path}")
    return path, names


def _list_exports(fs: Files, path: str) -> list[str]:
    return (
        list(filter(_EXPORT_FOLDER_PATTERN.fullmatch, fs.children(path)))
        if fs.exists(path)
        else []
    )


def _read_record_fields(
    spark: SparkSession, paths: list[str], work_dir: str
) -> DataFrame:
    """Read each record as a ``fields`` array, with an ID (``tag``) increasing within its file."""
    num_columns = len(EXTRACT_COLUMNS)
    while True:
        num_columns *= 2
        schema = ", ".join(f"c{index} string" for index in range(num_columns))
        records_df = spark.read.options(**_READ_OPTIONS).csv(paths, schema)
        tagged_df = records_df.select(
            col("_metadata.file_path").alias("path"),
            monotonically_increasing_id().alias("tag"),
            array(*records_df.columns).alias("fields"),
        )
        tagged_df = materialize(tagged_df, work_dir)
        # An edit may have added columns. Retry with a wider schema until the last few are empty.
        if tagged_df.filter(
            _last_nonempty_position(col("fields")) > num_columns - 4
        ).isEmpty():
            return tagged_df


def _parse_numeric_columns(records_df: DataFrame) -> DataFrame:
    headers_df = records_df.groupBy("path").agg(
        F.min("tag").alias("header_tag"), min_by("fields", "tag").alias("names")
    )
    header_names = transform(
        "names", lambda name: regexp_replace(name, r'\A\x{FEFF}"?|"\z', "")
    )
    positions = struct(
        *(
            array_position(header_names, name).cast("int").alias(name)
            for name in _NUMERIC_COLUMNS
        )
    )
    layouts_df = headers_df.select(
        "path",
        "header_tag",
        positions.alias("place"),
        _last_nonempty_position(col("names")).alias("width"),
    )
    raw_values = {
        name: get("fields", col("place")[name] - 1) for name in _NUMERIC_COLUMNS
    }
    raw_values[FAILURES] = coalesce(raw_values[FAILURES], lit("0"))
    parsed_values = {name: _parse_integer(text) for name, text in raw_values.items()}
    bad_header = least(*(col("place")[name] for name in _REQUIRED_COLUMNS)) == 0
    validation_rules = {
        "bad_header": bad_header,
        "extra_fields": _last_nonempty_position(col("fields")) > col("width"),
        **{f"null_{key}": raw_values[key].isNull() for key in FACT_KEY},
        **{
            f"unreadable_{name}": value.isNull()
            for name, value in parsed_values.items()
        },
    }
    is_data_row = col("tag") > col("header_tag")
    data_df = join_lookup(records_df, layouts_df, ["path"]).filter(
        is_data_row | bad_header
    )
    return data_df.withColumns(
        {**parsed_values, "unreadable": first_matching_rule(validation_rules)}
    ).select("path", *_NUMERIC_COLUMNS, "unreadable")


def _last_nonempty_position(fields: Column) -> Column:
    """Return the 1-based position of the last non-empty field, or 0 if there is none."""
    return array_max(
        transform(fields, lambda field, index: nvl2(field, index + 1, lit(0)))
    )


def _parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer, allowing the ``.0`` that spreadsheets add. Return null if invalid."""
    return regexp_extract(text, r"\A *(-?[0-9]+)(?:\.0)? *\z", 1).try_cast("long")
