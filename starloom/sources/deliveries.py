"""Read delivered CSV files as numbered lines, and restore files from archived lines.

A delivery is a file identified by its path relative to the input folder. A very large delivery may
arrive as a folder ``archivo=<name>/`` of part files, concatenated in name order. In both cases
Spark reads it in splits, so no file has to be processed by a single task.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnull,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    url_decode,
    when,
)

from starloom.functions.csv_fields import is_blank
from starloom.operators.joins import join_lookup
from starloom.sources.files import Files
from starloom.sources.scratch import materialize

# Split on LF only, so that a stray CR stays in its line and can be reported.
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}
_SPLIT_KEY = ("path", "split_start")
_EMPTY_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_BYTE_ORDER_MARK = "\ufeff"
_NO_CONTENT = (b"", _BYTE_ORDER_MARK.encode())
_PARTS_FOLDER_PATTERN = r"archivo=([^/]+)/[^/]+$"
_COMPRESSED_FILE_PATTERN = r"\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)\z"
# Paths that Spark's readers ignore, and the subset that are marker files written by Spark itself.
_HIDDEN_PATH_PATTERN = re.compile(r"(^|/)(\.[^/]*|_[^/=]*|[^/]*\._COPYING_)(/|$)")
_MARKER_FILE_PATTERN = re.compile(r"(^|/)(_SUCCESS|\.[^/]*\.crc)$")
# Upper bound on the size of an empty file, including compression overhead.
_MAX_EMPTY_FILE_BYTES = 300


def read_lines(
    spark: SparkSession, folder: str, work_dir: str | None = None
) -> DataFrame:
    """Read every delivery in a folder as ``id_linea`` (1-based), ``archivo`` and ``linea``."""
    text_df = spark.read.options(**_TEXT_OPTIONS).text(Files(spark).require(folder))
    return number_lines(_with_file_metadata(text_df), folder, work_dir)


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the lines of deliveries as they arrive. Pass each micro-batch to ``number_lines``.

    A micro-batch picks up all new files, so producers must move a complete file, or a complete
    folder of part files, into ``folder`` atomically.
    """
    text_df = spark.readStream.options(**_TEXT_OPTIONS).text(
        Files(spark).require(folder)
    )
    return _with_file_metadata(text_df)


def find_skipped_files(
    spark: SparkSession, folder: str, subpaths: Sequence[str] = ("",)
) -> DataFrame:
    """Return ``archivo`` and ``reason`` for each file from which Spark reads no rows.

    The reason is ``hidden_name`` for a hidden file and ``bad_header`` for an empty one.
    ``subpaths`` limits the search to the given entries of the folder.
    """
    fs = Files(spark)
    root = fs.require(folder)
    skip_reasons, nonempty_deliveries = {}, set()
    for path, size in (
        entry for subpath in subpaths for entry in fs.walk(f"{root}/{subpath}")
    ):
        name = path.removeprefix(f"{root}/")
        if _HIDDEN_PATH_PATTERN.search(name):
            skip_reasons |= (
                {} if _MARKER_FILE_PATTERN.search(name) else {name: "hidden_name"}
            )
        elif (
            size > _MAX_EMPTY_FILE_BYTES or size and fs.head(path, 4) not in _NO_CONTENT
        ):
            nonempty_deliveries.add(_delivery_name_from_path(name))
        else:
            skip_reasons[_delivery_name_from_path(name)] = "bad_header"
    names = sorted(skip_reasons.keys() - nonempty_deliveries)
    columns = {"archivo": names, "reason": [skip_reasons[name] for name in names]}
    return spark.createDataFrame(
        pa.table(columns, pa.schema(dict.fromkeys(columns, pa.string())))
    )


def number_lines(
    lines_df: DataFrame, folder: str, work_dir: str | None = None
) -> DataFrame:
    """Add the delivery name and line number to lines read directly from ``folder``.

    A task reads a split sequentially, so a monotonically increasing ID (``tag``) orders its lines.
    Offsetting by the line counts of the file's earlier splits gives the line number without
    sorting any lines.

    Spark's reader strips a byte order mark (BOM) from the start of every file or part file. To keep
    lines exactly as delivered, the BOM is restored when their total size is less than the file
    size. For a compressed file, it is restored when it affects how the line is parsed.
    """
    tagged_df = materialize(
        lines_df.withColumn("tag", monotonically_increasing_id()), work_dir
    )
    splits_df = materialize(
        _compute_split_offsets(tagged_df, Files(lines_df.sparkSession).depth(folder)),
        work_dir,
    )
    line, tag = col("linea"), col("tag")
    bom_stripped = col("had_mark") & (tag == col("first_tag"))
    line_with_bom = when(bom_stripped, concat(lit(_BYTE_ORDER_MARK), line))
    return join_lookup(
        tagged_df, _resolve_bom_flags(splits_df, work_dir), _SPLIT_KEY
    ).select(
        (tag + col("shift")).alias("id_linea"),
        "archivo",
        line_with_bom.otherwise(line).alias("linea"),
    )


def restore_files(lines_df: DataFrame, folder: str) -> None:
    """Write archived lines to a new ``folder`` as deliveries that can be loaded.

    Lines are range-partitioned, so a large file is written as part files by many tasks. An embedded
    LF is written as a CR, so the line is not split and is still malformed.
    """
    sort_columns = ("archivo", "id_linea")
    sorted_df = lines_df.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    text_df = sorted_df.select(
        "archivo", replace("linea", lit("\n"), lit("\r")).alias("linea")
    )
    text_df.write.partitionBy("archivo").text(folder, lineSep="\r\n")


def delivery_name(uri: Column, folder_depth: int) -> Column:
    """Derive the delivery name from the URI of a file or part file."""
    prefix_pattern = rf"\A[^/]*(?://[^/]*)?(?:/[^/]+){{{folder_depth}}}/"
    relative_path = _percent_decode(regexp_replace(uri, prefix_pattern, ""))
    partition_value = _percent_decode(
        regexp_extract(relative_path, _PARTS_FOLDER_PATTERN, 1)
    )
    basename = when(partition_value == _EMPTY_PARTITION_VALUE, "").otherwise(
        partition_value
    )
    return concat(regexp_replace(relative_path, _PARTS_FOLDER_PATTERN, ""), basename)


def _compute_split_offsets(tagged_df: DataFrame, folder_depth: int) -> DataFrame:
    """Compute each split's ``first_tag``, tag-to-line-number offset (``shift``) and BOM flag.

    The flag, ``had_mark``, is null when a BOM would matter but cannot be inferred from the lines.
    """
    line = col("linea")
    tag = col("tag")
    first_tag = F.min("tag")

    def first_line_matches(condition: Column) -> Column:
        return F.min(when(condition, tag)).eqNullSafe(first_tag)

    splits_df = tagged_df.groupBy(*_SPLIT_KEY, "size").agg(
        first_tag.alias("first_tag"),
        count("*").alias("n_lines"),
        F.sum("bytes").alias("bytes"),
        first_line_matches(line.startswith(_BYTE_ORDER_MARK)).alias("marked"),
        first_line_matches(is_blank(line)).alias("blank"),
    )
    delivery_window = Window.partitionBy("archivo").orderBy(length("path"), *_SPLIT_KEY)
    lines_before = F.sum("n_lines").over(delivery_window) - col("n_lines")
    # The last line may have no trailing LF, so a stripped 3-byte BOM leaves 2 or 3 bytes missing.
    missing_bytes = col("size") - F.sum("bytes").over(
        Window.partitionBy("archivo", "path")
    )
    # The size check does not work for compressed files. A remaining BOM means that an earlier one
    # was stripped, and a single BOM directly before the header does not affect parsing.
    had_bom = (
        when(col("split_start") > 0, False)
        .when(~col("path").rlike(_COMPRESSED_FILE_PATTERN), missing_bytes > 0)
        .when(col("marked"), True)
        .when((lines_before == 0) & ~col("blank"), False)
    )
    return splits_df.withColumn(
        "archivo", delivery_name(col("path"), folder_depth)
    ).select(
        *_SPLIT_KEY,
        "archivo",
        "first_tag",
        (lines_before + 1 - col("first_tag")).alias("shift"),
        had_bom.alias("had_mark"),
    )


def _resolve_bom_flags(splits_df: DataFrame, work_dir: str | None) -> DataFrame:
    """Fill in each null ``had_mark`` by checking the first three bytes of its file for a BOM."""
    spark = splits_df.sparkSession
    bom = _BYTE_ORDER_MARK.encode()
    paths = [
        path
        for (path,) in splits_df.filter(isnull("had_mark")).select("path").collect()
    ]
    if not paths:
        return splits_df
    bom_flags = [Files(spark).head(unquote(path), len(bom)) == bom for path in paths]
    bom_flags_df = spark.createDataFrame(pa.table({"path": paths, "found": bom_flags}))
    joined_df = splits_df.join(bom_flags_df, "path", "left")
    return materialize(
        joined_df.withColumn("had_mark", coalesce("had_mark", "found")), work_dir
    )


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    line = col("value")
    without_trailing_cr = when(
        line.endswith("\r"), left(line, length(line) - 1)
    ).otherwise(line)
    return text_df.select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split_start"),
        col("_metadata.file_size").alias("size"),
        (octet_length(line) + 1).alias("bytes"),
        without_trailing_cr.alias("linea"),
    )


def _delivery_name_from_path(relative_path: str) -> str:
    """Derive the same name as ``delivery_name`` from a relative path in a folder listing."""
    name = re.sub(_PARTS_FOLDER_PATTERN, lambda match: unquote(match[1]), relative_path)
    return name.removesuffix(_EMPTY_PARTITION_VALUE)


def _percent_decode(text: Column) -> Column:
    """Decode percent-encoding. Unlike in a query string, a plus sign in a path is not a space."""
    return url_decode(replace(text, lit("+"), lit("%2B")))
