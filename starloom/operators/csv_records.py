"""Parse the lines of input CSV files into raw log rows and validate each file.

Blank lines are skipped. The first non-blank line of a file is its header, which maps columns by
name; each later line is a record. Lines are parsed without grouping them by file, so one large
file parallelizes as well as many small ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    array_size,
    coalesce,
    col,
    count,
    get,
    isnotnull,
    isnull,
    lit,
    min_by,
    regexp_replace,
    transform,
    when,
    zeroifnull,
)

from starloom.functions.csv_fields import (
    is_blank,
    is_malformed_line,
    null_if_token,
    parse_flag,
    split_fields,
    unquote,
)
from starloom.functions.faults import first_matching_rule, malformed_reason
from starloom.operators.joins import join_lookup
from starloom.schema import FLAG, RAW_VALUES

# Maps each log column to its header name in the input files.
HEADER_NAMES = {
    "fecha": "Fecha",
    "localidad": "Localidad",
    "plataforma": "Plataforma",
    "dispositivo": "Dispositivo",
    "sistema_operativo": "Sistema Operativo",
    "conexion_exitosa": "Conexion Exitosa",
}


def read_layouts(lines: DataFrame) -> DataFrame:
    """Return each file's header line number, column count, column positions and ``header_ok``.

    Unknown columns are ignored. For duplicate column names, the first occurrence is used.
    """
    non_blank_line_id = when(~is_blank(col("linea")), col("id_linea"))
    headers = lines.groupBy("archivo").agg(
        F.min(non_blank_line_id).alias("header_line"),
        regexp_replace(min_by("linea", non_blank_line_id), r"\A\x{FEFF}", "").alias(
            "header"
        ),
    )
    header = col("header")
    fields = split_fields(header)
    parsed_headers = headers.withColumn("names", transform(fields, unquote))
    positions = array(
        *(array_position("names", name) for name in HEADER_NAMES.values())
    )
    is_valid = (
        header.isNotNull()
        & ~is_malformed_line(header, fields)
        & (array_min(positions) > 0)
    )
    return parsed_headers.select(
        "archivo",
        "header_line",
        is_valid.alias("header_ok"),
        array_size("names").alias("width"),
        positions.cast("array<int>").alias("positions"),
    )


def parse_records(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Parse each record into the six raw values, reporting any parse error in ``unreadable``.

    Empty fields, missing trailing fields and null tokens become null. Values are not trimmed.
    """
    line = col("linea")
    records = (
        join_lookup(lines.filter(~is_blank(line)), layouts, ["archivo"])
        .filter(col("id_linea") > col("header_line"))
        .withColumn("fields", split_fields(line))
        .withColumns(
            {name: _extract_field(index) for index, name in enumerate(HEADER_NAMES)}
        )
        .withColumns({name: null_if_token(col(name)) for name in HEADER_NAMES})
        .withColumns({"has_flag": isnotnull(FLAG), FLAG: parse_flag(col(FLAG))})
    )
    parse_error = first_matching_rule(
        {
            "bad_header": ~col("header_ok"),
            "broken_line": is_malformed_line(line, col("fields")),
            "extra_fields": array_size("fields") > col("width"),
            "bad_flag": col("has_flag") & isnull(FLAG),
        }
    )
    return records.select(
        "archivo", "id_linea", *RAW_VALUES, parse_error.alias("unreadable")
    )


def skipped_input(records: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return one row per file with an invalid header and per unparseable record in other files."""
    header_errors = layouts.filter(~col("header_ok")).select(
        "archivo",
        col("header_line").alias("id_linea"),
        lit("bad_header").alias("reason"),
    )
    record_errors = records.select(
        "archivo", "id_linea", col("unreadable").alias("reason")
    )
    return header_errors.unionByName(
        record_errors.filter(col("reason") != "bad_header")
    )


def file_verdicts(records: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return one validation result per file, ``accepted`` if its header and all records are valid.

    A record is invalid if it is unparseable or malformed; ``reason`` reports the first error.
    If the header is invalid, records are counted but not validated.
    """
    validated = records.withColumn("fault", coalesce("unreadable", malformed_reason()))
    error_counts = validated.groupBy("archivo", "fault").agg(
        count("*").alias("n_lines"), F.min("id_linea").alias("first_line")
    )
    is_bad = isnotnull("fault")
    first_bad_line = when(is_bad, col("first_line"))
    file_stats = error_counts.groupBy("archivo").agg(
        F.sum("n_lines").alias("records"),
        F.sum(when(is_bad, col("n_lines"))).alias("bad_records"),
        F.min(first_bad_line).alias("first_bad_line"),
        min_by("fault", first_bad_line).alias("reason"),
    )
    header_ok = col("header_ok")
    return layouts.join(file_stats, "archivo", "left").select(
        "archivo",
        zeroifnull("records").alias("records"),
        "header_ok",
        when(header_ok, zeroifnull("bad_records")).alias("bad_records"),
        when(header_ok, col("first_bad_line")).alias("first_bad_line"),
        (header_ok & isnull("bad_records")).alias("accepted"),
        when(header_ok, col("reason")).otherwise("bad_header").alias("reason"),
    )


def rejection_verdicts(unread_files: DataFrame) -> DataFrame:
    """Build ``file_verdicts`` rows rejecting files that yielded no lines, with their ``reason``."""
    return unread_files.selectExpr(
        "archivo",
        "0L AS records",
        "false AS header_ok",
        "bigint(NULL) AS bad_records",
        "bigint(NULL) AS first_bad_line",
        "false AS accepted",
        "reason",
    )


def accepted_records(records: DataFrame, validation_results: DataFrame) -> DataFrame:
    """Return the records of accepted files as a raw log, using the line number as ``seq``."""
    rejected_files = validation_results.filter(~col("accepted")).select("archivo")
    valid_records = join_lookup(records, rejected_files, ["archivo"], "left_anti")
    return valid_records.select("archivo", col("id_linea").alias("seq"), *RAW_VALUES)


def _extract_field(index: int) -> Column:
    """Return the unquoted field for a log column, or null if missing from the record or header."""
    return unquote(get("fields", col("positions")[index] - 1))
