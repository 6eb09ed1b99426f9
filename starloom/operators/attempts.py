"""Normalize raw log rows into typed attempts and aggregate their counts.

The row-wise operators preserve extra input columns and also support streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, struct, when

from starloom.functions.dates import date_parts
from starloom.functions.faults import (
    has_required_values,
    is_malformed,
    malformed_reason,
    missing_value_reason,
)
from starloom.functions.measures import outcome_counts
from starloom.functions.names import city_of, province_of
from starloom.schema import FLAG, GRAIN, RAW_TEXT, RAW_VALUES


def normalize(log: DataFrame) -> DataFrame:
    """Drop malformed rows, parse the date and derive the columns of all four dimensions."""
    return _derive_typed_columns(log.filter(~is_malformed()))


def normalize_all(log: DataFrame) -> DataFrame:
    """Like ``normalize``, but keep malformed rows so that all rows can be processed in one pass.

    Their text columns are nulled, so they contribute to no dimension or grain. Their ``seq``,
    reason and raw values are preserved in the ``set_aside`` struct, which is null for other rows.
    """
    malformed = isnotnull("reason")
    quarantine_record = when(malformed, struct("seq", "reason", *RAW_VALUES))
    cleaned_columns = {name: when(~malformed, col(name)) for name in RAW_TEXT}
    validated = log.withColumn("reason", malformed_reason())
    return _derive_typed_columns(
        validated.withColumns(
            {"malformed": malformed, "set_aside": quarantine_record, **cleaned_columns}
        )
    )


def filter_countable(log: DataFrame) -> DataFrame:
    """Return normalized rows that have all grain columns and a success or failure outcome."""
    return normalize(log.filter(has_required_values()))


def count_outcomes(log: DataFrame, by: Sequence[str] = GRAIN) -> DataFrame:
    """Count successes and failures per group of countable attempts in a single aggregation."""
    return filter_countable(log).groupBy(*by).agg(*outcome_counts())


def uncountable_rows(log: DataFrame) -> DataFrame:
    """Return the rows excluded from the fact counts, with a ``reason`` and a ``malformed`` flag."""
    reason = coalesce(malformed_reason(), missing_value_reason())
    validated = log.select(
        "seq", reason.alias("reason"), is_malformed().alias("malformed"), *RAW_VALUES
    )
    return validated.filter(isnotnull("reason"))


def _derive_typed_columns(df: DataFrame) -> DataFrame:
    """Derive the warehouse columns from raw values that are known to be well-formed."""
    day = col("fecha").try_cast("date")
    place = col("localidad")
    derived_columns = {
        "fecha": day,
        **date_parts(day),
        "ciudad": city_of(place),
        "provincia": province_of(place),
        "conexion": col(FLAG).cast("string"),
    }
    column_renames = {
        "plataforma": "nombre_plataforma",
        "dispositivo": "tipo_dispositivo",
    }
    return df.withColumns(derived_columns).withColumnsRenamed(column_renames)
