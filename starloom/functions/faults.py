"""Validation rules that determine whether a raw log row can be loaded and counted.

A *malformed* row contains a value the warehouse cannot store, so the entire row is quarantined. A
row that is only missing a value still populates the dimensions but is excluded from fact counts.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnotnull, when

from starloom.functions.dates import parse_date
from starloom.functions.names import (
    city_of,
    has_extra_parts,
    has_province,
    is_too_long,
    province_of,
)
from starloom.schema import FLAG


def first_matching_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first rule whose condition is true, or null if none match."""
    return coalesce(*(when(condition, name) for name, condition in rules.items()))


def all_not_null(*col_names: str) -> Column:
    """Check whether all the given columns are non-null."""
    return reduce(and_, (isnotnull(name) for name in col_names))


def malformed_reason() -> Column:
    """Return the reason code for a malformed row, else null. Nulls never count as malformed."""
    raw_date = col("fecha")
    place = col("localidad")
    place_part_too_long = is_too_long(city_of(place)) | is_too_long(province_of(place))
    return first_matching_rule(
        {
            "bad_date": raw_date.isNotNull() & parse_date(raw_date).isNull(),
            "bad_place": has_extra_parts(place),
            "too_long": (is_too_long(place) & place_part_too_long)
            | is_too_long(col("plataforma"))
            | is_too_long(col("dispositivo"))
            | is_too_long(col("sistema_operativo")),
        }
    )


def is_malformed() -> Column:
    """Check whether a raw row must be quarantined. The result is never null."""
    return malformed_reason().isNotNull()


def _required_values() -> dict[str, Column]:
    """Return the checks a row must pass to be counted, keyed by failure reason code."""
    return {
        "no_date": isnotnull("fecha"),
        "no_place": isnotnull("localidad") & has_province(col("localidad")),
        "no_platform": isnotnull("plataforma"),
        "no_device": isnotnull("dispositivo"),
        "no_outcome": isnotnull(FLAG) & col(FLAG).isin(0, 1),
    }


def missing_value_reason() -> Column:
    """Return the reason code for the first missing required value, or null if none is missing."""
    return first_matching_rule(
        {reason: ~is_present for reason, is_present in _required_values().items()}
    )


def has_required_values() -> Column:
    """Check that a raw row has all grain columns and an outcome. Allows Parquet filter pushdown."""
    return reduce(and_, _required_values().values())
