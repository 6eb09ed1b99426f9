"""Place name parsing and name length validation. Text is not normalized unless stated."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lower,
    octet_length,
    regexp_replace,
    substring_index,
    trim,
    when,
)

from starloom.schema import MAX_NAME_LENGTH

PLACE_SEPARATOR = ", "


def city_of(place: Column) -> Column:
    """Extract the city before the separator, or the whole string if there is no separator."""
    return substring_index(place, PLACE_SEPARATOR, 1)


def province_of(place: Column) -> Column:
    """Extract the province after the separator, or null if there is no separator."""
    return when(has_province(place), substring_index(place, PLACE_SEPARATOR, -1))


def has_province(place: Column) -> Column:
    """Check whether the place contains the city/province separator."""
    return place.contains(PLACE_SEPARATOR)


def has_extra_parts(place: Column) -> Column:
    """Check whether the place contains more than one separator."""
    return substring_index(place, PLACE_SEPARATOR, 2) != place


def is_too_long(name: Column) -> Column:
    """Check whether a name exceeds the warehouse limit of ``MAX_NAME_LENGTH`` code points.

    Byte length is checked first because it does not require scanning the string.
    """
    return (octet_length(name) > MAX_NAME_LENGTH) & (length(name) > MAX_NAME_LENGTH)


def normalize_name(name: Column) -> Column:
    """Lowercase and trim a name, and collapse repeated spaces."""
    return regexp_replace(trim(lower(name)), " {2,}", " ")
