"""Strict date parsing and date part extraction."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql.functions import (
    dayofmonth,
    month,
    quarter,
    row_number,
    unix_date,
    when,
    year,
)

# Year-month-day, excluding year 0000. Zero padding is optional for month and day.
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def parse_date(text: Column) -> Column:
    """Parse ``text`` as a year-month-day date, returning null if it is invalid.

    The cast rejects nonexistent dates. The regex rejects input the cast would accept, such as
    leading or trailing spaces, a missing day or a time component.
    """
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def date_parts(date_col: Column) -> dict[str, Column]:
    """Derive the time dimension columns from a date."""
    return {
        "dia": dayofmonth(date_col),
        "mes": month(date_col),
        "anio": year(date_col),
        "trimestre": quarter(date_col),
    }


def consecutive_day_group(date_col: str, *partition_cols: str) -> Column:
    """Return a gaps-and-islands group id shared by consecutive dates within a partition.

    Expects one row per date per partition, which bounds the window even if it is unpartitioned.
    """
    return unix_date(date_col) - row_number().over(
        Window.partitionBy(*partition_cols).orderBy(date_col)
    )
