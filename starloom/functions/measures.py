"""Column expressions for connection outcomes, aggregate measures and update status."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from starloom.schema import FAILURES, FLAG, SUCCESSES

# Update status labels and their thresholds (both exclusive).
UP_TO_DATE = "Actualizado"
OUTDATED = "No actualizado"
SUCCESS_THRESHOLD = 5
FAILURE_THRESHOLD = 5


def is_success() -> Column:
    """Check whether a connection attempt succeeded."""
    return col(FLAG) == 1


def is_failure() -> Column:
    """Check whether an attempt failed. Flags that are null or not 0/1 count as neither outcome."""
    return col(FLAG) == 0


def outcome_counts(
    success_alias: str = SUCCESSES, failure_alias: str = FAILURES
) -> list[Column]:
    """Return aggregates that count successes and failures, using the given aliases."""
    return [
        count_if(is_success()).alias(success_alias),
        count_if(is_failure()).alias(failure_alias),
    ]


def sums(*col_names: str) -> list[Column]:
    """Sum each column, keeping its name. Empty or all-null input yields null."""
    return [F.sum(name).alias(name) for name in col_names]


def total(column: Column | str) -> Column:
    """Sum ``column``, returning 0 for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))


def update_status(
    successes: Column,
    failures: Column,
    success_threshold: int = SUCCESS_THRESHOLD,
    failure_threshold: int = FAILURE_THRESHOLD,
) -> Column:
    """Return ``UP_TO_DATE`` if both threshold checks pass, else ``OUTDATED`` (including on nulls)."""
    is_up_to_date = (successes > success_threshold) & (failures < failure_threshold)
    return when(is_up_to_date, UP_TO_DATE).otherwise(OUTDATED)
