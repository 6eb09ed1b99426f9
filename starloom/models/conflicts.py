"""Detect platform and OS pairs that fail more often than their individual effects predict."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, isnotnull, sqrt

from starloom.functions.measures import outcome_counts
from starloom.operators.attempts import filter_countable
from starloom.sources.scratch import materialize

_PAIR_COLUMNS = ("nombre_plataforma", "sistema_operativo")
# Added to every count so that the odds are defined for empty groups.
_CONTINUITY_CORRECTION = 0.5
# Critical z-value for a two-sided 95% confidence interval.
_Z_CRITICAL = 1.96


def platform_os_conflicts(log: DataFrame, min_ratio: float = 3.0) -> DataFrame:
    """Compute the interaction ``odds_ratio`` for each observed platform and OS pair.

    The ratio compares the platform's effect on the odds of failure on this OS with its effect on
    all others. A pair is flagged as a ``conflict`` if the ``lower_bound`` of the ratio's 95%
    confidence interval exceeds ``min_ratio``. Attempts with a null OS are excluded.
    """
    attempts = filter_countable(log).filter(isnotnull("sistema_operativo"))
    pairs = materialize(
        attempts.groupBy(*_PAIR_COLUMNS).agg(*outcome_counts("successes", "failures"))
    )
    totals = pairs.agg(F.sum("failures"), F.sum("successes")).first()
    failures, successes = map(_contingency_counts, ("failures", "successes"), totals)
    both, platform_only, os_only, neither = (f / s for f, s in zip(failures, successes))
    ratio = both * neither / (platform_only * os_only)
    lower_bound = ratio * exp(
        -_Z_CRITICAL * sqrt(sum(1 / count for count in failures + successes))
    )
    return pairs.select(
        *_PAIR_COLUMNS,
        (col("successes") + col("failures")).alias("attempts"),
        "failures",
        ratio.alias("odds_ratio"),
        lower_bound.alias("lower_bound"),
    ).withColumn("conflict", col("lower_bound") > min_ratio)


def _contingency_counts(outcome: str, overall: int | None) -> list[Column]:
    """Return a pair's continuity-corrected 2x2 counts: both, platform only, OS only, neither."""
    both = col(outcome)
    platform, system = (
        F.sum(outcome).over(Window.partitionBy(name)) for name in _PAIR_COLUMNS
    )
    counts = (
        both,
        platform - both,
        system - both,
        (overall or 0) - platform - system + both,
    )
    return [count + _CONTINUITY_CORRECTION for count in counts]
