"""Forecast daily demand per platform over a multi-week horizon."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    floor,
    lit,
    posexplode,
    zeroifnull,
)

from starloom.operators.attempts import filter_countable
from starloom.sources.scratch import materialize

# Exponential decay of the baseline level: each week's weight relative to the following week.
_WEEKLY_DECAY = 0.6
# Use whole weeks so that weekdays align year over year.
_WEEKS_PER_YEAR = 52
# Pseudo-count that shrinks the factors toward 1 when the log is small.
_PRIOR_ATTEMPTS = 200.0


def demand_forecast(
    log: DataFrame, first_day: date, days: int = 28, max_seasonal_change: float = 1.25
) -> DataFrame:
    """Forecast ``days`` days starting at ``first_day``, alongside any ``actual`` attempts.

    The forecast is the platform's baseline level times a daily factor. It uses the full history
    before ``first_day`` and no later data; older weeks have less weight in the level. Weekday and
    seasonal factors are shared by all platforms, so they are estimated from the daily totals.

    The seasonal adjustment is capped at a factor of ``max_seasonal_change`` in either direction,
    in case a change in earlier years was a one-off launch. Pass infinity to disable the cap.
    """
    if not 0 < days <= 7 * _WEEKS_PER_YEAR or max_seasonal_change < 1:
        raise ValueError(
            f"the horizon must be 1 to {7 * _WEEKS_PER_YEAR} days, and the change 1 or more"
        )
    platform = "nombre_plataforma"
    offset = col("offset")
    day_offset = datediff("fecha", lit(first_day)).alias("offset")
    daily_counts = materialize(
        filter_countable(log).groupBy(platform, day_offset).count()
    )
    history = daily_counts.filter(offset < 0)

    daily_totals = dict(history.groupBy("offset").agg(F.sum("count")).collect())
    seasonal_factor = min(
        max(_seasonal_factor(daily_totals, days), 1 / max_seasonal_change),
        max_seasonal_change,
    )
    weekday_factors = _weekday_factors(daily_totals)
    factors = lit([seasonal_factor * weekday_factors[day % 7] for day in range(days)])

    return (
        _baseline_levels(history)
        .select(platform, "level", posexplode(factors).alias("offset", "factor"))
        .join(
            daily_counts.filter(offset.between(0, days - 1)),
            [platform, "offset"],
            "left",
        )
        .select(
            platform,
            date_add(lit(first_day), offset).alias("fecha"),
            zeroifnull("count").alias("actual"),
            (col("level") * col("factor")).alias("forecast"),
        )
    )


def _baseline_levels(history: DataFrame) -> DataFrame:
    """Return each platform's exponentially weighted mean daily attempts since its first week."""
    weeks_ago = floor((-col("offset") - 1) / 7)
    weighted_sum = F.sum(col("count") * F.pow(_WEEKLY_DECAY, weeks_ago))
    total_weight = (
        7 * (1 - F.pow(_WEEKLY_DECAY, F.max(weeks_ago) + 1)) / (1 - _WEEKLY_DECAY)
    )
    return history.groupBy("nombre_plataforma").agg(
        (weighted_sum / total_weight).alias("level")
    )


def _weekday_factors(daily_totals: dict[int, int]) -> list[float]:
    """Return each weekday's demand relative to the mean, indexed from the first forecast day."""
    attempts = [_PRIOR_ATTEMPTS / 7] * 7
    for day, count in daily_totals.items():
        attempts[day % 7] += count
    return [7 * count / sum(attempts) for count in attempts]


def _seasonal_factor(daily_totals: dict[int, int], days: int) -> float:
    """Estimate the ratio of demand to the preceding baseline for the same weeks in earlier years.

    Each year is weighted by its expected attempts, so a year with no prior history has no weight.
    """
    weekly_totals: Counter[int] = Counter()
    for day, count in daily_totals.items():
        weekly_totals[day // 7] += count
    horizon_weeks = -(-days // 7)
    weighted_sum = total_weight = weighted_log_ratio = total_expected = 0.0
    for week in range(min(weekly_totals, default=0), 0):
        if week % _WEEKS_PER_YEAR == 0 and total_weight:
            expected = horizon_weeks * weighted_sum / total_weight
            observed = sum(
                weekly_totals[week + offset] for offset in range(horizon_weeks)
            )
            weighted_log_ratio += expected * math.log((observed + 1) / (expected + 1))
            total_expected += expected
        weighted_sum = _WEEKLY_DECAY * weighted_sum + weekly_totals[week]
        total_weight = _WEEKLY_DECAY * total_weight + 1
    return math.exp(weighted_log_ratio / (total_expected + _PRIOR_ATTEMPTS))
