"""Time series reports. They read the log because the warehouse grain has no year or day.

Each report first aggregates the log to one row per key and period, so window sizes depend on the
number of calendar periods rather than the number of attempts per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    isnull,
    lag,
    lead,
    row_number,
    struct,
    trunc,
    unix_date,
    when,
)

from starloom.functions.dates import consecutive_day_group
from starloom.functions.faults import all_not_null
from starloom.functions.measures import is_failure, outcome_counts, sums, update_status
from starloom.operators.attempts import count_outcomes, filter_countable, normalize
from starloom.operators.ranking import rank_by_total
from starloom.schema import COMBINATION, FAILURES, SUCCESSES

NO_STATUS = "Sin datos"


def year_quarter_ranking(log: DataFrame) -> DataFrame:
    """Rank (year, quarter) pairs by attempts and add the same quarter's prior-year total."""
    totals = (
        filter_countable(log)
        .groupBy("anio", "trimestre")
        .agg(count("*").alias("attempts"))
    )
    previous_year_window = (
        Window.partitionBy("trimestre").orderBy("anio").rangeBetween(-1, -1)
    )
    ranked = rank_by_total(totals, "attempts", "puesto")
    return ranked.withColumn(
        "previous_year_attempts", F.max("attempts").over(previous_year_window)
    )


def status_transitions(log: DataFrame) -> DataFrame:
    """Count (place, platform, device) combinations by quarter-over-quarter status transition."""
    quarter_index = col("anio") * 4 + col("trimestre")
    history_window = Window.partitionBy(*COMBINATION).orderBy(quarter_index)
    is_consecutive = lag(quarter_index).over(history_window) == quarter_index - 1
    previous_status = when(
        is_consecutive, lag("status").over(history_window)
    ).otherwise(NO_STATUS)
    return (
        count_outcomes(log, ("anio", "trimestre", *COMBINATION))
        .withColumn("status", update_status(col(SUCCESSES), col(FAILURES)))
        .withColumn("previous_status", previous_status)
        .groupBy("anio", "trimestre", "previous_status", "status")
        .agg(count("*").alias("combinations"))
    )


def platform_share_trend(log: DataFrame) -> DataFrame:
    """Compute each platform's monthly share of attempts and count its new and retained places."""
    month = col("month_start")
    history_window = Window.partitionBy("nombre_plataforma", "localidad").orderBy(month)
    share = col("attempts") / F.sum("attempts").over(Window.partitionBy(month))
    return (
        filter_countable(log)
        .groupBy(
            "nombre_plataforma",
            "localidad",
            trunc("fecha", "month").alias("month_start"),
        )
        .agg(count("*").alias("attempts"))
        .withColumn("last_seen", lag(month).over(history_window))
        .groupBy("nombre_plataforma", month)
        .agg(
            *sums("attempts"),
            count("*").alias("places"),
            count_if(isnull("last_seen")).alias("new_places"),
            count_if(col("last_seen") == add_months(month, -1)).alias("kept_places"),
        )
        .withColumn("share", share)
        .select(
            "nombre_plataforma",
            month,
            "attempts",
            "share",
            "places",
            "new_places",
            "kept_places",
        )
    )


def rolling_failure_rate(log: DataFrame) -> DataFrame:
    """Compute the rolling failure rate over seven calendar days, per platform and province."""
    group_cols = ("nombre_plataforma", "provincia")
    rolling_window = (
        Window.partitionBy(*group_cols).orderBy(unix_date("fecha")).rangeBetween(-6, 0)
    )
    return (
        filter_countable(log)
        .groupBy(*group_cols, "fecha")
        .agg(count("*").alias("attempts"), count_if(is_failure()).alias("failures"))
        .select(
            *group_cols,
            "fecha",
            F.sum("attempts").over(rolling_window).alias("attempts_7d"),
            F.sum("failures").over(rolling_window).alias("failures_7d"),
        )
        .withColumn("failure_rate_7d", col("failures_7d") / col("attempts_7d"))
    )


def outage_episodes(log: DataFrame, min_failures: int = 5) -> DataFrame:
    """Find runs of consecutive outage days per platform.

    An outage day has at least ``min_failures`` failures and more failures than successes.
    """
    return (
        filter_countable(log)
        .groupBy("nombre_plataforma", "fecha")
        .agg(*outcome_counts("successes", "failures"))
        .filter(
            (col("failures") >= min_failures) & (col("failures") > col("successes"))
        )
        .withColumn("run", consecutive_day_group("fecha", "nombre_plataforma"))
        .groupBy("nombre_plataforma", "run")
        .agg(
            F.min("fecha").alias("first_day"),
            F.max("fecha").alias("last_day"),
            count("*").cast("int").alias("n_days"),
            *sums("successes", "failures"),
        )
        .drop("run")
    )


def device_os_history(log: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each device's OS, which the device dimension does not track.

    Each month uses the device's most frequently reported OS. Ties go to the name that sorts first.
    """
    device_col = "tipo_dispositivo"
    os_col = "sistema_operativo"
    most_frequent_os = F.min(struct(-col("count"), os_col))[os_col]
    history_window = Window.partitionBy(device_col).orderBy("valid_from")
    return (
        normalize(log)
        .filter(all_not_null("fecha", device_col, os_col))
        .groupBy(device_col, trunc("fecha", "month").alias("valid_from"), os_col)
        .count()
        .groupBy(device_col, "valid_from")
        .agg(most_frequent_os.alias(os_col))
        .withColumn(
            "unchanged", lag(os_col).over(history_window).eqNullSafe(col(os_col))
        )
        .filter(~col("unchanged"))
        .select(
            device_col,
            row_number().over(history_window).alias("version"),
            os_col,
            "valid_from",
            lead("valid_from").over(history_window).alias("valid_to"),
        )
    )
