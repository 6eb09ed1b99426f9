"""Data quality audits of the raw log before it is loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    explode,
    isnotnull,
    length,
    lit,
    months_between,
    struct,
    trunc,
    when,
)

from starloom.functions.dates import parse_date
from starloom.functions.faults import is_malformed
from starloom.functions.measures import total
from starloom.functions.windows import partition_window
from starloom.operators.attempts import filter_countable
from starloom.operators.sizing import limit_task_size
from starloom.schema import RAW_VALUES
from starloom.sources.scratch import materialize


def profile_log(log: DataFrame) -> DataFrame:
    """Return each raw column's null count, distinct count, max length and most frequent value."""
    string_df = log.select(*(col(name).cast("string") for name in RAW_VALUES))
    unpivoted = string_df.unpivot([], list(RAW_VALUES), "column_name", "value")
    frequencies = unpivoted.groupBy("column_name", "value").count()
    # Add a placeholder row per column so that every column is reported even if the log is empty.
    placeholders = log.sparkSession.range(1).select(
        explode(lit(list(RAW_VALUES))).alias("column_name")
    )

    is_not_null = isnotnull("value")
    count = col("count")
    most_frequent = F.min(when(is_not_null, struct(-count, "value", count)))
    return (
        frequencies.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            total(when(~is_not_null, count)).alias("n_null"),
            F.count("value").alias("n_distinct"),
            F.max(length("value")).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            most_frequent["count"].alias("top_count"),
        )
    )


def delivery_audit(log: DataFrame, late_after_days: int = 31) -> DataFrame:
    """Count the total, malformed, late and previously delivered rows in each delivery.

    Duplicates within a delivery are pre-aggregated, so the window that finds a row's first
    delivery holds one row per delivery regardless of how often the row was sent. Most rows are
    unique, so the audit is materialized eagerly with a limited task size.
    """
    row_count = col("count")
    day = col("day")
    delivery = col("entrega")
    audit = (
        log.groupBy(*RAW_VALUES, delivery)
        .count()
        .withColumn(
            "first_delivery", F.min(delivery).over(partition_window(*RAW_VALUES))
        )
        .withColumn("day", parse_date(col("fecha")))
        .groupBy(delivery)
        .agg(
            total(row_count).alias("n_rows"),
            total(when(is_malformed(), row_count)).alias("malformed_rows"),
            total(when(datediff(delivery, day) > late_after_days, row_count)).alias(
                "late_rows"
            ),
            total(when(col("first_delivery") < delivery, row_count)).alias(
                "seen_before"
            ),
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
        )
    )
    with limit_task_size(log):
        return materialize(audit)


def delivery_lag(log: DataFrame) -> DataFrame:
    """Count attempts by event month and lag in months, with the cumulative share delivered.

    An overwrite load is only correct when all of a period's rows are in one batch. This shows how
    long to wait for late-arriving data.
    """
    month = trunc("fecha", "month")
    lag_months = months_between(trunc("entrega", "month"), month).cast("int")
    month_window = Window.partitionBy("month_start")
    running_total = F.sum("attempts").over(month_window.orderBy("months_later"))
    return (
        filter_countable(log)
        .groupBy("fecha", "entrega")
        .count()
        .groupBy(month.alias("month_start"), lag_months.alias("months_later"))
        .agg(F.sum("count").alias("attempts"))
        .withColumn(
            "share_delivered", running_total / F.sum("attempts").over(month_window)
        )
    )
