"""Reports on failure streaks and retry recovery."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    isnotnull,
    lag,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from starloom.functions.measures import is_failure, is_success
from starloom.functions.windows import partition_window
from starloom.operators.attempts import filter_countable
from starloom.operators.joins import salts_needed
from starloom.operators.numbering import with_range_bucket
from starloom.schema import COMBINATION, FLAG

_UNSPLIT_RANGE = -1


def failure_streaks(log: DataFrame, min_failures: int = 5) -> DataFrame:
    """Find runs of at least ``min_failures`` consecutive failures per place, platform and device.

    Each run includes the ``seq`` of the success that ends it, if any.

    Most combinations need only one window pass. A hot key may account for much of the log, so it
    is split into ``seq`` ranges to limit skew. Runs are found within each range, and only the two
    runs at its boundaries are merged with those of adjacent ranges.
    """
    runs = _find_runs_within_ranges(_assign_attempt_ranges(log))

    meets_min_failures = col("failures") >= min_failures
    is_complete = (col("range") == _UNSPLIT_RANGE) | (
        (col("run") > 0) & isnotnull("recovery_seq")
    )
    # A run that cannot cross a range boundary is complete. Its own grouping key keeps it unmerged.
    segments = runs.filter(~is_complete | meets_min_failures)
    segments = segments.withColumn("alone", when(is_complete, col("first_seq")))
    preceding_window = (
        Window.partitionBy(*COMBINATION, "alone")
        .orderBy("range", "run")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        segments.withColumn("streak", count("recovery_seq").over(preceding_window))
        .groupBy(*COMBINATION, "alone", "streak")
        .agg(
            F.min("first_seq").alias("first_seq"),
            F.max("last_seq").alias("last_seq"),
            F.sum("failures").alias("failures"),
            F.max("recovery_seq").alias("recovery_seq"),
        )
        .filter(meets_min_failures)
        .drop("alone", "streak")
    )


def retry_recovery(log: DataFrame) -> DataFrame:
    """Compute each platform's retry success rate by number of preceding consecutive failures.

    There is one row per platform and observed streak length. A rate that falls as the length grows
    indicates persistent failures, for which immediate retries are of little use.
    """
    longer_runs_window = (
        Window.partitionBy("nombre_plataforma")
        .orderBy(desc("failures_in_a_row"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        failure_streaks(log, min_failures=1)
        .groupBy("nombre_plataforma", col("failures").alias("failures_in_a_row"))
        .agg(count("*").alias("runs"), count("recovery_seq").alias("recovered"))
        .withColumn(
            "retries",
            col("recovered") + zeroifnull(F.sum("runs").over(longer_runs_window)),
        )
        .select("nombre_plataforma", "failures_in_a_row", "retries", "recovered")
        .withColumn("recovery_rate", try_divide("recovered", "retries"))
    )


def _assign_attempt_ranges(log: DataFrame) -> DataFrame:
    """Assign each attempt a ``range``: a ``seq`` bucket for hot keys, else ``_UNSPLIT_RANGE``."""
    salt_count = salts_needed(log, ["localidad", "plataforma", "dispositivo"])
    if salt_count is None:
        return filter_countable(log).select(
            *COMBINATION, "seq", FLAG, lit(_UNSPLIT_RANGE).alias("range")
        )
    flagged = filter_countable(log.withColumn("busy", salt_count > 1)).select(
        *COMBINATION, "seq", FLAG, "busy"
    )
    bucketed = with_range_bucket(flagged, "seq", "range", population=log)
    return bucketed.withColumn(
        "range", when(col("busy"), col("range")).otherwise(_UNSPLIT_RANGE)
    )


def _find_runs_within_ranges(attempts: DataFrame) -> DataFrame:
    """Find each run of failures and the success that ends it, per combination and range.

    ``run`` is the number of preceding successes in the range. Run 0 may contain no failures: its
    success closes any run left open by the previous range.
    """
    seq_window = partition_window(*COMBINATION, "range").orderBy("seq")
    preceding_window = seq_window.rowsBetween(Window.unboundedPreceding, -1)
    is_repeat_success = is_success() & lag(is_success(), default=False).over(seq_window)
    failure_seq = when(is_failure(), col("seq"))
    return (
        attempts.withColumns(
            {
                "run": count_if(is_success()).over(preceding_window),
                "idle": is_repeat_success,
            }
        )
        .filter(~col("idle"))
        .groupBy(*COMBINATION, "range", "run")
        .agg(
            F.min(failure_seq).alias("first_seq"),
            F.max(failure_seq).alias("last_seq"),
            count(failure_seq).alias("failures"),
            F.max(when(is_success(), col("seq"))).alias("recovery_seq"),
        )
    )
