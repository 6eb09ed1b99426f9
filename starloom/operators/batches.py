"""Compute the net effect of loading several batches sequentially.

A load skips a grain with no successes in its batch unless the fact already exists, so the result
depends on batch boundaries. These operators reduce counts per batch and grain to one row per
grain with exactly the same result, so many files need one merge instead of one merge each.

``batch`` is the name of the column that orders the batches, or None for a single batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import bool_or, col, collect_list, max_by, struct, when

from starloom.functions.measures import sums
from starloom.schema import FAILURES, GRAIN, MEASURES, PLACE, SUCCESSES

FAILURES_IF_NEW = "failures_if_new"
BY_BATCH = "by_batch"


def creates_fact(keep_failure_only: bool = False) -> Column:
    """Return whether a batch's counts qualify for inserting a new fact."""
    has_success = col(SUCCESSES) > 0
    return has_success | (col(FAILURES) > 0) if keep_failure_only else has_success


def latest_measures(batch: str, keep_failure_only: bool = False) -> Column:
    """Aggregate to a struct of both measures from the latest batch that would write the grain."""
    return max_by(struct(*MEASURES), when(creates_fact(keep_failure_only), col(batch)))


def with_failures_if_new(
    counts: DataFrame, batch: str | None, keep_failure_only: bool = False
) -> DataFrame:
    """Add ``FAILURES_IF_NEW``: the batch's failures, or null until a batch creates the fact."""
    fact_exists = creates_fact(keep_failure_only)
    if batch is not None:
        fact_exists = bool_or(fact_exists).over(
            Window.partitionBy(*GRAIN).orderBy(batch)
        )
    return counts.withColumn(FAILURES_IF_NEW, when(fact_exists, col(FAILURES)))


def fold_overwrite(
    counts: DataFrame, batch: str | None, keep_failure_only: bool = False
) -> DataFrame:
    """Return the final measures per grain after loading the batches in overwrite mode."""
    eligible_counts = counts.filter(creates_fact(keep_failure_only))
    if batch is None:
        return eligible_counts.select(*GRAIN, *MEASURES)
    latest = latest_measures(batch, keep_failure_only).alias("latest")
    return eligible_counts.groupBy(*GRAIN).agg(latest).select(*GRAIN, "latest.*")


def fold_additive(
    counts: DataFrame, batch: str | None, keep_failure_only: bool = False
) -> DataFrame:
    """Return the measure increments per grain from loading the batches in additive mode.

    An existing fact is incremented by both measures. A new fact uses ``FAILURES_IF_NEW`` as its
    failure count; null means that no batch creates the fact.
    """
    counts = with_failures_if_new(counts, batch, keep_failure_only)
    if batch is None:
        return counts.select(*GRAIN, *MEASURES, FAILURES_IF_NEW)
    return counts.groupBy(*GRAIN).agg(*sums(*MEASURES, FAILURES_IF_NEW))


def fold_itemized(
    counts: DataFrame, batch: str, keep_failure_only: bool = False
) -> DataFrame:
    """Like ``fold_additive``, but also collect the per-batch counts in the ``BY_BATCH`` array.

    The counts are repartitioned by place so that the place id lookup needs no extra shuffle.
    """
    partitioned_counts = counts.repartition(*PLACE.grain_columns)
    additive_columns = (*MEASURES, FAILURES_IF_NEW)
    batch_counts = collect_list(struct(batch, *additive_columns)).alias(BY_BATCH)
    per_grain = with_failures_if_new(
        partitioned_counts, batch, keep_failure_only
    ).groupBy(*GRAIN)
    return per_grain.agg(*sums(*additive_columns), batch_counts)
