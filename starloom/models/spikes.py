"""Detect failure spikes and attribute them to slices of the traffic.

A *cell* is one combination of platform, device, operating system and province. A *slice* filters
on a subset of these four attributes. The log is aggregated once to counts per day and cell, and
all further processing uses that table, whose size is bounded by days times cells.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from math import ceil
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    array_size,
    col,
    count,
    count_if,
    desc,
    equal_null,
    grouping,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from starloom.functions.dates import consecutive_day_group
from starloom.functions.measures import is_failure, sums
from starloom.operators.attempts import filter_countable
from starloom.operators.joins import join_lookup, union_all
from starloom.operators.sizing import limit_task_size
from starloom.sources.scratch import materialize, work_folder

_CELL = ("nombre_plataforma", "tipo_dispositivo", "sistema_operativo", "provincia")
_SLICE = ("attributes", *_CELL)
_SPIKE = ("first_day", "last_day")
_COUNTS = ("attempts", "failures", "expected")
# Pseudo-count that shrinks a baseline failure rate toward its parent group's rate.
_PRIOR_ATTEMPTS = 20
# Limits task memory: a cell expands to 16 slices, and a task keeps aggregates for all its slices.
_CELLS_PER_TASK = 100_000


@dataclass(frozen=True)
class SpikeRules:
    """Thresholds for spike detection and attribution.

    A slice is anomalous if its failures are at least ``min_ratio`` times the expected count, with
    a log-likelihood ratio of at least ``min_evidence``. Each fixed attribute subtracts a penalty
    of ``attribute_cost`` from that score, so narrower slices need stronger evidence.
    """

    min_ratio: float = 1.5
    min_evidence: float = 9.0
    attribute_cost: float = 4.0


def explain_failure_spikes(
    log: DataFrame, rules: SpikeRules | None = None
) -> DataFrame:
    """Return one row per slice and run of consecutive days on which it explains a failure spike.

    Every slice, however narrow, is tested on every day. Attribution is greedy within a day: select
    the slice with the most evidence, remove its cells, and repeat until no anomalies remain. This
    avoids double-counting failures and prevents one outage from masking another.

    ``attributes`` lists the columns that the slice fixes; the others are null. ``rank`` orders
    slices with the same date range. ``excess_share`` is the slice's fraction of the total excess
    failures on its days, both explained and unexplained.
    """
    rules = rules or SpikeRules()
    counts = (
        filter_countable(log)
        .groupBy("fecha", *_CELL)
        .agg(count("*").alias("attempts"), count_if(is_failure()).alias("failures"))
    )
    with work_folder(log.sparkSession) as work, limit_task_size(log):
        cells = materialize(
            _with_expected_failures(materialize(counts, work), work), work
        )
        significance_test = _SliceSignificanceTest(rules, _estimate_dispersion(cells))
        selected_slices = materialize(
            _select_explanatory_slices(cells, significance_test, work), work
        )
        daily_slices = selected_slices.join(
            _total_daily_excess(cells, selected_slices), "fecha"
        )
        runs = daily_slices.withColumn(
            "run", consecutive_day_group("fecha", *_SLICE)
        ).groupBy(*_SLICE, "run")
        date_range = (
            F.min("fecha").alias("first_day"),
            F.max("fecha").alias("last_day"),
        )
        spikes = materialize(
            runs.agg(*date_range, *sums(*_COUNTS, "evidence", "whole_excess"))
        )

    rank_window = Window.partitionBy(*_SPIKE).orderBy(desc("evidence"), *_SLICE)
    return spikes.select(
        *_SPIKE,
        row_number().over(rank_window).alias("rank"),
        array_join("attributes", ", ").alias("attributes"),
        *_CELL,
        "attempts",
        "failures",
        col("expected").alias("expected_failures"),
        (_excess_failures() / col("whole_excess")).alias("excess_share"),
        "evidence",
    )


@dataclass(frozen=True)
class _SliceSignificanceTest:
    """Tests slices against the spike thresholds, correcting for overdispersion in the failures."""

    rules: SpikeRules
    dispersion: float

    def unusual_slices(self, cells: DataFrame) -> DataFrame:
        """Return each day's anomalous slices with their counts and ``evidence``."""
        subsets = [
            subset
            for size in range(len(_CELL) + 1)
            for subset in combinations(_CELL, size)
        ]
        fixed_attributes = array_compact(
            array(*(when(grouping(name) == 0, name) for name in _CELL))
        )
        return (
            cells.groupingSets(
                [["fecha", *subset] for subset in subsets], "fecha", *_CELL
            )
            .agg(fixed_attributes.alias("attributes"), *sums(*_COUNTS))
            .filter(col("failures") >= self.rules.min_ratio * col("expected"))
            .withColumn("evidence", self._evidence())
            .filter(col("evidence") >= self.rules.min_evidence)
        )

    def _evidence(self) -> Column:
        """Return the dispersion-scaled binomial log-likelihood ratio minus the slice's penalty."""
        attempts, failures, expected = map(col, _COUNTS)
        log_ratio = _log_likelihood_term(failures, expected) + _log_likelihood_term(
            attempts - failures, attempts - expected
        )
        penalty = self.rules.attribute_cost * array_size("attributes")
        # Round so that equivalent slices tie regardless of floating-point summation order.
        return F.round(log_ratio / self.dispersion - penalty, 6)


def _log_likelihood_term(observed: Column, expected: Column) -> Column:
    return when(
        observed > 0, observed * F.log(try_divide(observed, expected))
    ).otherwise(0.0)


def _excess_failures() -> Column:
    return col("failures") - col("expected")


def _with_expected_failures(counts: DataFrame, work: str) -> DataFrame:
    """Add each cell's expected failures, using a baseline rate estimated from its other days.

    A shift in traffic toward cells that always fail is therefore not reported as a spike.
    """
    platform_os = struct("nombre_plataforma", "sistema_operativo").alias("pairing")
    attempts = col("attempts")
    failures = col("failures")
    global_rate = (
        counts.agg((F.sum(failures) + 1) / (F.sum(attempts) + 2)).first()[0] or 0.5
    )
    group_rates = counts.groupBy(platform_os).agg(
        _smoothed_rate(F.sum(failures), F.sum(attempts), lit(global_rate)).alias(
            "wider_rate"
        )
    )
    cell_window = Window.partitionBy(*_CELL)
    baseline_rate = _smoothed_rate(
        F.sum(failures).over(cell_window) - failures,
        F.sum(attempts).over(cell_window) - attempts,
        col("wider_rate"),
    )
    counts_with_rates = join_lookup(
        counts.select("*", platform_os), materialize(group_rates, work), ["pairing"]
    )
    return counts_with_rates.select(
        *counts.columns, (attempts * baseline_rate).alias("expected")
    )


def _smoothed_rate(failures: Column, attempts: Column, prior_rate: Column) -> Column:
    return (failures + _PRIOR_ATTEMPTS * prior_rate) / (attempts + _PRIOR_ATTEMPTS)


def _estimate_dispersion(cells: DataFrame) -> float:
    """Return the median daily ratio of observed to binomial variance, with a minimum of 1.

    Retries and resent rows have correlated failures. Assuming independence would flag false spikes.
    """
    variance = col("expected") * (1 - col("expected") / col("attempts"))
    ratio = try_divide(F.sum(_excess_failures() ** 2), F.sum(variance)).alias("ratio")
    (median,) = cells.groupBy("fecha").agg(ratio).agg(F.median("ratio")).first()
    return max(median or 1.0, 1.0)


def _select_explanatory_slices(
    cells: DataFrame, significance_test: _SliceSignificanceTest, work: str
) -> DataFrame:
    """Greedily select slices per day. Each iteration revisits only days that just yielded one."""
    selected_slices = []
    while True:
        top_slices = materialize(
            _best_slices(significance_test.unusual_slices(_repartition_cells(cells))),
            work,
        )
        selected_slices.append(top_slices)
        if top_slices.isEmpty():
            return union_all(selected_slices)
        cells = materialize(_uncovered_cells(cells, top_slices), work)


def _repartition_cells(cells: DataFrame) -> DataFrame:
    """Range-partition cells to a target size, colocating adjacent cells since they share slices."""
    num_partitions = ceil(cells.count() / _CELLS_PER_TASK)
    return (
        cells.repartitionByRange(num_partitions, "fecha", *_CELL)
        if num_partitions > 1
        else cells
    )


def _best_slices(candidates: DataFrame) -> DataFrame:
    """Return the slice with the highest evidence for each day."""
    top_slice = F.max(struct("evidence", *_SLICE, *_COUNTS)).alias("best")
    return candidates.groupBy("fecha").agg(top_slice).select("fecha", "best.*")


def _uncovered_cells(cells: DataFrame, slices: DataFrame) -> DataFrame:
    """Return the cells outside their day's selected slice, dropping days without a slice."""
    selected_slices = slices.select("fecha", struct(*_SLICE).alias("slice"))
    mismatches = [
        array_contains("slice.attributes", name) & ~equal_null(name, f"slice.{name}")
        for name in _CELL
    ]
    return (
        join_lookup(cells, selected_slices, ["fecha"])
        .filter(reduce(or_, mismatches))
        .drop("slice")
    )


def _total_daily_excess(cells: DataFrame, selected_slices: DataFrame) -> DataFrame:
    """Return each day's explained excess failures plus the residual excess, if positive."""
    excess = F.sum(_excess_failures()).alias("excess")
    daily_excess = union_all(
        df.groupBy("fecha").agg(excess) for df in (cells, selected_slices)
    )
    return daily_excess.groupBy("fecha").agg(F.max("excess").alias("whole_excess"))
