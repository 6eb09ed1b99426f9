"""Compute all the log aggregates that a load needs in one scan and one shuffle."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    grouping,
    inline,
    isnotnull,
    lit,
    nvl2,
    struct,
    when,
)

from starloom.functions.faults import all_not_null, first_matching_rule
from starloom.functions.measures import outcome_counts, total
from starloom.operators.attempts import normalize_all
from starloom.operators.batches import creates_fact
from starloom.operators.numbering import bitmap_word_agg, bitmap_word_index
from starloom.operators.sizing import limit_task_size
from starloom.schema import (
    DEVICE,
    FAILURES,
    GRAIN,
    MEASURES,
    PLACE,
    PLATFORM,
    SUCCESSES,
    TIME,
    Dimension,
)
from starloom.sources.scratch import materialize

_COUNTS = "counts"
_QUARANTINED = "set_aside"
_BITMAP = "bitmap"
_PLATFORM_DEVICE = "setups"
# Each grouping set replicates the log. Platform and device are low-cardinality, so they share one.
_PART_BY_DIMENSION = {
    TIME: TIME.name,
    PLACE: PLACE.name,
    PLATFORM: _PLATFORM_DEVICE,
    DEVICE: _PLATFORM_DEVICE,
}
# The grain without city, its only high-cardinality column.
_COARSE_GRAIN = tuple(name for name in GRAIN if name != "ciudad")


@dataclass(frozen=True)
class LogSummary:
    """A log's counts per grain, first occurrences of dimension members, and malformed rows.

    ``batch`` names the column that orders the log's batches, and is None for a single batch.
    """

    rows: DataFrame
    batch: str | None

    @property
    def order(self) -> tuple[str, ...]:
        """The columns that define the load order."""
        return (*_batch_columns(self.batch), "seq")

    def sightings(self, dimension: Dimension) -> DataFrame:
        """Return observed dimension values, including each combination's first row per batch."""
        use_counts = dimension is PLACE and self.batch is not None
        df = self._parts(_COUNTS if use_counts else _PART_BY_DIMENSION[dimension])
        return df.select(*dimension.values, *self.order)

    def grain_counts(self) -> DataFrame:
        """Return the measures for each batch and non-null grain with a success or a failure."""
        is_countable = all_not_null(*GRAIN) & creates_fact(keep_failure_only=True)
        columns = (*_batch_columns(self.batch), *GRAIN, *MEASURES)
        return self._parts(_COUNTS).filter(is_countable).select(*columns)

    def malformed_rows(self) -> DataFrame:
        """Return the quarantined rows with their ``reason`` and raw values."""
        return self._parts(_QUARANTINED).select("set_aside.*")

    def bitmap(self) -> DataFrame:
        """Return a bitmap of the well-formed rows' ``seq`` values. Requires ``with_bitmap``."""
        return self._parts(_BITMAP).filter(~col("malformed")).select("word", "bits")

    def totals(self, keep_failure_only: bool = False) -> DataFrame:
        """Reconcile source totals with aggregated totals, evaluating each batch independently."""
        counts = self._parts(_COUNTS, _QUARANTINED).withColumn(
            "malformed", isnotnull(_QUARANTINED)
        )
        return reconcile(counts, keep_failure_only)

    def _parts(self, *names: str) -> DataFrame:
        return self.rows.filter(col("part").isin(*names))


def summarize(
    log: DataFrame, batch_col: str | None, work: str, with_bitmap: bool = False
) -> LogSummary:
    """Aggregate a raw log by grouping sets: grain, day, place, and platform with device."""
    grouping_sets = {
        _COUNTS: (_QUARANTINED, *_COARSE_GRAIN, "ciudad"),
        TIME.name: TIME.values,
        PLACE.name: PLACE.values,
        _PLATFORM_DEVICE: (*PLATFORM.values, *DEVICE.values),
    }
    if batch_col is not None:
        # A batch has nearly as many places as grain keys, so derive its places from the counts.
        del grouping_sets[PLACE.name]
    aggregates = [F.min("seq").alias("seq"), *outcome_counts()]
    if with_bitmap:
        grouping_sets[_BITMAP] = ("word", "malformed")
        aggregates.append(bitmap_word_agg("seq"))
    columns = dict.fromkeys(name for cols in grouping_sets.values() for name in cols)
    batch_keys = _batch_columns(batch_col)
    # No grouping set contains an earlier set's first column, so that column identifies a row's set.
    label = first_matching_rule(
        {name: grouping(cols[0]) == 0 for name, cols in grouping_sets.items()}
    )
    grouped = (
        normalize_all(log)
        .select("*", bitmap_word_index("seq"))
        .groupingSets(
            [(*batch_keys, *cols) for cols in grouping_sets.values()],
            *batch_keys,
            *columns,
        )
        .agg(*aggregates, label.alias("part"))
        .withColumn("part", nvl2(_QUARANTINED, lit(_QUARANTINED), "part"))
    )
    if batch_col is not None:
        # Merging the batches shuffles the counts again, and sorted rows compress much better.
        grouped = grouped.sortWithinPartitions("part", batch_col, *_COARSE_GRAIN)
    with limit_task_size(log):
        return LogSummary(materialize(grouped, work, partition_by=["part"]), batch_col)


def reconcile(counts: DataFrame, keep_failure_only: bool = False) -> DataFrame:
    """Compare each measure's source and aggregated totals, and break down the difference by reason.

    ``counts`` holds the measures grouped by ``malformed`` and grain, including null grain values.
    """
    drop_rules = {
        "malformed": col("malformed"),
        "incomplete": ~all_not_null(*GRAIN),
        "failure_only": ~creates_fact(keep_failure_only),
    }
    drop_reason = col("loss")
    breakdowns = []
    for label, name in {"successes": SUCCESSES, "failures": FAILURES}.items():
        measure = col(name)
        breakdown = struct(
            lit(label).alias("measure"),
            total(measure).alias("source_total"),
            total(when(drop_reason.isNull(), measure)).alias("aggregated_total"),
            total(when(drop_reason.isNotNull(), measure)).alias("difference"),
            *(
                total(when(drop_reason == reason, measure)).alias(reason)
                for reason in drop_rules
            ),
        )
        breakdowns.append(breakdown)
    classified = counts.withColumn("loss", first_matching_rule(drop_rules))
    return classified.agg(array(*breakdowns).alias("accounts")).select(
        inline("accounts")
    )


def _batch_columns(batch_col: str | None) -> tuple[str, ...]:
    return () if batch_col is None else (batch_col,)
