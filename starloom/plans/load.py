"""Load attempts into the warehouse from a log, from CSV files, or incrementally by delivery.

Every load runs the same steps and commits their results as a single version:

1. Scan the log once to collect counts per grain, dimension members and malformed rows.
2. Append new members to the four dimensions.
3. Resolve each grain's fact key, write the staging extract and merge the counts into the facts.
4. Quarantine the malformed rows, and report the log totals alongside the aggregated totals.
5. Validate that the load introduces no constraint violations.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from enum import StrEnum
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, isnull, when

from starloom.operators import facts
from starloom.operators.batches import (
    BY_BATCH,
    FAILURES_IF_NEW,
    fold_additive,
    fold_itemized,
    fold_overwrite,
)
from starloom.operators.constraints import require_no_new_violations
from starloom.operators.dimensions import resolve_grain_keys, find_unseen_in_dimensions
from starloom.operators.joins import fits_broadcast
from starloom.operators.numbering import (
    SEQUENCE,
    build_position_index,
    number_sequences,
    with_position,
)
from starloom.operators.sizing import limit_task_size
from starloom.operators.summary import LogSummary, summarize
from starloom.plans.csv_intake import read_folder, validate_and_report_files
from starloom.plans.extract import write_extract
from starloom.plans.progress import (
    DeliveryRecord,
    delivery_days,
    cache_max_ids,
    filter_by_deliveries,
    taken_ids,
)
from starloom.plans.warehouse import reset_star_schema
from starloom.schema import (
    DIMENSIONS,
    FACT,
    FACT_KEY,
    FAILURES,
    GRAIN,
    STAR,
    SUCCESSES,
    Dimension,
)
from starloom.session import run_concurrently
from starloom.sources.scratch import materialize, work_folder
from starloom.sources.store import Transaction, TableStore

_log = logging.getLogger(__name__)

QUARANTINE = "quarantine"
LOAD_TOTALS = "load_totals"
CONTRIBUTIONS = "delivery_contributions"
APPLIED_DELIVERIES = DeliveryRecord(FACT.name)
RETRACTABLE_DELIVERIES = DeliveryRecord(CONTRIBUTIONS)

# Reduces the counts per batch and grain to one row per grain.
_BatchReducer = Callable[[DataFrame, str | None, bool], DataFrame]
# Merges changes into the fact table and returns at least the rows it wrote.
_Merge = Callable[[DataFrame], DataFrame]


class Mode(StrEnum):
    """How a load updates an existing fact."""

    OVERWRITE = "overwrite"
    ADDITIVE = "additive"


@dataclass(frozen=True)
class LoadRules:
    """Rules for merging counts into the fact table.

    Overwrite mode replaces both measures, so it is idempotent. Additive mode double-counts a
    repeated load. In both modes, a grain with no successes creates no fact and its failures are
    reported as lost in the load totals, unless ``keep_failure_only`` is set.
    """

    mode: Mode
    keep_failure_only: bool = False


OVERWRITE = LoadRules(Mode.OVERWRITE)
ADDITIVE = LoadRules(Mode.ADDITIVE)


@dataclass(frozen=True)
class LoadResult:
    """The version committed by a load. Inserted facts have ids greater than ``last_id``."""

    version: int
    last_id: int


def load_log(store: TableStore, log: DataFrame, rules: LoadRules) -> LoadResult:
    """Load a raw log as a single batch and quarantine its malformed rows."""
    with work_folder(store.spark) as work_dir, store.publish() as txn:
        return Load.scan(txn, log, work_dir).run(rules)


def load_csv_folder(
    spark: SparkSession, input_dir: str, warehouse_path: str, rules: LoadRules
) -> LoadResult:
    """Load a folder of CSV files as if they were loaded sequentially in filename order.

    A file with an invalid header or any invalid record is rejected entirely and reported. Raises
    ``FileNotFoundError`` if the folder does not exist.
    """
    with work_folder(spark) as work_dir:
        lines, unread_files = read_folder(spark, input_dir, work_dir)
        with TableStore(spark, warehouse_path).publish() as txn:
            accepted = validate_and_report_files(txn, lines, unread_files, work_dir)
            return Load.scan(txn, accepted, work_dir, "archivo").run(rules)


def load_deliveries(
    store: TableStore,
    log: DataFrame,
    stop_after: int | None = None,
    per_version: int = 64,
) -> list[str]:
    """Load each pending delivery as a separate additive batch and return the dates applied.

    Applied deliveries are checkpointed atomically with the tables every ``per_version``
    deliveries. After a stop or a crash, the next call resumes from that checkpoint. Each
    delivery's contribution to each fact is also recorded so that it can be retracted.
    """
    pending = APPLIED_DELIVERIES.pending(store.snapshot(), log)[:stop_after]
    for start in range(0, len(pending), per_version):
        days = pending[start : start + per_version]
        with work_folder(store.spark) as work_dir, store.publish() as txn:
            APPLIED_DELIVERIES.add(txn, days)
            RETRACTABLE_DELIVERIES.add(txn, days)
            Load.scan(
                txn, filter_by_deliveries(log, days), work_dir, "entrega"
            ).run_retractable()
        _log.info("applied the deliveries from %s to %s", days[0], days[-1])
    return pending


def first_load(txn: Transaction, log: DataFrame) -> None:
    """Reset the star schema and run a full load from a single log.

    A member's id is the position of its first row among the log's well-formed rows, so reloading
    the same log produces the same member ids. The applied deliveries are reset to those in the
    log so that ``load_deliveries`` can continue incrementally.
    """
    reset_star_schema(txn)
    with work_folder(txn.spark) as work_dir:
        summary, days = run_concurrently(
            txn.spark,
            lambda: summarize(log, None, work_dir, with_bitmap=True),
            lambda: delivery_days(log),
        )
        initial_ids = {table.primary_key: 0 for table in STAR}
        with limit_task_size(summary.rows):
            positions = build_position_index(summary.bitmap(), work_dir)
            Load(txn, summary, initial_ids, work_dir, positions).run(OVERWRITE)
    APPLIED_DELIVERIES.reset(txn, days)
    RETRACTABLE_DELIVERIES.reset(txn, [])
    txn.forget(CONTRIBUTIONS)


@dataclass(frozen=True)
class Load:
    """The steps shared by all loads, applied to a log summary within a transaction.

    New ids are allocated after ``last_ids``. If a ``positions`` index is provided, a new member's
    id is the position of its first row instead.
    """

    draft: Transaction
    summary: LogSummary
    last_ids: Mapping[str, int]
    work: str
    positions: DataFrame | None = None

    @classmethod
    def scan(
        cls,
        txn: Transaction,
        log: DataFrame,
        work_dir: str,
        batch_col: str | None = None,
    ) -> Load:
        """Summarize the log in a single scan. ``batch_col`` identifies each row's batch."""
        summary, last_ids = run_concurrently(
            txn.spark,
            lambda: summarize(log, batch_col, work_dir),
            lambda: taken_ids(txn),
        )
        return cls(txn, summary, last_ids, work_dir)

    def run(self, rules: LoadRules) -> LoadResult:
        """Append new dimension members, then write the extract and the merged fact table."""
        if rules.mode == Mode.OVERWRITE:
            return self._run(fold_overwrite, self._overwrite, rules)
        return self._run(fold_additive, self._accumulate, rules)

    def run_as_patch(self) -> LoadResult:
        """Add all counts, writing only the changed facts. Suitable for small batches."""
        rules = LoadRules(Mode.ADDITIVE, keep_failure_only=True)
        return self._run(fold_additive, self._patch, rules)

    def run_retractable(self) -> LoadResult:
        """Run a batched additive load and record each batch's contribution to each fact."""
        return self._run(fold_itemized, self._accumulate_and_record, ADDITIVE)

    def _run(
        self, reduce_batches: _BatchReducer, merge: _Merge, rules: LoadRules
    ) -> LoadResult:
        txn, summary = self.draft, self.summary
        run_concurrently(
            txn.spark,
            lambda: self._write_star(reduce_batches, merge, rules),
            lambda: txn.report(QUARANTINE, summary.malformed_rows()),
            lambda: txn.report(LOAD_TOTALS, summary.totals(rules.keep_failure_only)),
        )
        return LoadResult(txn.version, self.last_ids[FACT.primary_key])

    def _write_star(
        self, reduce_batches: _BatchReducer, merge: _Merge, rules: LoadRules
    ) -> None:
        txn, key = self.draft, FACT.primary_key
        new_members, max_ids = self._new_members()
        tables = {dim.name: txn[dim.name] for dim in DIMENSIONS}
        inserts = {dim.name: df.select(*dim.columns) for dim, df in new_members.items()}
        updated_dims = tables | {
            name: tables[name].unionByName(df) for name, df in inserts.items()
        }
        counts = reduce_batches(
            self.summary.grain_counts(), self.summary.batch, rules.keep_failure_only
        )
        changes, *_ = run_concurrently(
            txn.spark,
            lambda: facts.with_spare_ids(
                resolve_grain_keys(counts, updated_dims), max_ids[key], self.work
            ),
            *(partial(txn.append, name, df) for name, df in inserts.items()),
        )
        written = merge(changes.rows)

        # An existing fact can only conflict with a new one if its key appears in the changes.
        is_existing = col(key) <= max_ids[key]
        possible_conflicts = facts.prefilter_by_changed_keys(
            written.filter(is_existing), changes.rows
        )
        tables |= {name: txn[name] for name in inserts}
        tables[FACT.name] = written.filter(isnull(key) | ~is_existing).unionByName(
            possible_conflicts
        )
        require_no_new_violations(tables, self.last_ids, [*new_members, FACT])
        if self.positions is None:
            cache_max_ids(txn, {**max_ids, key: changes.last})

    def _new_members(self) -> tuple[dict[Dimension, DataFrame], Mapping[str, int]]:
        """Return the new members, with ids assigned in load order, and the resulting max ids."""
        order = self.summary.order
        occurrences = {dim: self.summary.sightings(dim) for dim in DIMENSIONS}
        new_members = find_unseen_in_dimensions(occurrences, self.draft, order)
        dims_by_key = {dim.primary_key: dim for dim in DIMENSIONS}
        if self.positions is not None:
            indexed = materialize(
                with_position(new_members, "seq", self.positions, "id"), self.work
            )
            members_by_key = {
                key: indexed.filter(col(SEQUENCE) == key) for key in dims_by_key
            }
            return {
                dims_by_key[k]: members_by_key[k].withColumnRenamed("id", k)
                for k in dims_by_key
            }, self.last_ids
        numbered = number_sequences(
            new_members, {k: self.last_ids[k] for k in dims_by_key}, order, self.work
        )
        non_empty = {
            key: result
            for key, result in numbered.items()
            if result.last > self.last_ids[key]
        }
        max_ids = {
            **self.last_ids,
            **{key: result.last for key, result in non_empty.items()},
        }
        return {
            dims_by_key[key]: result.rows for key, result in non_empty.items()
        }, max_ids

    def _overwrite(self, changes: DataFrame) -> DataFrame:
        merged = facts.upsert_overwrite(self.draft[FACT.name], changes)
        run_concurrently(
            self.draft.spark,
            lambda: write_extract(self.draft, changes),
            lambda: self.draft.replace(FACT.name, merged),
        )
        return self.draft[FACT.name]

    def _accumulate(self, changes: DataFrame) -> DataFrame:
        """Merge additively, reading successes back from the extract so it is an audit record."""
        extract = write_extract(
            self.draft, changes.filter(col(SUCCESSES) > 0).drop(FAILURES)
        )
        increments = changes.drop(*GRAIN, SUCCESSES).join(
            extract.drop(*GRAIN), list(FACT_KEY), "left"
        )
        increments = increments.fillna(0, [SUCCESSES])
        # Large change sets skip materialization so the merge can reuse the join's partitioning.
        if fits_broadcast(changes.drop(*GRAIN)):
            increments = materialize(increments, self.work)
        self.draft.replace(
            FACT.name, facts.upsert_additive(self.draft[FACT.name], increments)
        )
        return self.draft[FACT.name]

    def _accumulate_and_record(self, changes: DataFrame) -> DataFrame:
        """Merge additively and record each batch's contributions.

        For a fact ``inserted`` by this run, batches before its first success contribute nothing.
        """
        written = self._accumulate(changes.drop(BY_BATCH))
        key = FACT.primary_key
        batch_counts = changes.select(*FACT_KEY, BY_BATCH)
        exploded = written.join(batch_counts, list(FACT_KEY)).select(
            key, inline(BY_BATCH)
        )
        is_inserted = col(key) > self.last_ids[key]
        failures = when(is_inserted, col(FAILURES_IF_NEW)).otherwise(col(FAILURES))
        contributions = exploded.filter(failures.isNotNull()).select(
            self.summary.batch,
            key,
            SUCCESSES,
            failures.alias(FAILURES),
            is_inserted.alias("inserted"),
        )
        self.draft.append(CONTRIBUTIONS, contributions)
        return written

    def _patch(self, changes: DataFrame) -> DataFrame:
        merged = facts.upsert_additive(
            self.draft[FACT.name], changes, changed_only=True
        )
        return self.draft.upsert(FACT.name, merged, [FACT.primary_key])
