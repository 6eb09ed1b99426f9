"""Merge staging extracts into the fact table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from starloom.functions.measures import sums, total
from starloom.operators import facts
from starloom.operators.batches import FAILURES_IF_NEW
from starloom.operators.constraints import find_missing_members
from starloom.operators.dimensions import get_max_id
from starloom.operators.joins import join_lookup, union_all
from starloom.plans.load import LoadResult
from starloom.schema import FACT, FACT_KEY, FAILURES, MEASURES, SUCCESSES
from starloom.session import run_concurrently
from starloom.sources.extract_files import read_extract_files
from starloom.sources.scratch import materialize, work_folder
from starloom.sources.store import Transaction, TableStore
from starloom.sources.tables import Tables

UNRESOLVED_ROWS = "unresolved_rows"
REJECTED_BATCHES = "refused_batches"
REJECTED_EXTRACTS = "refused_extracts"
STAGED_TOTALS = "staged_totals"

_Upsert = Callable[[DataFrame, DataFrame], DataFrame]


def merge_overwrite(store: TableStore, staged: DataFrame) -> LoadResult:
    """Upsert the latest staged row for each key, overwriting existing measures."""
    with store.publish() as txn:
        return overwrite_facts(txn, staged)


def overwrite_facts(txn: Transaction, staged: DataFrame) -> LoadResult:
    """Apply the ``merge_overwrite`` upsert within an existing transaction."""
    changes = facts.latest_per_key(staged, ["id_fila"])
    return _report_and_merge(txn, staged, changes, facts.upsert_overwrite)


def merge_successes(store: TableStore, staged: DataFrame) -> LoadResult:
    """Add the staged successes, inserting new keys with zero failures."""
    zero_failures = dict.fromkeys([FAILURES, FAILURES_IF_NEW], lit(0).cast("long"))
    changes = facts.total_per_key(staged, SUCCESSES).withColumns(zero_failures)
    with store.publish() as txn:
        return _report_and_merge(txn, staged, changes, facts.upsert_additive)


def merge_failures(store: TableStore, staged: DataFrame) -> None:
    """Add the staged failures to existing facts and report the staged total."""
    with work_folder(store.spark) as work_dir, store.publish() as txn:
        changes, _ = run_concurrently(
            store.spark,
            lambda: materialize(facts.total_per_key(staged, FAILURES), work_dir),
            lambda: txn.report(
                STAGED_TOTALS, staged.agg(total(FAILURES).alias(FAILURES))
            ),
        )
        txn.replace(
            FACT.name, facts.add_to_matched(txn[FACT.name], changes, [FAILURES])
        )


def publish_batches(store: TableStore, staged: DataFrame) -> LoadResult:
    """Apply each extract (``lote``) atomically and in order, or reject it entirely and report it.

    An extract's validity depends only on the dimensions, so all extracts are validated at once.
    The accepted ones are applied in a single merge that keeps the latest row for each key.
    """
    with store.publish() as txn:
        rejected = txn.report(REJECTED_BATCHES, summarize_batch_errors(staged, txn))
        accepted = join_lookup(staged, rejected.select("lote"), ["lote"], "left_anti")
        changes = facts.latest_per_key(accepted, ["lote", "id_fila"])
        return _merge(txn, changes, facts.upsert_overwrite)


def merge_extract_files(store: TableStore, path: str) -> LoadResult:
    """Read the current CSV extracts at ``path`` and add both measures to the facts.

    An extract with an unreadable row, or a null or unknown id, is rejected entirely and reported
    with the reasons. Raises ``FileNotFoundError`` if the path contains no extracts.
    """
    with work_folder(store.spark) as work_dir:
        staged = materialize(read_extract_files(store.spark, path, work_dir), work_dir)
        with store.publish() as txn:
            unknown_ids = find_missing_members(staged, txn, keep=["archivo"])
            unknown_ids = unknown_ids.selectExpr(
                "archivo", "concat('unknown_', column_name) AS reason"
            )
            errors = unknown_ids.union(staged.select("archivo", "unreadable").dropna())
            error_counts = errors.groupBy("archivo", "reason").agg(
                count("*").alias("n_rows")
            )
            rejected = txn.report(REJECTED_EXTRACTS, error_counts)
            accepted = join_lookup(
                staged, rejected.select("archivo"), ["archivo"], "left_anti"
            )
            changes = accepted.groupBy(*FACT_KEY).agg(*sums(*MEASURES))
            changes = changes.withColumn(FAILURES_IF_NEW, col(FAILURES))
            return _merge(txn, changes, facts.upsert_additive)


def summarize_batch_errors(staged: DataFrame, tables: Tables) -> DataFrame:
    """Return the invalid row count and first invalid row per extract, id column and reason."""
    row_key = ("lote", "id_fila")
    unknown_ids = find_missing_members(staged, tables, keep=row_key)
    null_ids = [
        staged.filter(isnull(key)).select(*row_key, lit(key).alias("column_name"))
        for key in FACT_KEY
    ]
    reason = (
        when(isnull("missing_id"), "null_id").otherwise("unknown_id").alias("reason")
    )
    grouped_errors = union_all([unknown_ids, *null_ids]).groupBy(
        "lote", "column_name", reason
    )
    return grouped_errors.agg(
        count("*").alias("n_rows"), F.min("id_fila").alias("first_row")
    )


def _report_and_merge(
    txn: Transaction, staged: DataFrame, changes: DataFrame, upsert: _Upsert
) -> LoadResult:
    result, _ = run_concurrently(
        txn.spark,
        lambda: _merge(txn, changes, upsert),
        lambda: txn.report(UNRESOLVED_ROWS, facts.filter_unresolved(staged)),
    )
    return result


def _merge(txn: Transaction, changes: DataFrame, upsert: _Upsert) -> LoadResult:
    existing_facts = txn[FACT.name]
    last_id = get_max_id(existing_facts, FACT.primary_key)
    with work_folder(txn.spark) as work_dir:
        txn.replace(
            FACT.name,
            upsert(
                existing_facts, facts.with_spare_ids(changes, last_id, work_dir).rows
            ),
        )
    return LoadResult(txn.version, last_id)
