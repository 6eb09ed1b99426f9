"""Materialized outputs for analysts: the status view, denormalized facts and standard reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, equal_null, struct

from starloom.operators.sizing import limit_task_size
from starloom.plans.load import first_load
from starloom.plans.staged import overwrite_facts
from starloom.reports.status import STATUS, TOTAL, status_view
from starloom.reports.warehouse import flat_star, standard_reports
from starloom.schema import GRAIN, LOG, PLACE, STAR
from starloom.sources.scratch import materialize, work_folder
from starloom.sources.store import Transaction, TableStore
from starloom.sources.tables import read_table

STATUS_VIEW = "vista_conexion_plataformas"
VIEW_CHANGES = "view_changes"
FLAT_STAR = "flat_star"
REPORTS = "reports"

# Facts store only dimension ids. Joining in the names widens a row by roughly this factor.
_NAMES_WEIGHT = 3


def store_status_view(store: TableStore) -> DataFrame:
    """Materialize the status view, replacing any previous copy, and return the stored rows.

    The view is a snapshot. It does not reflect later loads until it is rebuilt or refreshed.
    """
    with store.publish() as txn:
        _build_view(txn)
    return txn[STATUS_VIEW]


def merge_and_refresh_view(store: TableStore, staged: DataFrame) -> DataFrame:
    """Overwrite facts with staged rows, refresh the materialized view, and return its changed rows.

    If the view was current, it is refreshed incrementally for the places in the staged rows, and
    only the changed rows are written. If other jobs have modified the star schema, it is rebuilt.
    """
    with work_folder(store.spark) as work_dir, store.publish() as txn:
        old_view = txn[STATUS_VIEW]
        was_current = _view_is_current(txn)
        overwrite_facts(txn, staged)
        if was_current:
            return _refresh_places(
                txn, staged.select(PLACE.primary_key).distinct(), work_dir
            )
        _build_view(txn)
        return txn.report(VIEW_CHANGES, _changed_rows(old_view, txn[STATUS_VIEW]))


def export_flat_star(store: TableStore) -> DataFrame:
    """Write and return a denormalized table of the facts with all their dimension attributes."""
    with store.publish() as txn:
        txn.replace(FLAT_STAR, flat_star(txn))
    return txn[FLAT_STAR]


def rebuild_and_report(
    spark: SparkSession, log_path: str, warehouse_path: str, reports_path: str
) -> DataFrame:
    """Rebuild the warehouse from the log at ``log_path`` and generate the standard reports.

    The five tables and the status view are replaced atomically. The reports are then computed
    from the stored tables, written to the store at ``reports_path``, and returned.
    """
    log = read_table(spark, log_path, LOG)
    with TableStore(spark, warehouse_path).publish() as warehouse_txn:
        first_load(warehouse_txn, log)
        _build_view(warehouse_txn)
    with TableStore(spark, reports_path).publish() as reports_txn:
        reports_txn.replace(
            REPORTS, standard_reports(warehouse_txn, warehouse_txn[STATUS_VIEW])
        )
    return reports_txn[REPORTS]


def _build_view(txn: Transaction) -> None:
    tables = {table.name: txn[table.name] for table in STAR}
    with limit_task_size(*tables.values(), weight=_NAMES_WEIGHT):
        txn.replace(STATUS_VIEW, status_view(tables))
    _mark_view_current(txn)


def _refresh_places(txn: Transaction, place_ids: DataFrame, work_dir: str) -> DataFrame:
    """Refresh the view rows for the given places.

    Places with the same natural key share those rows, so they are included too.
    """
    natural_key = struct(*PLACE.natural_key).alias("name")
    places = txn[PLACE.name]
    affected_keys = (
        places.join(place_ids, PLACE.primary_key, "left_semi")
        .select(natural_key)
        .distinct()
    )
    affected_keys = materialize(affected_keys, work_dir)

    def filter_affected(df: DataFrame) -> DataFrame:
        return (
            df.select("*", natural_key)
            .join(affected_keys, "name", "left_semi")
            .drop("name")
        )

    tables = {table.name: txn[table.name] for table in STAR}
    tables[PLACE.name] = materialize(filter_affected(places), work_dir)
    diff = _changed_rows(filter_affected(txn[STATUS_VIEW]), status_view(tables))
    changes = txn.report(VIEW_CHANGES, diff)
    updated_cols = [col("new_total").alias(TOTAL), col("new_status").alias(STATUS)]
    txn.upsert(STATUS_VIEW, changes.select(*GRAIN, *updated_cols), GRAIN)
    _mark_view_current(txn)
    return changes


def _mark_view_current(txn: Transaction) -> None:
    txn.progress[STATUS_VIEW] = txn.fingerprint([table.name for table in STAR])


def _view_is_current(txn: Transaction) -> bool:
    return txn.progress.get(STATUS_VIEW) == txn.fingerprint(
        [table.name for table in STAR]
    )


def _changed_rows(old_view: DataFrame, new_view: DataFrame) -> DataFrame:
    """Return the new or changed rows of ``new_view``. The struct key makes the join null-safe."""
    old, new = (
        view.select(
            struct(*GRAIN).alias("grain"),
            col(TOTAL).alias(f"{prefix}_total"),
            col(STATUS).alias(f"{prefix}_status"),
        )
        for prefix, view in (("old", old_view), ("new", new_view))
    )
    is_unchanged = equal_null("old_total", "new_total") & equal_null(
        "old_status", "new_status"
    )
    changed = new.join(old, "grain", "left").filter(~is_unchanged)
    return changed.select(
        "grain.*", "old_total", "new_total", "old_status", "new_status"
    )
