"""Retract an incorrectly loaded delivery from the fact table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, struct, zeroifnull

from starloom.errors import IntegrityError, StarloomError
from starloom.functions.measures import total
from starloom.plans.load import (
    APPLIED_DELIVERIES,
    CONTRIBUTIONS,
    RETRACTABLE_DELIVERIES,
)
from starloom.schema import FACT, FAILURES, MEASURES, SUCCESSES
from starloom.sources.scratch import materialize, work_folder
from starloom.sources.store import TableStore

RETRACTIONS = "retractions"


def retract_delivery(store: TableStore, delivery_date: date) -> None:
    """Subtract the contributions of a delivery loaded by ``load_deliveries`` from the facts.

    Other deliveries' contributions, null measures and all dimension members are preserved. A fact
    inserted by a delivery is deleted if both measures drop to zero. The facts are committed
    atomically with an audit row in ``retractions``. The delivery stays marked as applied, so it
    is not reloaded.

    Raises without changing anything if the delivery was never applied, is already retracted, or
    has facts that have since been merged into others. Retract before any overwrite load:
    overwritten measures no longer include the delivery, but its counts would still be subtracted.
    """
    day = delivery_date.isoformat()
    key = FACT.primary_key
    with work_folder(store.spark) as work_dir, store.publish() as txn:
        retractable = RETRACTABLE_DELIVERIES.applied(txn)
        if day not in APPLIED_DELIVERIES.applied(txn):
            raise StarloomError(f"the delivery of {day} was never applied")
        if day not in retractable:
            raise StarloomError(
                f"the delivery of {day} is already retracted, or came by a rebuild"
            )
        contributions = materialize(
            _delivery_contributions(txn[CONTRIBUTIONS], delivery_date), work_dir
        )
        existing_facts = txn[FACT.name]
        if not contributions.join(existing_facts, key, "left_anti").isEmpty():
            raise IntegrityError(
                f"facts that the delivery of {day} added to no longer exist"
            )

        adjusted_measures = {
            name: col(name) - zeroifnull(f"given.{name}") for name in MEASURES
        }
        should_delete = col("inserted") & (col(SUCCESSES) == 0) & (col(FAILURES) == 0)
        corrected = existing_facts.join(contributions, key, "left").withColumns(
            adjusted_measures
        )
        txn.replace(
            FACT.name,
            corrected.filter(~should_delete.eqNullSafe(True)).select(*FACT.columns),
        )
        totals = (total(f"given.{name}").alias(name) for name in MEASURES)
        audit_record = contributions.agg(
            lit(delivery_date).alias("entrega"), count("*").alias("facts"), *totals
        )
        txn.report(RETRACTIONS, audit_record)
        RETRACTABLE_DELIVERIES.reset(
            txn, [other for other in retractable if other != day]
        )


def _delivery_contributions(contributions: DataFrame, delivery_date: date) -> DataFrame:
    """Return, per fact, a delivery's counts (``given``) and whether any delivery inserted it."""
    key = FACT.primary_key
    delivery_rows = contributions.filter(col("entrega") == delivery_date)
    inserted_ids = contributions.filter("inserted").select(key, "inserted").distinct()
    return delivery_rows.select(key, struct(*MEASURES).alias("given")).join(
        inserted_ids, key, "left"
    )
