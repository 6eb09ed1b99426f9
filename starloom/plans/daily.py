"""A daily-grain fact table for queries that the warehouse's quarterly grain cannot answer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import year

from starloom.functions.measures import sums
from starloom.operators.attempts import count_outcomes
from starloom.plans.progress import DeliveryRecord, filter_by_deliveries
from starloom.schema import COMBINATION, MEASURES
from starloom.sources.scratch import materialize, work_folder
from starloom.sources.store import Transaction, TableStore

DAILY_FACTS = "consumo_diario"
DAILY_GRAIN = ("fecha", *COMBINATION)

_APPLIED_DELIVERIES = DeliveryRecord(DAILY_FACTS)


def load_daily_facts(store: TableStore, log: DataFrame) -> DataFrame:
    """Load the log's pending deliveries into the daily table, and return the updated table.

    Late-arriving rows count toward their event date. The table is partitioned by month, and only
    the affected partitions are read and rewritten. Deliveries already loaded are skipped.
    """
    with work_folder(store.spark) as work, store.publish() as txn:
        pending_days = _APPLIED_DELIVERIES.pending(txn, log)
        counts = count_outcomes(filter_by_deliveries(log, pending_days), DAILY_GRAIN)
        if DAILY_FACTS in txn:
            counts = _merge_stored_counts(materialize(counts, work), txn)
        txn.replace_partitions(
            DAILY_FACTS, counts.withColumn("month", _month_key()), "month"
        )
        _APPLIED_DELIVERIES.add(txn, pending_days)
    return txn[DAILY_FACTS]


def _merge_stored_counts(counts: DataFrame, txn: Transaction) -> DataFrame:
    """Sum the new and stored counts for the affected month partitions."""
    months = [month for (month,) in counts.select(_month_key()).distinct().collect()]
    combined = counts.unionByName(txn.partitions(DAILY_FACTS, months))
    return combined.groupBy(*DAILY_GRAIN).agg(*sums(*MEASURES))


def _month_key() -> Column:
    return year("fecha") * 100 + F.month("fecha")
