"""Checkpoint state that jobs resume from: applied deliveries and id high-water marks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from starloom.errors import ConcurrentWriteError
from starloom.operators.dimensions import get_max_ids
from starloom.schema import DIMENSIONS, STAR
from starloom.sources.store import Transaction, Snapshot

_TAKEN_IDS = "taken_ids"


@dataclass(frozen=True)
class DeliveryRecord:
    """A checkpoint of the deliveries applied to a table, as ISO dates.

    The checkpoint is part of the store's manifest, so it is updated atomically with the table. A
    delivery must be complete when it is first seen, since it is never read again.
    """

    table: str

    @property
    def _key(self) -> str:
        return f"deliveries/{self.table}"

    def applied(self, snapshot: Snapshot) -> list[str]:
        """Return the deliveries applied so far, in load order."""
        return list(snapshot.progress.get(self._key, ()))

    def pending(self, snapshot: Snapshot, log: DataFrame) -> list[str]:
        """Return the log's deliveries that have not been applied yet, oldest first."""
        applied = set(self.applied(snapshot))
        return [day for day in delivery_days(log) if day not in applied]

    def add(self, txn: Transaction, days: Sequence[str]) -> None:
        """Mark the given deliveries as applied."""
        applied = self.applied(txn)
        if not set(applied).isdisjoint(days):
            raise ConcurrentWriteError(
                f"another job has just added deliveries to {self.table}"
            )
        self.reset(txn, [*applied, *days])

    def reset(self, txn: Transaction, days: Sequence[str]) -> None:
        """Replace the list of applied deliveries with ``days``."""
        txn.progress[self._key] = list(days)


def taken_ids(snapshot: Snapshot) -> dict[str, int]:
    """Return the high-water mark per primary key. Scans only if the cache is missing or stale."""
    cached = snapshot.progress.get(_TAKEN_IDS)
    if cached and cached["tables"] == _star_fingerprint(snapshot):
        return cached["ids"]
    return get_max_ids(snapshot, [dim for dim in DIMENSIONS if dim.name in snapshot])


def cache_max_ids(txn: Transaction, max_ids: Mapping[str, int]) -> None:
    """Cache the max ids to save the next job a scan. Any star schema write invalidates them."""
    txn.progress[_TAKEN_IDS] = {"tables": _star_fingerprint(txn), "ids": dict(max_ids)}


def _star_fingerprint(snapshot: Snapshot) -> str:
    return snapshot.fingerprint(
        [table.name for table in STAR if table.name in snapshot]
    )


def delivery_days(log: DataFrame) -> list[str]:
    """Return the log's deliveries as ISO dates, oldest first. There is at most one per day."""
    days = log.select("entrega").distinct().select(col("entrega").cast("string"))
    return sorted(day for (day,) in days.collect())


def filter_by_deliveries(log: DataFrame, days: Sequence[str]) -> DataFrame:
    """Filter the log to the given ISO delivery dates, using a predicate that can be pushed down."""
    return log.filter(col("entrega").isin([lit(day).cast("date") for day in days]))
