"""Streaming queries that maintain live views and alert tables from raw attempts.

Rows can arrive months late and must still be counted, so there is no watermark. The state holds
counts per group rather than individual attempts, and micro-batches are partially aggregated
before the shuffle.

A store supports a single writer, so concurrent streams each need their own store.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, nvl2
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.measures import FAILURE_THRESHOLD, is_failure, outcome_counts
from starloom.operators.attempts import count_outcomes, filter_countable, normalize
from starloom.operators.batches import creates_fact
from starloom.operators.dimensions import except_rows, stored_operating_systems
from starloom.operators.joins import join_lookup
from starloom.reports.status import classify_status
from starloom.schema import DEVICE, GRAIN, PLACE
from starloom.sources.store import Transaction, TableStore
from starloom.streaming.sink import create_if_missing, publish_stream

LIVE_STATUS = "live_status"
DAILY_OS_COUNTS = "daily_os_counts"
NEW_PLACES = "new_places"
FAILURE_ALERTS = "failure_alerts"


def live_status(
    log_df: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Maintain attempt counts and update status for each grain key with at least one success."""
    status_df = classify_status(count_outcomes(log_df).filter(creates_fact()))
    return _upsert_streaming_aggregate(status_df, store, LIVE_STATUS, GRAIN, interval)


def daily_os_counts(
    log_df: DataFrame,
    devices_df: DataFrame,
    store: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain success and failure counts per day and operating system.

    The operating system is looked up in ``devices_df``. For an unmatched device, it falls back to
    the value reported by the attempt.
    """
    operating_system = nvl2(DEVICE.primary_key, "stored_os", "sistema_operativo")
    counts_df = (
        join_lookup(
            filter_countable(log_df),
            stored_operating_systems(devices_df),
            ["tipo_dispositivo"],
            "left",
        )
        .groupBy("fecha", operating_system.alias("sistema_operativo"))
        .agg(*outcome_counts("successes", "failures"))
    )
    return _upsert_streaming_aggregate(
        counts_df, store, DAILY_OS_COUNTS, ("fecha", "sistema_operativo"), interval
    )


def new_places(
    log_df: DataFrame,
    places_df: DataFrame,
    store: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Record each place missing from ``places_df`` once, when it is first seen.

    The output table serves as the deduplication state. Streaming deduplication would send every
    attempt for a hot key to one task, whereas a micro-batch is deduplicated before its shuffle.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        known_places_df = places_df.select(*batch_df.columns).union(txn[NEW_PLACES])
        txn.append(NEW_PLACES, except_rows(batch_df, known_places_df))

    place_keys_df = normalize(log_df).select(*PLACE.natural_key)
    create_if_missing(store, NEW_PLACES, place_keys_df.schema)
    return publish_stream(place_keys_df, store, NEW_PLACES, process_batch, interval)


def failure_alerts(
    log_df: DataFrame,
    store: TableStore,
    interval: str | None = None,
    threshold: int = FAILURE_THRESHOLD,
) -> StreamingQuery:
    """Record one alert per grain key and year as soon as its failure count reaches ``threshold``.

    The default threshold is the number of failures that rules out an up-to-date status.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        txn.append(
            FAILURE_ALERTS,
            batch_df.join(txn[FAILURE_ALERTS], batch_df.columns, "left_anti"),
        )

    failure_counts_df = (
        filter_countable(log_df).filter(is_failure()).groupBy("anio", *GRAIN).count()
    )
    alerts_df = failure_counts_df.filter(col("count") >= threshold).drop("count")
    create_if_missing(store, FAILURE_ALERTS, alerts_df.schema)
    return publish_stream(
        alerts_df, store, FAILURE_ALERTS, process_batch, interval, "update"
    )


def _upsert_streaming_aggregate(
    df: DataFrame,
    store: TableStore,
    table_name: str,
    key_columns: Sequence[str],
    interval: str | None,
) -> StreamingQuery:
    """Upsert a streaming aggregate, writing only the groups that each micro-batch changes."""
    create_if_missing(store, table_name, df.schema)
    return publish_stream(
        df,
        store,
        table_name,
        lambda txn, batch_df: txn.upsert(table_name, batch_df, key_columns),
        interval,
        "update",
    )
