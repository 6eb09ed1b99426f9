"""Streaming queries that process all available input and return the output they wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.dimensions import get_max_id
from starloom.operators.facts import facts_by_name, stored_id
from starloom.operators.joins import join_lookup
from starloom.queries.trial import (
    create_empty_store,
    restore_deliveries,
    create_store_with_tables,
)
from starloom.schema import DEVICE, FACT, FACT_KEY, LOG, PLACE, STAGED, STAR, TYPED_LOG
from starloom.sources.tables import TableFolder
from starloom.streaming import loads, monitors


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream CSV files from a directory into a typed log, accepting or rejecting whole files."""
    store = create_empty_store(spark)
    loads.ingest_csv(restore_deliveries(spark, data_dir), store).awaitTermination()
    return store.snapshot()[TYPED_LOG.name]


def stream_additive_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load a stream of attempts into the warehouse, counting each exactly once."""
    store = create_store_with_tables(spark, data_dir, STAR)
    max_id = get_max_id(store.snapshot()[FACT.name], FACT.primary_key)
    loads.load_attempts(_stream_log(spark, data_dir), store).awaitTermination()
    return facts_by_name(store.snapshot(), max_id)


def stream_upsert_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of staged rows into the fact table, keeping the latest row per key."""
    store = create_store_with_tables(spark, data_dir, [FACT])
    max_id = get_max_id(store.snapshot()[FACT.name], FACT.primary_key)
    loads.upsert_staged(
        TableFolder(spark, data_dir).stream(STAGED.name), store
    ).awaitTermination()
    tables = store.snapshot()
    joined_df = join_lookup(
        tables[FACT.name], tables[loads.LATEST_ROWS], FACT_KEY, "left"
    )
    return joined_df.select(
        stored_id(FACT.primary_key, max_id), *FACT.values, "id_fila"
    )


def stream_new_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one row per place in the attempt stream that is missing from the warehouse."""
    store = create_empty_store(spark)
    places_df = TableFolder(spark, data_dir)[PLACE.name]
    monitors.new_places(
        _stream_log(spark, data_dir), places_df, store
    ).awaitTermination()
    return store.snapshot()[monitors.NEW_PLACES]


def stream_status_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain attempts and update status per grain to avoid a stale view."""
    store = create_empty_store(spark)
    monitors.live_status(_stream_log(spark, data_dir), store).awaitTermination()
    return store.snapshot()[monitors.LIVE_STATUS]


def stream_daily_os_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running success and failure counts by day and the device dimension's OS."""
    store = create_empty_store(spark)
    devices_df = TableFolder(spark, data_dir)[DEVICE.name]
    monitors.daily_os_counts(
        _stream_log(spark, data_dir), devices_df, store
    ).awaitTermination()
    return store.snapshot()[monitors.DAILY_OS_COUNTS]


def stream_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert when a (place, platform, device) key reaches five failures in a quarter."""
    store = create_empty_store(spark)
    monitors.failure_alerts(_stream_log(spark, data_dir), store).awaitTermination()
    return store.snapshot()[monitors.FAILURE_ALERTS]


def _stream_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableFolder(spark, data_dir).stream(LOG.name)
