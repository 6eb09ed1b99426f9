"""End-to-end loads. Loads into an existing warehouse return all facts with dimension values."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.dimensions import get_max_id
from starloom.operators.facts import facts_by_name
from starloom.plans import load, retraction, views
from starloom.plans.daily import load_daily_facts
from starloom.plans.progress import delivery_days, filter_by_deliveries
from starloom.plans.warehouse import create_star_schema
from starloom.quality.changes import summarize_overwrite_impact
from starloom.queries.trial import (
    create_empty_store,
    read_log,
    restore_deliveries,
    create_store_with_tables,
)
from starloom.schema import FACT, LOG, STAR
from starloom.sources.store import TableStore
from starloom.sources.tables import TableFolder


def load_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log as one batch, overwriting the measures of the grains it covers."""
    return _load_log(spark, data_dir, load.OVERWRITE)


def load_additive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log as one batch, adding its counts to the stored measures."""
    return _load_log(spark, data_dir, load.ADDITIVE)


def preview_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the facts that an overwrite load would insert, update or decrease in value."""
    return summarize_overwrite_impact(
        read_log(spark, data_dir), TableFolder(spark, data_dir)
    )


def load_overwrite_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered CSV files in order, each overwriting the measures of its grains."""
    return _load_files(spark, data_dir, load.OVERWRITE)


def load_additive_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered CSV files in order, each adding its counts to the stored measures."""
    return _load_files(spark, data_dir, load.ADDITIVE)


def resume_additive_load(
    spark: SparkSession, data_dir: str, stop_after: int = 12
) -> DataFrame:
    """Run an additive load per delivery, stopping midway and resuming from the stored state."""
    store = create_store_with_tables(spark, data_dir, STAR)
    log = read_log(spark, data_dir)
    last_id = get_max_id(store.snapshot()[FACT.name], FACT.primary_key)
    load.load_deliveries(store, log, stop_after=stop_after)
    # Simulate restarts by reopening the store from its location until no deliveries are pending.
    while load.load_deliveries(TableStore(spark, store.location), log):
        pass
    return facts_by_name(store.snapshot(), last_id)


def retract_delivery(
    spark: SparkSession, data_dir: str, delivery: date = date(2024, 2, 1)
) -> DataFrame:
    """Run an additive load per delivery, then retract one delivery from the fact table."""
    store = create_store_with_tables(spark, data_dir, STAR)
    last_id = get_max_id(store.snapshot()[FACT.name], FACT.primary_key)
    if delivery.isoformat() in load.load_deliveries(store, read_log(spark, data_dir)):
        retraction.retract_delivery(store, delivery)
    return facts_by_name(store.snapshot(), last_id)


def create_and_load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the star schema, run the initial load with ids in log order, and return the facts."""
    store = create_empty_store(spark)
    create_star_schema(store)
    with store.publish() as draft:
        load.first_load(draft, read_log(spark, data_dir))
    return draft[FACT.name]


def rebuild_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse and its status view from the log, then run the four standard reports."""
    log_path = TableFolder(spark, data_dir).path(LOG.name)
    warehouse_store = create_empty_store(spark)
    report_store = create_empty_store(spark)
    return views.rebuild_and_report(
        spark, log_path, warehouse_store.location, report_store.location
    )


def daily_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily fact table, then merge the latest delivery into the affected days."""
    store = create_empty_store(spark)
    log = read_log(spark, data_dir)
    load_daily_facts(store, filter_by_deliveries(log, delivery_days(log)[:-1]))
    return load_daily_facts(store, log)


def _load_log(spark: SparkSession, data_dir: str, rules: load.LoadRules) -> DataFrame:
    store = create_store_with_tables(spark, data_dir, STAR)
    result = load.load_log(store, read_log(spark, data_dir), rules)
    return facts_by_name(store.snapshot(), result.last_id)


def _load_files(spark: SparkSession, data_dir: str, rules: load.LoadRules) -> DataFrame:
    store = create_store_with_tables(spark, data_dir, STAR)
    csv_dir = restore_deliveries(spark, data_dir)
    result = load.load_csv_folder(spark, csv_dir, store.location, rules)
    return facts_by_name(store.snapshot(), result.last_id)
