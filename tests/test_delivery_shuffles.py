"""Tests for shuffles and intermediate data size when loading a log incrementally by delivery."""

from __future__ import annotations

from datetime import date
from itertools import product

from starloom.operators import facts
from starloom.operators.summary import LogSummary, summarize
from starloom.plans import load
from starloom.schema import MEASURES, PLACE
from starloom.session import settings
from tests.support import (
    assert_rows,
    attempt,
    make_log_df,
    get_executed_plan,
    collect_rows,
)

DAYS = [date(2024, 1, 1), date(2024, 2, 1)]


def test_counts_are_shuffled_once_for_facts_and_contributions(
    spark, warehouse, monkeypatch
):
    original_counts = LogSummary.grain_counts
    original_spare_ids = facts.with_spare_ids
    calls = []
    plans = []
    monkeypatch.setattr(
        LogSummary,
        "grain_counts",
        lambda self: calls.append(self) or original_counts(self),
    )
    monkeypatch.setattr(
        facts,
        "with_spare_ids",
        lambda *args: plans.append(get_executed_plan(args[0]))
        or original_spare_ids(*args),
    )
    log_df = make_log_df(
        spark, [attempt(flag, delivery=day) for flag, day in zip((1, 0), DAYS)]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        load.load_deliveries(warehouse, log_df)
    city_exchanges = [
        line
        for line in plans[0].splitlines()
        if "Exchange" in line and "ciudad" in line
    ]
    assert len(calls) == 1
    assert len(city_exchanges) == 2, "one for the counts and one for the places"
    contributions_df = warehouse.snapshot()[load.CONTRIBUTIONS].select(
        "entrega", *MEASURES
    )
    assert_rows(contributions_df, [(DAYS[0], 1, 0), (DAYS[1], 0, 1)])


def test_summary_stores_places_only_in_count_rows(spark, tmp_path):
    log_df = make_log_df(
        spark, [attempt(None, platform=None, delivery=day) for day in DAYS * 2]
    )
    summary = summarize(log_df, "entrega", str(tmp_path))
    assert summary.rows.filter("ciudad IS NOT NULL").count() == len(DAYS)
    first_rows = [("Salta", "Salta", day, seq) for seq, day in enumerate(DAYS, 1)]
    assert_rows(summary.sightings(PLACE), first_rows)


def test_stored_counts_are_sorted_by_delivery_and_platform(spark, tmp_path):
    rows = [
        attempt(place=f"{city}, Salta", platform=platform, delivery=day)
        for city, platform, day in product(range(20), "ABC", DAYS)
    ]
    summary = summarize(make_log_df(spark, rows), "entrega", str(tmp_path))
    stored_rows = collect_rows(summary.grain_counts(), "entrega", "nombre_plataforma")
    assert stored_rows == sorted(20 * list(product(DAYS, "ABC")))
