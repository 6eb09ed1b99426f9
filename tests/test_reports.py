"""Test how the reports handle nulls, ties and thresholds."""

from __future__ import annotations

from starloom.reports import status, warehouse
from starloom.reports.streaks import retry_recovery
from starloom.schema import STAR
from tests.support import (
    assert_rows,
    attempt,
    make_df,
    make_log_df,
    add_row_numbers,
    collect_rows,
)

MEMBERS = {
    "tiempo": [
        (1, 1, 1, 2024, 1),
        (2, 2, 1, 2024, 1),
        (3, 1, 4, 2024, 2),
        (4, *[None] * 4),
    ],
    "ubicacion": [(1, "Salta", "Salta")],
    "plataforma": add_row_numbers(
        (name, "1") for name in ["A", "B", "C", "D", "E", "a", None]
    ),
    "dispositivo": [(1, "TV", "OS"), (2, "Box", None)],
}


def star(spark, *facts: tuple) -> dict:
    rows_by_table = {**MEMBERS, "consumo": add_row_numbers(facts)}
    return {
        table.name: make_df(spark, rows_by_table[table.name], table.schema)
        for table in STAR
    }


def fact(successes, failures, day=1, platform=1, device=1) -> tuple:
    return day, 1, platform, device, successes, failures


def test_fact_with_one_null_measure_counts_in_status_view_but_not_in_ranking(spark):
    tables = star(spark, fact(6, None, day=1), fact(1, 2, day=2))
    assert collect_rows(warehouse.quarter_ranking(tables)) == [(1, 3, 1)]
    assert collect_rows(status.status_view(tables), status.TOTAL, status.STATUS) == [
        (9, "Actualizado")
    ]


def test_null_total_ranks_first_and_null_name_sorts_last_in_ties(spark):
    tables = star(spark, fact(2, 0, 1, 1), fact(None, 9, 3, 2), fact(1, 1, 4, 7))
    assert collect_rows(warehouse.quarter_ranking(tables)) == [
        (1, None, 2),
        (2, 2, 1),
        (2, 2, None),
    ]
    top_df = status.top_platforms(status.status_view(tables))
    assert collect_rows(top_df) == [("B", None, 1), ("A", 2, 2), (None, 2, 2)]


def test_tie_for_fifth_place_is_broken_by_code_point_order(spark):
    tables = star(
        spark, *(fact(1, 0, platform=platform_id) for platform_id in range(1, 8))
    )
    top_df = status.top_platforms(status.status_view(tables))
    assert collect_rows(top_df) == [(name, 1, 1) for name in "ABCDE"]


def test_both_status_thresholds_are_exclusive(spark):
    measures = [(6, 4), (5, 4), (6, 5), (None, 0), (9, None)]
    tables = star(
        spark, *(fact(*pair, platform=n) for n, pair in enumerate(measures, 1))
    )
    view_df = status.status_view(tables).orderBy("nombre_plataforma")
    assert (
        collect_rows(view_df, status.STATUS)
        == [("Actualizado",)] + [("No actualizado",)] * 4
    )


def test_status_thresholds_are_configurable(spark):
    view_df = status.status_view(
        star(spark, fact(2, 8)), success_threshold=1, failure_threshold=9
    )
    assert collect_rows(view_df, status.STATUS) == [("Actualizado",)]


def test_devices_with_null_os_are_grouped_and_sorted_last(spark):
    tables = star(spark, fact(3, None, device=2), fact(1, 2), fact(5, 5, device=99))
    assert collect_rows(warehouse.successes_by_os(tables)) == [("OS", 1), (None, 3)]
    assert collect_rows(warehouse.failures_by_os(tables)) == [("OS", 2), (None, None)]


def test_last_failure_of_trailing_streak_is_not_counted_as_retried(spark):
    log_df = make_log_df(
        spark, [attempt(int(flag)) for flag in "01" + "01" + "001" + "00"]
    )
    assert_rows(retry_recovery(log_df), [("A", 1, 4, 2, 0.5), ("A", 2, 1, 1, 1.0)])
