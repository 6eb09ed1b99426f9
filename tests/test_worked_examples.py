"""Test report and audit queries against hand-computed results on small datasets."""

from __future__ import annotations

from datetime import date
from math import exp, sqrt

import pytest

from starloom.queries.catalog import all_queries
from starloom.schema import TABLES
from tests.support import assert_rows, attempt, add_row_numbers, write_tables

JAN, FEB, MAR, APR, MAY = (date(2024, month, 1) for month in range(1, 6))
UPDATED = "Actualizado"
OUTDATED = "No actualizado"

# Locations 1 and 2 share a name, as do platforms 1 and 3. ID 9 is not in any dimension table.
STAR = {
    "tiempo": [(1, 1, 1, 2024, 1), (2, 1, 4, 2024, 2), (3, 1, 4, 2024, 2)],
    "ubicacion": [
        (1, "x", "P"),
        (2, "x", "P"),
        (3, None, "P"),
        (4, "y", "Q"),
        (5, None, "P"),
    ],
    "plataforma": [(1, "A", "1"), (2, "B", "0"), (3, "A", None)],
    "dispositivo": [(1, "TV", "OS"), (2, "Box", None)],
    "consumo": [
        (10, 1, 1, 1, 1, 4, 1),
        (11, 1, 2, 3, 1, 2, 3),
        (12, 2, 1, 2, 1, 5, 5),
        (13, 1, 3, 2, 2, 7, None),
        (14, 1, 4, 1, 1, 0, 0),
        (15, None, 9, 1, 9, 1, 1),
    ],
}


@pytest.fixture
def check(spark, tmp_path):
    def check_query(query_name: str, expected: list[tuple], log=(), **tables) -> None:
        inputs = (
            dict.fromkeys(TABLES, [])
            | STAR
            | {"intentos": add_row_numbers(log)}
            | tables
        )
        assert_rows(
            all_queries()[query_name](spark, write_tables(tmp_path, inputs)), expected
        )

    return check_query


def attempts(successes: int, failures: int = 0, **overrides) -> list[tuple]:
    return [attempt(1, **overrides)] * successes + [attempt(0, **overrides)] * failures


def staged(
    row_id: int, extract_id: int, city: str | None, location_id: int | None
) -> tuple:
    return row_id, extract_id, "TV", city, "P", 1, "A", 1, 0, 1, location_id, 1, 1


def test_geography_rollup(check):
    cities = [("P", "x", 11, 9, 0.45), ("P", None, 7, 0, 0.0), ("Q", "y", 0, 0, None)]
    provinces = [
        ("province", "P", None, 18, 9, 1 / 3),
        ("province", "Q", None, 0, 0, None),
    ]
    grand_total = ("all", None, None, 18, 9, 1 / 3)
    check(
        "geography_rollup",
        [*(("city", *row) for row in cities), *provinces, grand_total],
    )


def test_platform_os_quarter_cube(check):
    facts = [(1, 1, 1, 1, 1, 4, 1), (2, 1, 1, 3, 2, 2, None), (3, 1, None, 1, 2, 1, 1)]
    facts += [(4, 1, 2, 9, 1, 50, 50)]
    expected = []
    for grouping_id, platform, quarter in [
        (0, "A", 1),
        (1, "A", None),
        (4, None, 1),
        (5, None, None),
    ]:
        expected += [
            (grouping_id, platform, "OS", quarter, 4, 1, 1),
            (grouping_id, platform, None, quarter, 3, 1, 1),
            (grouping_id + 2, platform, None, quarter, 7, 2, 1),
        ]
    check("platform_os_quarter_cube", expected, consumo=facts)


def test_top_platforms_per_place(check):
    platforms = [
        (n, name, "1") for n, name in enumerate(["a", "B", "C", "D", "E", "F", None])
    ]
    facts = [
        (n, 1, 1, n, 1, count, None) for n, count in enumerate([2, 9, 5, 4, 3, 2, 99])
    ]
    facts += [(7, 1, 2, 3, 1, None, 1), (8, 1, 3, 1, 1, 1, 1)]
    ranked = [("B", 9, 1), ("C", 5, 2), ("D", 5, 2), ("E", 3, 4), ("F", 2, 5)]
    expected = [("x", "P", *row) for row in ranked]
    check("top_platforms_per_place", expected, plataforma=platforms, consumo=facts)


def test_outdated_devices(check):
    check("outdated_devices", [("TV", 3, 2, 2 / 3, 2), ("Box", 1, 1, 1.0, 1)])


def test_status_threshold_sweep(check):
    # The view's (success, failure) totals are (6, 4), (5, 5), (0, 0) and (7, null).
    counts = {(ok, failed): 0 for ok in range(1, 11) for failed in range(1, 11)}
    counts |= {(ok, failed): 1 for ok in range(1, 6) for failed in range(5, 11)}
    counts |= {(ok, failed): 2 for ok in range(1, 5) for failed in range(6, 11)}
    check(
        "status_threshold_sweep",
        [(*pair, count, 10 * count) for pair, count in counts.items()],
    )


def test_platform_overlap(check):
    check("platform_overlap", [("A", "B", 1, 1 / 4)])


def test_export_flat_star(check):
    expected = [
        (10, 1, "x", "P", "A", "TV", "1", "OS", 4, 1),
        (11, 1, "x", "P", "A", "TV", None, "OS", 2, 3),
        (12, 2, "x", "P", "B", "TV", "0", "OS", 5, 5),
        (13, 1, None, "P", "B", "Box", "0", None, 7, None),
        (14, 1, "y", "Q", "A", "TV", "1", "OS", 0, 0),
    ]
    check("export_flat_star", expected)


def test_unused_members(check):
    check("unused_members", [("tiempo", 3), ("ubicacion", 5)])


def test_check_unique(check):
    facts = [*STAR["consumo"], (8, 1, 1, 1, 1, 0, 0), (9, None, 9, 1, 9, 0, 0)]
    new_locations = [(7, "a", "b"), (7, "c", "d"), (None, "e", "f"), (8, "a", "b")]
    expected = [
        ("tiempo", "1|4|2024", 2, 2),
        ("ubicacion", "x|P", 2, 1),
        ("plataforma", "A", 2, 1),
        ("consumo", "1|1|1|1", 2, 8),
        ("ubicacion_nueva", "7", 2, 7),
        ("ubicacion_nueva", None, 1, None),
    ]
    check("check_unique", expected, consumo=facts, ubicacion_nueva=new_locations)


def test_check_foreign_keys(check):
    expected = [
        ("consumo", 15, "id_ubicacion", 9),
        ("consumo", 15, "id_dispositivo", 9),
    ]
    rows = [staged(1, 1, "x", 1), staged(2, 1, "x", None), staged(3, 1, "x", 8)]
    check(
        "check_foreign_keys",
        [*expected, ("extracto", 3, "id_ubicacion", 8)],
        extracto=rows,
    )


def test_check_lengths(check):
    new_locations = [(None, " " * 256, "😀" * 255)] * 2
    expected = [("ubicacion_nueva", None, "ciudad", 256)] * 2 + [
        ("plataforma", 1, "conexion", 300)
    ]
    check(
        "check_lengths",
        expected,
        ubicacion_nueva=new_locations,
        plataforma=[(1, None, "é" * 300)],
    )


def test_check_staged_names(check):
    rows = [staged(1, 1, "x", 2), staged(2, 1, "X", 1), staged(3, 1, "x", 4)]
    rows += [staged(4, 2, "", 3), staged(5, 2, "z", 9), staged(6, 2, "z", None)]
    check("check_staged_names", [(1, 3, 2, 2), (2, 3, 0, None)], extracto=rows)


def test_preview_overwrite(check):
    log = (
        attempts(3, 2, place="x, P")
        + attempts(1, place="y, Q")
        + attempts(1, 4, place="new, P")
    )
    log += attempts(5, 5, place="x, P", platform="B", day="2024-06-30")
    check(
        "preview_overwrite",
        [(1, "A", 1, 2, 1, 1, 5)],
        log + attempts(0, 9, device="Box"),
    )


def test_lost_failures(check):
    log = attempts(0, 2) + attempts(1, day="2023-03-31") + attempts(0, 3, device="Box")
    log += attempts(1, 1, day="2024-04-01") + attempts(4, platform="B")
    check("lost_failures", [("A", 1, 5, 1, 3, 0.6), ("A", 2, 1, 0, 0, 0.0)], log)


def test_load_mode_difference(check):
    counts = {FEB: (0, 1), MAR: (3, 2), APR: (1, 4), MAY: (0, 8)}
    log = [row for day, pair in counts.items() for row in attempts(*pair, delivery=day)]
    expected = [(1, "Salta", "Salta", "A", "TV", 4, 15, 1, 4, 14)]
    check("load_mode_difference", expected, log + attempts(0, 1, platform="B"))


def test_os_attribution_gap(check):
    devices = [(1, "TV", "OS"), (2, "Box", None), (3, "TV", "Later")]
    log = (
        attempts(2, 1)
        + attempts(0, 1, system=None)
        + attempts(1, device="Box", system=None)
    )
    expected = [
        ("OS", "OS", 2, 1, True),
        (None, "OS", 0, 1, False),
        (None, None, 1, 0, True),
    ]
    check(
        "os_attribution_gap",
        expected,
        log + attempts(5, device="New"),
        dispositivo=devices,
    )


def test_profile_log(check):
    log = [attempt(-12, "soon", "", "a", None), attempt(0, None, "", "B", None, "😀")]
    expected = [
        ("fecha", 1, 1, 4, "soon", 1),
        ("localidad", 0, 1, 0, "", 2),
        ("plataforma", 0, 2, 1, "B", 1),
        ("dispositivo", 2, 0, None, None, None),
        ("sistema_operativo", 0, 2, 2, "OS", 1),
        ("conexion_exitosa", 0, 2, 3, "-12", 1),
    ]
    check("profile_log", expected, log)


def test_delivery_audit(check):
    log = [
        attempt(day="2024-1-1"),
        attempt(day="2023-12-31", place="a, b, c"),
        attempt(day=None),
    ]
    log += [attempt(day=None, delivery=MAR)] * 2 + [
        attempt(day="2024-02-30", delivery=MAR)
    ]
    expected = [
        (FEB, 3, 1, 1, 0, date(2023, 12, 31), JAN),
        (MAR, 3, 1, 0, 2, None, None),
    ]
    check("delivery_audit", expected, log)


def test_delivery_lag(check):
    log = attempts(2, 1, day="2024-01-31") + attempts(1, delivery=APR) + [attempt(None)]
    check("delivery_lag", [(JAN, 1, 3, 0.75), (JAN, 3, 1, 1.0)], log)


def test_repair_missing_province(check):
    locations = [*STAR["ubicacion"], (6, "y", "R"), (7, "z", None)]
    log = [attempt(place=location) for location in ("x", "y", "z", "x ", "x, P", None)]
    expected = [(1, "x", 1, "repaired", "P"), (2, "y", 2, "ambiguous", None)]
    expected += [(3, "z", 0, "unknown", None), (4, "x ", 0, "unknown", None)]
    check("repair_missing_province", expected, log, ubicacion=locations)


def test_year_quarter_ranking(check):
    log = (
        attempts(1, 1)
        + attempts(2, day="2023-03-31")
        + attempts(0, 1, day="2021-01-01")
    )
    expected = [(2024, 1, 2, 1, 2), (2023, 1, 2, 1, None), (2021, 1, 1, 3, None)]
    check("year_quarter_ranking", expected, log)


def test_status_transitions(check):
    log = (
        attempts(6, 4, day="2023-12-31")
        + attempts(6, 5)
        + attempts(5, day="2024-07-01")
    )
    expected = [(2023, 4, "Sin datos", UPDATED, 1), (2024, 1, UPDATED, OUTDATED, 1)]
    expected += [(2024, 3, "Sin datos", OUTDATED, 2)]
    check(
        "status_transitions",
        expected,
        log + attempts(1, day="2024-09-30", device="Box"),
    )


def test_platform_share_trend(check):
    log = attempts(2, 1) + attempts(1, platform="B") + attempts(1, day="2024-02-01")
    log += attempts(1, day="2024-02-29", place="y, Q") + attempts(1, day="2024-04-01")
    expected = [("A", JAN, 3, 0.75, 1, 1, 0), ("B", JAN, 1, 0.25, 1, 1, 0)]
    expected += [("A", FEB, 2, 1.0, 2, 1, 1), ("A", APR, 1, 1.0, 1, 0, 0)]
    check("platform_share_trend", expected, log)


def test_rolling_failure_rate(check):
    log = attempts(0, 1, day="2024-01-01") + attempts(3, day="2024-01-07", delivery=MAY)
    log += attempts(1, 1, day="2024-01-08", place="Orán, Salta")
    daily_metrics = [(1, 1, 1, 1.0), (7, 4, 1, 0.25), (8, 5, 1, 0.2)]
    expected = [
        ("A", "Salta", date(2024, 1, day), *metrics) for day, *metrics in daily_metrics
    ]
    check("rolling_failure_rate", expected, log)


def test_outage_episodes(check):
    counts = {1: (4, 5), 2: (0, 6), 4: (0, 5), 5: (5, 5), 6: (0, 4)}
    log = [
        row
        for day, pair in counts.items()
        for row in attempts(*pair, day=f"2024-1-{day}")
    ]
    jan_2, jan_4 = date(2024, 1, 2), date(2024, 1, 4)
    check(
        "outage_episodes",
        [("A", JAN, jan_2, 2, 4, 11), ("A", jan_4, jan_4, 1, 0, 5)],
        log,
    )


def test_device_os_history(check):
    os_by_month = {1: "aB", 3: "BBa", 4: "a", 5: "B"}
    log = [
        attempt(None, f"2024-{m}-9", system=name)
        for m in os_by_month
        for name in os_by_month[m]
    ]
    expected = [
        ("TV", 1, "B", JAN, APR),
        ("TV", 2, "a", APR, MAY),
        ("TV", 3, "B", MAY, None),
    ]
    check(
        "device_os_history", expected, log + attempts(9, day="2024-02-01", system=None)
    )


def test_platform_os_conflicts(check):
    log = (
        attempts(0, 20)
        + attempts(20, platform="B", system=None)
        + attempts(20, system="X")
    )
    ci_lower_factor = exp(-1.96 * sqrt(2 / 20.5 + 6 / 0.5))
    expected = [("A", "OS", 20, 20, 41.0**2, 41**2 * ci_lower_factor, False)]
    expected += [("A", "X", 20, 0, 41**-2, 41**-2 * ci_lower_factor, False)]
    check("platform_os_conflicts", expected, log)


def test_drop_resent_rows(check):
    deliveries = {
        JAN: "abcdefg.abcde",
        FEB: "xbcdefgy.abcd",
        MAR: "efgxb",
        APR: "cdefgy.",
    }
    log = [
        attempt(platform=None if platform == "." else platform, delivery=delivery_date)
        for delivery_date, platforms in deliveries.items()
        for platform in platforms
    ]
    resent = {*range(15, 21), *range(22, 27), *range(32, 39)}
    check(
        "drop_resent_rows",
        [row for row in add_row_numbers(log) if row[0] not in resent],
        log,
    )
