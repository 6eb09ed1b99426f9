"""Tests for loads: worked examples, parity with the row-by-row reference and failure handling."""

from __future__ import annotations

import csv
from collections import defaultdict
from datetime import date
from pathlib import Path

import pytest

from starloom.errors import ConcurrentWriteError, IntegrityError, StarloomError
from starloom.operators.facts import facts_by_name
from starloom.plans import load, views
from starloom.plans.csv_intake import FILE_VERDICTS
from starloom.plans.extract import EXTRACT
from starloom.plans.load import ADDITIVE, OVERWRITE, LoadRules, Mode
from starloom.plans.warehouse import adopt_tables, create_star_schema
from starloom.reports import status
from starloom.reports import warehouse as reports
from starloom.schema import (
    DIMENSIONS,
    EXTRACT_COLUMNS,
    FACT,
    FAILURES,
    MEASURES,
    STAR,
    TIME,
)
from starloom.sources.store import Transaction, TableStore
from starloom.sources.tables import TableFolder
from tests.odd_tables import HEADER, generate_edge_case_tables
from tests.row_by_row import RowByRowWarehouse, typed
from tests.support import (
    assert_rows,
    attempt,
    make_df,
    make_log_df,
    add_row_numbers,
    collect_rows,
    write_tables,
)

PARANA = "Paraná, Entre Ríos"
ROSARIO = "Rosario, Santa Fe"


def repeat_attempts(*specs: tuple) -> list[tuple]:
    return [
        attempt(flag, *fields) for *fields, flag, count in specs for _ in range(count)
    ]


FIRST_LOG = repeat_attempts(
    ("2024-01-15", PARANA, "A", "TV-1", "OS-A", 1, 6),
    ("2024-02-20", PARANA, "A", "TV-1", "OS-A", 0, 4),
    ("2024-04-10", ROSARIO, "B", "TV-2", "OS-B", 1, 5),
    ("2024-07-01", ROSARIO, "C", "TV-2", "OS-B", 0, 5),
    ("2024-07-02", ROSARIO, "C", "TV-2", "OS-B", 1, 6),
    ("2024-10-05", "Colón, Entre Ríos", "D", "TV-3", "OS-A", 0, 3),
    ("2023-03-31", "Colón, Buenos Aires", "E", "TV-1", "OS-Z", 1, 1),
    ("2024-01-15", "Colón, Buenos Aires", "E", "TV-1", "OS-A", 1, 1),
    ("2024-12-31", PARANA, "F", "TV-3", "OS-A", 1, 2),
    ("2024-10-05", PARANA, "G", "TV-3", "OS-A", 1, 3),
)
SECOND_LOG = repeat_attempts(
    ("2024-03-01", PARANA, "A", "TV-1", "OS-A", 1, 2),
    ("2024-05-05", ROSARIO, "B", "TV-2", "OS-B", 0, 2),
    ("2024-11-11", "Colón, Entre Ríos", "D", "TV-3", "OS-A", 1, 1),
)
FIRST_MEASURES = {
    "A": (6, 4),
    "B": (5, 0),
    "C": (6, 5),
    "E": (2, 0),
    "F": (2, 0),
    "G": (3, 0),
}


def measures_by_platform(store: TableStore) -> dict[str, tuple]:
    rows = collect_rows(
        facts_by_name(store.snapshot(), 0), "nombre_plataforma", *MEASURES
    )
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1:] for row in rows}


def collect_star_rows(store: TableStore) -> dict[str, set]:
    snapshot = store.snapshot()
    return {table.name: set(collect_rows(snapshot[table.name])) for table in STAR}


def write_csv(path: Path, attempts: list[tuple]) -> None:
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([HEADER.split(","), *(row[1:] for row in attempts)])


def assert_same_warehouse(
    store: TableStore, last_id: int, reference: RowByRowWarehouse
) -> None:
    snapshot = store.snapshot()
    assert_rows(facts_by_name(snapshot, last_id), reference.facts_by_name())
    for dimension in DIMENSIONS:
        members_df = snapshot[dimension.name].orderBy(dimension.primary_key)
        assert collect_rows(members_df, *dimension.values) == reference.members(
            dimension
        )


@pytest.fixture(scope="module")
def first_loaded(spark, tmp_path_factory):
    store = TableStore(spark, str(tmp_path_factory.mktemp("first")))
    with store.publish() as txn:
        load.first_load(txn, make_log_df(spark, FIRST_LOG))
    return store.snapshot()


def test_initial_load_assigns_surrogate_keys_from_first_occurrence(first_loaded):
    assert_rows(
        first_loaded["ubicacion"],
        [
            (1, "Paraná", "Entre Ríos"),
            (11, "Rosario", "Santa Fe"),
            (27, "Colón", "Entre Ríos"),
            (30, "Colón", "Buenos Aires"),
        ],
    )
    assert_rows(
        first_loaded["plataforma"],
        zip([1, 11, 16, 27, 30, 32, 34], "ABCDEFG", "1100111"),
    )
    devices = [(1, "TV-1", "OS-A"), (11, "TV-2", "OS-B"), (27, "TV-3", "OS-A")]
    assert_rows(first_loaded["dispositivo"], devices)
    assert_rows(
        first_loaded["tiempo"].select("id_tiempo"), zip([1, 7, 11, 16, 21, 27, 30, 32])
    )
    assert_rows(
        first_loaded["consumo"].select(*FACT.values),
        [
            (1, 1, 1, 1, 6, 4),
            (11, 11, 11, 11, 5, 0),
            (16, 11, 16, 11, 6, 5),
            (1, 30, 30, 1, 2, 0),
            (27, 1, 32, 27, 2, 0),
            (27, 1, 34, 27, 3, 0),
        ],
    )


def test_reports_after_initial_load(first_loaded):
    view_df = status.status_view(first_loaded)
    quarters = [(1, 12, 1), (2, 11, 3), (3, 5, 2), (3, 5, 4)]
    platforms = [("C", 11, 1), ("A", 10, 2), ("B", 5, 3), ("G", 3, 4), ("E", 2, 5)]
    assert collect_rows(reports.quarter_ranking(first_loaded)) == quarters
    assert collect_rows(reports.successes_by_os(first_loaded)) == [
        ("OS-A", 13),
        ("OS-B", 11),
    ]
    assert collect_rows(reports.failures_by_os(first_loaded)) == [
        ("OS-A", 4),
        ("OS-B", 5),
    ]
    assert collect_rows(status.top_platforms(view_df)) == platforms
    assert collect_rows(
        view_df.filter(f"{status.STATUS} = 'Actualizado'"), "nombre_plataforma"
    ) == [("A",)]


@pytest.mark.parametrize(
    ("rules", "changed"),
    [
        (OVERWRITE, {"A": (2, 0), "D": (1, 0)}),
        (ADDITIVE, {"A": (8, 4), "B": (5, 2), "D": (1, 0)}),
        (LoadRules(Mode.OVERWRITE, True), {"A": (2, 0), "B": (0, 2), "D": (1, 0)}),
        (LoadRules(Mode.ADDITIVE, True), {"A": (8, 4), "B": (5, 2), "D": (1, 3)}),
    ],
)
def test_files_load_in_order_and_invalid_file_is_rejected(
    spark, warehouse, tmp_path, rules, changed
):
    write_csv(tmp_path / "in" / "1.csv", FIRST_LOG)
    write_csv(tmp_path / "in" / "2.csv", SECOND_LOG)
    write_csv(
        tmp_path / "in" / "3.csv", [attempt(platform="Z"), attempt(day="2024-02-30")]
    )

    load.load_csv_folder(spark, str(tmp_path / "in"), warehouse.location, rules)

    snapshot = warehouse.snapshot()
    assert measures_by_platform(warehouse) == FIRST_MEASURES | changed
    assert_rows(snapshot["plataforma"], zip(range(1, 8), "ABCDEFG", "1100111"))
    assert_rows(
        snapshot[FILE_VERDICTS].select(
            "archivo", "accepted", "first_bad_line", "reason"
        ),
        [
            ("1.csv", True, None, None),
            ("2.csv", True, None, None),
            ("3.csv", False, 3, "bad_date"),
        ],
    )


def test_overwrite_load_is_idempotent(spark, warehouse):
    load.load_log(warehouse, make_log_df(spark, FIRST_LOG), OVERWRITE)
    after_first_load = collect_star_rows(warehouse)
    load.load_log(warehouse, make_log_df(spark, FIRST_LOG), OVERWRITE)
    assert collect_star_rows(warehouse) == after_first_load


def test_repeated_additive_load_doubles_both_measures(spark, warehouse):
    for runs in (1, 2):
        load.load_log(warehouse, make_log_df(spark, FIRST_LOG), ADDITIVE)
        expected = {
            name: (ok * runs, failed * runs)
            for name, (ok, failed) in FIRST_MEASURES.items()
        }
        assert measures_by_platform(warehouse) == expected


@pytest.mark.parametrize("rules", [OVERWRITE, ADDITIVE])
def test_load_reconciles_row_counts_and_writes_extract(spark, warehouse, rules):
    log_rows = [attempt(), attempt(0), attempt(0, platform="B"), attempt(place="Salta")]
    log_rows += [attempt(0, day="soon"), attempt(place="a, b, c")]

    version = load.load_log(warehouse, make_log_df(spark, log_rows), rules).version

    snapshot = warehouse.snapshot()
    assert_rows(
        snapshot[load.QUARANTINE],
        [
            (5, "bad_date", *log_rows[4][1:], version),
            (6, "bad_place", *log_rows[5][1:], version),
        ],
    )
    assert_rows(
        snapshot[load.LOAD_TOTALS],
        [
            ("successes", 3, 1, 2, 1, 1, 0, version),
            ("failures", 3, 1, 2, 1, 0, 1, version),
        ],
    )
    expected_row = dict(
        zip(EXTRACT_COLUMNS, ["TV", "Salta", "Salta", "1", "A", *"111111"])
    )
    if rules == ADDITIVE:
        del expected_row[FAILURES]
    (folder,) = snapshot.folders(EXTRACT)
    parts = [
        part.read_text() for part in Path(folder.removeprefix("file:")).glob("*.csv")
    ]
    assert [row for part in parts for row in csv.DictReader(part.splitlines())] == [
        expected_row
    ]


@pytest.mark.parametrize(
    "rules", [OVERWRITE, LoadRules(Mode.ADDITIVE, keep_failure_only=True)]
)
def test_edge_case_load_matches_row_by_row_reference(spark, store, odd_dir, rules):
    tables = generate_edge_case_tables()
    folder = TableFolder(spark, odd_dir)
    reference = RowByRowWarehouse(tables)
    sorted_rows = [row[2:] for row in sorted(tables["intentos"])]
    reference.load(sorted_rows, rules.mode == Mode.ADDITIVE, rules.keep_failure_only)

    adopt_tables(store, folder)
    result = load.load_log(store, folder["intentos"], rules)

    assert_same_warehouse(store, result.last_id, reference)
    malformed = [row[:1] for row in tables["intentos"] if typed(row[2:]) is None]
    assert_rows(store.snapshot()[load.QUARANTINE].select("seq"), malformed)


def test_delivery_load_resumes_after_stop_and_crash(spark, store, odd_dir, monkeypatch):
    tables = generate_edge_case_tables()
    folder = TableFolder(spark, odd_dir)
    reference = RowByRowWarehouse(tables)
    deliveries = defaultdict(list)
    for _, delivery, *values in sorted(tables["intentos"]):
        deliveries[delivery.isoformat()].append(tuple(values))
    days = sorted(deliveries)
    for day in days:
        reference.load(deliveries[day], add=True)

    adopt_tables(store, folder)
    log_df = folder["intentos"]
    assert load.load_deliveries(store, log_df, stop_after=3) == days[:3]
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Transaction, "replace", _failing_write)
        load.load_deliveries(store, log_df)
    assert load.load_deliveries(store, log_df, per_version=6) == days[3:]
    final_version = store.snapshot().version
    assert load.load_deliveries(store, log_df) == []

    assert store.snapshot().version == final_version
    assert load.APPLIED_DELIVERIES.applied(store.snapshot()) == days
    assert_same_warehouse(store, max(tables["consumo"])[0], reference)
    malformed = [row[:1] for row in tables["intentos"] if typed(row[2:]) is None]
    assert_rows(store.snapshot()[load.QUARANTINE].select("seq"), malformed)


def test_already_applied_delivery_raises_concurrent_write_error(warehouse):
    with warehouse.publish() as txn:
        load.APPLIED_DELIVERIES.add(txn, ["2024-02-01"])
    with pytest.raises(ConcurrentWriteError), warehouse.publish() as txn:
        load.APPLIED_DELIVERIES.add(txn, ["2024-02-01", "2024-03-01"])


def _failing_write(*args, **kwargs):
    raise OSError("disk full")


def test_failed_write_leaves_all_star_tables_unchanged(spark, warehouse, monkeypatch):
    load.load_log(warehouse, make_log_df(spark, SECOND_LOG), OVERWRITE)
    before = collect_star_rows(warehouse)
    monkeypatch.setattr(Transaction, "replace", _failing_write)
    with pytest.raises(OSError):
        load.load_log(warehouse, make_log_df(spark, FIRST_LOG), OVERWRITE)
    assert collect_star_rows(warehouse) == before


def test_null_foreign_key_aborts_load(spark, warehouse):
    with warehouse.publish() as txn:
        txn.append(TIME.name, make_df(spark, [(1, 15, 1, 2024, None)], TIME.schema))
    with pytest.raises(IntegrityError, match="null reference: 1"):
        load.load_log(
            warehouse, make_log_df(spark, [attempt(day="2024-01-15")]), OVERWRITE
        )
    assert warehouse.snapshot().version == txn.version


def test_missing_input_or_warehouse_raises(spark, store, tmp_path):
    with pytest.raises(FileNotFoundError):
        load.load_csv_folder(spark, str(tmp_path / "absent"), store.location, OVERWRITE)
    with pytest.raises(StarloomError, match="no table"):
        load.load_log(store, make_log_df(spark, [attempt()]), OVERWRITE)


def test_new_warehouse_has_empty_tables_with_expected_schemas(warehouse):
    for table in STAR:
        df = warehouse.snapshot()[table.name]
        assert (df.schema, df.count()) == (table.schema, 0)
    with pytest.raises(StarloomError, match="already exists"):
        create_star_schema(warehouse)


def test_rebuild_replaces_warehouse_and_incremental_loads_resume(
    spark, warehouse, tmp_path
):
    load.load_log(warehouse, make_log_df(spark, [attempt(platform="Z")]), OVERWRITE)
    log_path = (
        write_tables(tmp_path, {"intentos": add_row_numbers(FIRST_LOG)})
        + "/intentos.parquet"
    )

    views.rebuild_and_report(
        spark, log_path, warehouse.location, str(tmp_path / "reports")
    )

    assert measures_by_platform(warehouse) == FIRST_MEASURES
    assert (
        TableStore(spark, str(tmp_path / "reports")).snapshot()[views.REPORTS].count()
        == 13
    )
    extended_log_df = make_log_df(
        spark, [*FIRST_LOG, attempt(platform="Z", delivery=date(2024, 3, 1))]
    )
    assert load.load_deliveries(warehouse, extended_log_df) == ["2024-03-01"]
    assert measures_by_platform(warehouse) == FIRST_MEASURES | {"Z": (1, 0)}
