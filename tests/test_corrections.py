"""Tests for delivery retraction, warehouse repair and merging reviewed CSV extracts."""

from __future__ import annotations

from datetime import date

import pytest

from starloom.errors import IntegrityError, StarloomError
from starloom.operators.constraints import require_no_violations
from starloom.plans import load, repair, resent, staged
from starloom.plans.retraction import RETRACTIONS, retract_delivery
from starloom.plans.warehouse import adopt_tables
from starloom.schema import FACT, FACT_KEY, MEASURES, PLACE, STAGED, STAR, SUCCESSES
from starloom.sources.extract_files import write_extract_files
from starloom.sources.tables import TableFolder
from tests.support import (
    assert_rows,
    attempt,
    make_df,
    make_log_df,
    collect_rows,
    write_tables,
)

JAN, FEB, MAR = (date(2024, month, 1) for month in (1, 2, 3))
MAX_LONG = 2**63 - 1
STORED_TABLES = {
    "tiempo": [(1, 15, 1, 2024, 1)],
    "ubicacion": [(1, "Salta", "Salta"), (2, "Orán", "Salta")],
    "plataforma": [(1, "A", "1")],
    "dispositivo": [(1, "TV", "OS")],
    "consumo": [(10, 1, 1, 1, 1, 0, 0), (11, 1, 1, 1, 1, 6, None)],
}


@pytest.fixture
def adopt(spark, store, tmp_path):
    def seed_store(**overrides):
        adopt_tables(
            store,
            TableFolder(
                spark, write_tables(tmp_path / "star", STORED_TABLES | overrides)
            ),
        )
        return store

    return seed_store


def collect_measures(store) -> list[tuple]:
    return collect_rows(store.snapshot()[FACT.name], *MEASURES)


def test_retraction_preserves_counts_from_other_deliveries(spark, adopt):
    deliveries = {JAN: "B0 C0", FEB: "A1 A0 B1 B0 C0 D1", MAR: "B0 C1"}
    log = [
        attempt(int(f), platform=p, delivery=day)
        for day in deliveries
        for p, f in deliveries[day].split()
    ]
    store = adopt()
    load.load_deliveries(store, make_log_df(spark, log), per_version=2)
    assert_rows(collect_measures(store), [(1, 1), (7, None), (1, 2), (1, 0), (1, 0)])

    retract_delivery(store, FEB)

    snapshot = store.snapshot()
    assert_rows(collect_measures(store), [(0, 0), (6, None), (0, 1), (1, 0)])
    assert_rows(snapshot[RETRACTIONS], [(FEB, 4, 4, 3, snapshot.version)])
    assert snapshot["plataforma"].count() == 4
    for day, reason in (
        (FEB, "already retracted"),
        (date(2020, 1, 1), "never applied"),
    ):
        with pytest.raises(StarloomError, match=reason):
            retract_delivery(store, day)
    assert load.load_deliveries(store, make_log_df(spark, log)) == []
    assert store.snapshot().version == snapshot.version
    retract_delivery(store, MAR)
    assert_rows(store.snapshot()[FACT.name], STORED_TABLES["consumo"])


def test_retracting_last_delivery_restores_fact_table(spark, store, odd_dir):
    source_tables = TableFolder(spark, odd_dir)
    adopt_tables(store, source_tables)
    load.load_deliveries(store, source_tables["intentos"], stop_after=2)
    facts_before = collect_rows(store.snapshot()[FACT.name])
    (last_delivery,) = load.load_deliveries(
        store, source_tables["intentos"], stop_after=1
    )
    retract_delivery(store, date.fromisoformat(last_delivery))
    assert_rows(store.snapshot()[FACT.name], facts_before)


def test_repair_records_quarantined_and_merged_rows(adopt):
    places = [
        (1, "a", "b"),
        (2, "a", "b"),
        (3, "x" * 256, "b"),
        (4, None, "b"),
        (5, None, "b"),
    ]
    facts = [
        (n, 1, place, 1, 1, n, None)
        for n, place in enumerate([2, 1, 3, 9, None, None, 5], 1)
    ]
    store = adopt(ubicacion=places, consumo=facts)
    with pytest.raises(IntegrityError):
        require_no_violations(store.snapshot())

    repaired_df = repair.repair_warehouse(store)

    snapshot = store.snapshot()
    assert_rows(
        repaired_df.select("id_consumo", "id_ubicacion", *MEASURES, "merged_rows"),
        [
            (1, 1, 3, None, 2),
            (5, None, 5, None, 1),
            (6, None, 6, None, 1),
            (7, 5, 7, None, 1),
        ],
    )
    assert_rows(snapshot[PLACE.name], [places[0], *places[3:]])
    assert_rows(
        snapshot[repair.MERGED_IDS], [("ubicacion", 2, 1, 2), ("consumo", 2, 1, 2)]
    )
    assert_rows(
        snapshot[repair.quarantine_table_name(PLACE)], [(*places[2], "too_long", 2)]
    )
    orphaned_facts = [(*fact, "unknown_id_ubicacion", 2) for fact in facts[2:4]]
    assert_rows(snapshot[repair.quarantine_table_name(FACT)], orphaned_facts)
    repair.repair_warehouse(store)
    for table in STAR:
        assert_rows(store.snapshot()[table.name], collect_rows(snapshot[table.name]))


def test_merges_latest_export_with_manual_edits(spark, adopt, tmp_path):
    def make_staged_df(*rows):
        name = 'a,"b"\r\nc\\'
        staged_rows = [
            (0, n, name, "", None, 1, name, successes, None, 1, place, 1, 1)
            for n, place, successes in rows
        ]
        return make_df(spark, staged_rows, STAGED.schema)

    store = adopt(ubicacion=[*STORED_TABLES["ubicacion"], (MAX_LONG, "z", "z")])
    path = tmp_path / "review"
    write_extract_files(make_staged_df((1, 1, 1000), (7, 1, 1000)), str(path))
    write_extract_files(
        make_staged_df((1, 1, 777), (1, MAX_LONG, 2), (2, 1, 50), (2, 9, 50)), str(path)
    )
    (part_file,) = path.glob("export-*2/archivo=lote-1/*.csv")
    part_file.write_bytes(part_file.read_bytes().replace(b"777", b"3"))
    # Simulate manually added files, some of them deliberately malformed.
    header = ",".join([SUCCESSES, *[f"note {n}" for n in range(30)], *FACT_KEY[::-1]])
    manual_files = {"good.csv": "4.0", "count.csv": "many", "_hidden.csv": "4"}
    for name, count in manual_files.items():
        (path / name).write_text(
            f"{header}\r\n{count}{',' * 30},1,1,2,1\r\n", "utf-8-sig"
        )
    (path / "header.csv").write_text("id_tiempo\n")
    (path / "empty.csv").touch()

    staged.merge_extract_files(store, str(path))

    snapshot = store.snapshot()
    assert_rows(
        snapshot[FACT.name].select("id_ubicacion", *MEASURES),
        [(1, 3, 0), (1, 9, None), (MAX_LONG, 2, 0), (2, 4, 0)],
    )
    assert dict(
        collect_rows(snapshot[staged.REJECTED_EXTRACTS], "archivo", "reason")
    ) == {
        "export-0000000002/lote-2": "unknown_id_ubicacion",
        "count.csv": f"unreadable_{SUCCESSES}",
        "_hidden.csv": "hidden_name",
        "header.csv": "bad_header",
        "empty.csv": "bad_header",
    }
    with pytest.raises(FileNotFoundError):
        staged.merge_extract_files(store, str(tmp_path / "absent"))


def test_merges_single_extract_file(adopt, tmp_path):
    store, path = adopt(), tmp_path / "extract.csv"
    path.write_text(f"{','.join([*FACT_KEY, *MEASURES])}\n1,1,1,1,2,3")
    staged.merge_extract_files(store, str(path))
    assert_rows(collect_measures(store), [(2, 3), (8, None)])


def test_quarantines_resent_row_sequences_across_block_boundaries(spark, store):
    original_rows = [attempt(platform=str(n), delivery=JAN) for n in range(5000)]
    resent_rows = [attempt(platform=str(n), delivery=FEB) for n in range(4092, 4097)]
    deduplicated_df = resent.drop_resent_rows(
        store, make_log_df(spark, original_rows + resent_rows + resent_rows[:4])
    )
    assert deduplicated_df.count() == 5004
    assert_rows(
        store.snapshot()[resent.RESENT_ROWS].select("seq"), zip(range(5001, 5006))
    )
