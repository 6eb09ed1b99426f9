"""Tests for dimension updates, staged merges, the materialized view and the daily fact table."""

from __future__ import annotations

from datetime import date

import pytest

from starloom.errors import IntegrityError
from starloom.operators.constraints import (
    find_missing_members,
    require_no_new_violations,
)
from starloom.plans import daily, dimension_updates, places, staged, views
from starloom.plans.warehouse import adopt_tables
from starloom.reports.status import status_view
from starloom.schema import DEVICE, FACT, PLACE, STAGED, STAR
from starloom.sources.tables import TableFolder
from tests.support import assert_rows, attempt, make_df, make_log_df, collect_rows

STORED_TABLES = {
    "tiempo": [(1, 1, 1, 2024, 1)],
    "ubicacion": [(1, "Paraná", "Entre Ríos"), (2, "Rosario", "Santa Fe")],
    "plataforma": [(1, "A", "1")],
    "dispositivo": [(1, "TV", "OS")],
    "consumo": [(10, 1, 1, 1, 1, 6, 1)],
}


@pytest.fixture
def small(spark, store):
    with store.publish() as txn:
        for table in STAR:
            txn.replace(
                table.name, make_df(spark, STORED_TABLES[table.name], table.schema)
            )
    return store


def make_staged_df(spark, *rows):
    """Build a staging DataFrame from (extract number, place ID, successes, failures) tuples."""
    staged_rows = [
        (
            row_id,
            extract_id,
            None,
            None,
            None,
            1,
            None,
            successes,
            failures,
            1,
            place_id,
            1,
            1,
        )
        for row_id, (extract_id, place_id, successes, failures) in enumerate(rows, 1)
    ]
    return make_df(spark, staged_rows, STAGED.schema)


@pytest.mark.parametrize(
    ("match", "added"),
    [
        ("cell", [("Salta", "Salta")] * 2),
        ("row", [("Colón", "Entre Ríos"), ("Santa Fe", "Chaco"), ("Salta", "Salta")]),
    ],
)
def test_incoming_rows_are_inserted_once_with_new_ids(spark, small, match, added):
    rows = [
        ("Paraná", "Entre Ríos"),
        ("Colón", "Entre Ríos"),
        ("Santa Fe", "Chaco"),
        ("X", None),
    ]
    incoming_df = make_df(
        spark, rows + [("Salta", "Salta")] * 2, "ciudad string, provincia string"
    )
    for expected in (added, []):
        result = dimension_updates.update_dimension(
            small, "ubicacion", incoming_df, key="id_ubicacion", match=match
        )
        assert_rows(result.added.drop("id_ubicacion"), expected)
        assert_rows(result.table.select("id_ubicacion"), zip(range(1, 3 + len(added))))


def test_cell_matching_compares_within_type_family_on_any_table(spark, store):
    with store.publish() as txn:
        existing_df = make_df(
            spark, [(7, "1", 2, 3)], "id bigint, label string, a int, b bigint"
        )
        txn.replace("sizes", existing_df)
    rows = [("2", 1, 7), ("1", 8, 9), ("x", 3, 9)]
    incoming_df = make_df(spark, rows, "label string, a int, b bigint")
    assert_rows(
        dimension_updates.update_dimension(store, "sizes", incoming_df).added,
        [(8, "2", 1, 7)],
    )


def test_primary_key_violations_are_rejected_and_reported(spark, small):
    rows = [(2, "X", "Y"), (2, "X", "Y"), (5, None, None), (9, "a", "b"), (9, "a", "b")]
    incoming_df = make_df(spark, [*rows, (None, "c", "d")], PLACE.schema)
    result = dimension_updates.update_dimension_by_key(
        small, "ubicacion", incoming_df, "id_ubicacion"
    )
    assert_rows(result.table, [*STORED_TABLES["ubicacion"], (5, None, None)])
    rejected_df = small.snapshot()[dimension_updates.rejected_rows_table("ubicacion")]
    assert_rows(
        rejected_df.select("id_ubicacion", "reason"),
        [(9, "repeated_key")] * 2 + [(None, "null_key")],
    )


def test_dimension_member_keeps_attributes_from_first_valid_row(spark, small):
    log_rows = [
        attempt(device="Box", day="bad"),
        attempt(None, device="Box", system=None),
    ]
    log_rows += [attempt(device="Box"), attempt(system="Newer")]
    for _ in range(2):
        result = dimension_updates.extend_from_log(
            small, DEVICE, make_log_df(spark, log_rows)
        )
        assert_rows(result.table, [(1, "TV", "OS"), (2, "Box", None)])


def test_merges_report_unresolved_rows(spark, small):
    staged_df = make_staged_df(spark, (1, 1, 2, 3), (1, None, 4, 5), (1, 2, 1, None))
    staged.merge_successes(small, staged_df)
    staged.merge_failures(small, staged_df)
    snapshot = small.snapshot()
    (existing_id, *updated_values), (new_id, *new_values) = sorted(
        collect_rows(snapshot["consumo"])
    )
    assert (existing_id, updated_values, new_values) == (
        10,
        [1, 1, 1, 1, 8, 4],
        [1, 2, 1, 1, 1, 0],
    )
    assert new_id > existing_id
    assert collect_rows(snapshot[staged.UNRESOLVED_ROWS], "id_fila") == [(2,)]
    assert collect_rows(snapshot[staged.STAGED_TOTALS], "intentos_acceso_fallido") == [
        (8,)
    ]


def test_rejected_batch_is_skipped_entirely_and_reported(spark, small):
    rows = [
        (2, 1, 20, None),
        (1, 1, 10, 0),
        (3, 2, 30, 0),
        (3, None, 1, 1),
        (4, 1, 40, 0),
    ]
    staged.publish_batches(small, make_staged_df(spark, *rows, (4, 99, 1, 1)))
    snapshot = small.snapshot()
    assert_rows(snapshot["consumo"], [(10, 1, 1, 1, 1, 20, None)])
    assert_rows(
        snapshot[staged.REJECTED_BATCHES].drop("version"),
        [(3, "id_ubicacion", "null_id", 1, 4), (4, "id_ubicacion", "unknown_id", 1, 6)],
    )


def test_view_refresh_matches_full_rebuild(spark, store, odd_dir):
    folder = TableFolder(spark, odd_dir)
    adopt_tables(store, folder)
    views.store_status_view(store)
    for predicate in ("id_ubicacion = 3", "id_ubicacion = 12", "lote < 3", "lote >= 3"):
        views.merge_and_refresh_view(store, folder["extracto"].filter(predicate))
        snapshot = store.snapshot()
        assert_rows(snapshot[views.STATUS_VIEW], collect_rows(status_view(snapshot)))


def test_view_is_stale_until_refreshed(spark, small):
    initial_rows = collect_rows(views.store_status_view(small))
    staged.merge_overwrite(small, make_staged_df(spark, (1, 1, 6, 5)))
    assert_rows(small.snapshot()[views.STATUS_VIEW], initial_rows)

    changes_df = views.merge_and_refresh_view(
        small, make_staged_df(spark, (1, 2, 9, 0))
    )

    assert_rows(
        changes_df.select(
            "ciudad", "old_total", "new_total", "old_status", "new_status"
        ),
        [
            ("Paraná", 7, 11, "Actualizado", "No actualizado"),
            ("Rosario", None, 9, None, "Actualizado"),
        ],
    )


def test_duplicate_places_are_removed_and_their_facts_merged(spark, small):
    with small.publish() as txn:
        txn.append(
            "ubicacion", make_df(spark, [(3, " PARANÁ", "entre  ríos")], PLACE.schema)
        )
        txn.append("consumo", make_df(spark, [(4, 1, 3, 1, 1, 2, None)], FACT.schema))
    places.merge_duplicate_places(small)
    snapshot = small.snapshot()
    assert snapshot.version == txn.version + 1
    assert_rows(snapshot["ubicacion"], STORED_TABLES["ubicacion"])
    assert_rows(snapshot["consumo"], [(4, 1, 1, 1, 1, 8, 1)])
    assert_rows(snapshot[places.MERGED_PLACES].drop("version"), [(3, 1)])


def test_new_members_do_not_reuse_ids_referenced_by_orphaned_facts(spark, small):
    with small.publish() as txn:
        txn.append(FACT.name, make_df(spark, [(11, 1, 3, 1, 2, 1, 0)], FACT.schema))
    incoming_df = make_df(spark, [(None, "Salta", "Salta")], PLACE.schema)
    dimension_updates.update_dimension(
        small, PLACE.name, incoming_df, PLACE.primary_key
    )
    dimension_updates.extend_from_log(
        small, DEVICE, make_log_df(spark, [attempt(device="Box")])
    )
    tables = small.snapshot()
    assert (tables[PLACE.name].count(), tables[DEVICE.name].count()) == (3, 2)
    missing_members_df = find_missing_members(tables[FACT.name], tables, keep=())
    assert_rows(missing_members_df, [("id_ubicacion", 3), ("id_dispositivo", 2)])


def test_late_delivery_rewrites_only_affected_month_partitions(spark, store):
    log_rows = [
        attempt(day="2023-11-05"),
        attempt(day="2023-12-05"),
        attempt(day="2023-12-06"),
    ]
    daily.load_daily_facts(store, make_log_df(spark, log_rows))
    with store.publish() as txn:
        txn.compact(daily.DAILY_FACTS)
    partitions_before = set(txn.folders(daily.DAILY_FACTS))

    log_rows.append(attempt(0, day="2023-12-05", delivery=date(2024, 3, 1)))
    for _ in range(2):
        daily_df = daily.load_daily_facts(store, make_log_df(spark, log_rows))
        assert_rows(
            daily_df.select("fecha", *FACT.columns[-2:]),
            [
                (date(2023, 11, 5), 1, 0),
                (date(2023, 12, 5), 1, 1),
                (date(2023, 12, 6), 1, 0),
            ],
        )
    (unchanged_partition,) = partitions_before & set(
        store.snapshot().folders(daily.DAILY_FACTS)
    )
    assert unchanged_partition.endswith("month=202311")


@pytest.mark.parametrize(
    ("name", "added", "violation"),
    [
        ("ubicacion", [(11, "Paraná", "Entre Ríos")], "natural key"),
        ("ubicacion", [(11, "a", "b"), (11, "c", "d")], "primary key"),
        ("ubicacion", [(11, "x" * 256, "b")], "length"),
        ("consumo", [(11, 1, 1, 1, 1, 0, 0)], "natural key"),
        ("consumo", [(11, 1, None, 1, 1, 0, 0)], "null reference"),
        ("consumo", [(11, 1, 1, 1, 7, 0, 0)], "unknown reference"),
    ],
)
def test_only_new_constraint_violations_abort_load(spark, name, added, violation):
    rows_by_table = STORED_TABLES | {name: STORED_TABLES[name] + added}
    tables = {
        table.name: make_df(spark, rows_by_table[table.name], table.schema)
        for table in STAR
    }
    require_no_new_violations(tables, {table.primary_key: 11 for table in STAR})
    with pytest.raises(IntegrityError, match=rf"{name} \({violation}: 1\)"):
        require_no_new_violations(tables, {table.primary_key: 10 for table in STAR})
