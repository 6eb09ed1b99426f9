"""Test that streams match batch results regardless of micro-batch boundaries or crashes."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from starloom.operators.facts import facts_by_name, stored_id
from starloom.plans.csv_intake import FILE_VERDICTS
from starloom.plans.load import QUARANTINE
from starloom.plans.staged import UNRESOLVED_ROWS
from starloom.plans.warehouse import adopt_tables
from starloom.queries import merges_sql, streams_sql
from starloom.schema import FACT, LOG, STAGED, TYPED_LOG, Table
from starloom.sources.files import Files
from starloom.sources.tables import TableFolder, stream_table
from starloom.streaming import loads, monitors
from tests.odd_tables import HEADER, generate_edge_case_tables
from tests.row_by_row import typed
from tests.support import (
    assert_matches_sql,
    assert_rows,
    attempt,
    add_row_numbers,
    write_part,
)

TABLES = generate_edge_case_tables()
LAST_ID = max(TABLES["consumo"])[0]


@dataclass
class StreamCase:
    start: Callable
    result: Callable
    sql: str
    source: Table = LOG


CASES = {
    "additive_load": StreamCase(
        lambda stream_df, store, _: loads.load_attempts(stream_df, store),
        lambda tables: facts_by_name(tables, LAST_ID),
        streams_sql.STREAM_ADDITIVE_LOAD,
    ),
    "upsert": StreamCase(
        lambda stream_df, store, _: loads.upsert_staged(stream_df, store),
        lambda tables: tables["consumo"].select(
            stored_id("id_consumo", LAST_ID), *FACT.values
        ),
        merges_sql.UPSERT_OVERWRITE,
        STAGED,
    ),
    "status": StreamCase(
        lambda stream_df, store, _: monitors.live_status(stream_df, store),
        lambda tables: tables[monitors.LIVE_STATUS],
        streams_sql.STREAM_STATUS_VIEW,
    ),
    "systems": StreamCase(
        lambda stream_df, store, tables: monitors.daily_os_counts(
            stream_df, tables["dispositivo"], store
        ),
        lambda tables: tables[monitors.DAILY_OS_COUNTS],
        streams_sql.STREAM_DAILY_OS_COUNTS,
    ),
    "places": StreamCase(
        lambda stream_df, store, tables: monitors.new_places(
            stream_df, tables["ubicacion"], store
        ),
        lambda tables: tables[monitors.NEW_PLACES],
        streams_sql.STREAM_NEW_PLACES,
    ),
    "alerts": StreamCase(
        lambda stream_df, store, _: monitors.failure_alerts(stream_df, store),
        lambda tables: tables[monitors.FAILURE_ALERTS],
        streams_sql.STREAM_FAILURE_ALERTS,
    ),
}


def run_until_crash(start_query: Callable, monkeypatch, after_publishing: bool) -> None:
    """Run a streaming query and inject a failure just before or after it commits a micro-batch."""
    original_create_text = Files.create_text

    def inject_failure(fs, path, text):
        if after_publishing:
            original_create_text(fs, path, text)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Files, "create_text", inject_failure)
        start_query().awaitTermination()


@pytest.mark.parametrize("name", CASES)
def test_processes_input_exactly_once_across_restarts(
    spark, store, odd_dir, tmp_path, monkeypatch, name
):
    case = CASES[name]
    tables = TableFolder(spark, odd_dir)
    input_dir = tmp_path / "inbox"
    adopt_tables(store, tables)
    rows = TABLES[case.source.name]
    batch_ids = count()

    def write_batch_and_start():
        write_part(input_dir, rows[next(batch_ids) :: 4], case.source.schema)
        return case.start(
            stream_table(spark, str(input_dir), case.source), store, tables
        )

    write_batch_and_start().awaitTermination()
    run_until_crash(write_batch_and_start, monkeypatch, after_publishing=False)
    run_until_crash(write_batch_and_start, monkeypatch, after_publishing=True)
    write_batch_and_start().awaitTermination()

    snapshot = store.snapshot()
    assert_matches_sql(case.result(snapshot), case.sql, odd_dir)
    if name == "additive_load":
        malformed = [row[:1] for row in rows if typed(row[2:]) is None]
        assert_rows(snapshot[QUARANTINE].select("seq"), malformed)
    if name == "upsert":
        unresolved = [row[:1] for row in rows if None in row[-4:]]
        assert_rows(snapshot[UNRESOLVED_ROWS].select("id_fila"), unresolved)


def test_each_csv_file_is_ingested_exactly_once(store, tmp_path, monkeypatch):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def write_csv(filename, *flags):
        (input_dir / filename).write_text(
            "\n".join([HEADER, *(f",,,,,{flag}" for flag in flags)])
        )

    def start_query():
        return loads.ingest_csv(str(input_dir), store)

    write_csv("c.csv", 1, 1)
    start_query().awaitTermination()
    write_csv("a.csv", 0)
    write_csv("bad.csv", 1, "maybe")
    run_until_crash(start_query, monkeypatch, after_publishing=True)
    write_csv("b.csv", 2)
    start_query().awaitTermination()

    snapshot = store.snapshot()
    assert_rows(
        snapshot[TYPED_LOG.name].select("archivo", "conexion_exitosa"),
        [("c.csv", 1), ("c.csv", 1), ("a.csv", 0), ("b.csv", 2)],
    )
    assert_rows(
        snapshot[FILE_VERDICTS].select("archivo", "reason"),
        [("a.csv", None), ("b.csv", None), ("c.csv", None), ("bad.csv", "bad_flag")],
    )


def test_running_stream_alerts_only_on_fifth_failure(spark, store, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    query = monitors.failure_alerts(
        stream_table(spark, str(input_dir), LOG), store, "0 seconds"
    )
    alert = (2024, 1, "Salta", "Salta", "A", "TV")
    try:
        for batch_id, (flags, expected_alerts) in enumerate(
            [("001100", []), ("0", [alert]), ("00", [alert])]
        ):
            rows = add_row_numbers(
                (attempt(int(flag)) for flag in flags), start=10 * batch_id
            )
            write_part(tmp_path / "outbox", rows, LOG.schema)
            (tmp_path / "outbox" / "part-0.parquet").rename(
                input_dir / f"{batch_id}.parquet"
            )
            query.processAllAvailable()
            assert_rows(store.snapshot()[monitors.FAILURE_ALERTS], expected_alerts)
    finally:
        query.stop()


def test_surrogate_keys_are_stable_across_micro_batches(spark, warehouse, tmp_path):
    for platforms in ("BA", "CAB"):
        rows = add_row_numbers(attempt(platform=name) for name in platforms)
        write_part(tmp_path / "inbox", rows, LOG.schema)
    per_file_stream_df = stream_table(
        spark, str(tmp_path / "inbox"), LOG, bytes_per_trigger=1
    )
    loads.load_attempts(per_file_stream_df, warehouse).awaitTermination()

    latest = warehouse.snapshot()
    previous = warehouse.snapshot(latest.version - 1)
    for name, num_cols in (("plataforma", 3), ("consumo", 5)):
        previous_rows, latest_rows = (
            {row[:num_cols] for row in snapshot[name].collect()}
            for snapshot in (previous, latest)
        )
        assert previous_rows and previous_rows <= latest_rows and len(latest_rows) == 3
