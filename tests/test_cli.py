"""End-to-end CLI tests, from warehouse initialization to reporting."""

from __future__ import annotations

import re

import pytest

from starloom.cli import main
from starloom.sources.store import TableStore
from tests.odd_tables import HEADER
from tests.support import assert_rows, attempt, add_row_numbers, write_tables


@pytest.fixture
def run(spark, capsys):
    def run_command(*argv, status: int = 0) -> str:
        assert main([str(arg) for arg in argv], spark) == status
        return "".join(capsys.readouterr())

    return run_command


def test_csv_load_to_report_end_to_end(spark, run, tmp_path):
    warehouse = tmp_path / "warehouse"
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "good.csv").write_text(
        f'{HEADER}\n2024-05-01,"Salta, Salta",Flix,TV,OS,1\n'
    )
    (input_dir / "bad.csv").write_text("Fecha\n")

    run("init", warehouse)
    output = run("load-csv", input_dir, warehouse, "--mode", "additive")
    assert "bad.csv" in output and "good.csv" not in output and "successes" in output
    assert "no table" in run("report", "top_platforms", warehouse, status=1)
    run("store-view", warehouse)
    assert "Flix" in run("report", "top_platforms", warehouse)
    run("compact", warehouse, "ubicacion")
    assert "Salta" in run("sql", warehouse, "SELECT ciudad FROM ubicacion")
    assert "Salta" not in run(
        "sql", warehouse, "SELECT ciudad FROM ubicacion", "--version", 1
    )
    assert "no version 99" in run(
        "sql", warehouse, "SELECT 1", "--version", 99, status=1
    )
    assert "staging_extract" in run("tables", warehouse)

    run("report", "quarter_ranking", warehouse, "--output", tmp_path / "result")
    assert_rows(spark.read.parquet(str(tmp_path / "result")), [(1, 1, 2)])


def test_retracted_delivery_can_be_reloaded_as_reviewed_extract(
    spark, run, odd_dir, tmp_path
):
    log_path = (
        write_tables(tmp_path, {"intentos": add_row_numbers([attempt()] * 7)})
        + "/intentos.parquet"
    )
    warehouse = tmp_path / "warehouse"
    review_dir = tmp_path / "review"
    run("init", warehouse)
    run("load-deliveries", log_path, warehouse)
    run("retract", "2024-02-01", warehouse)
    assert "already retracted" in run("retract", "2024-02-01", warehouse, status=1)
    assert "not found" in run("merge-csv", review_dir, warehouse, status=1)
    run("export-staged", f"{odd_dir}/extracto.parquet", review_dir)
    run("export-log", log_path, warehouse, review_dir)
    run("merge-csv", review_dir, warehouse)
    assert_rows(
        TableStore(spark, str(warehouse)).snapshot()["consumo"], [(1, 1, 1, 1, 1, 7, 0)]
    )


def test_each_job_on_adopted_tables_commits_one_version(spark, run, odd_dir, tmp_path):
    incoming_path = f"{odd_dir}/ubicacion_nueva.parquet"
    staged_path = f"{odd_dir}/extracto.parquet"
    commands = [
        ("init", tmp_path, "--adopt", odd_dir),
        ("merge", staged_path, tmp_path, "--rule", "whole-extracts"),
        (
            "update-dimension",
            incoming_path,
            tmp_path,
            "ubicacion",
            "--key",
            "id_ubicacion",
        ),
        ("merge-places", tmp_path),
        ("repair-warehouse", tmp_path),
        ("drop-resent", f"{odd_dir}/intentos.parquet", tmp_path),
        ("load-daily", f"{odd_dir}/intentos.parquet", tmp_path),
    ]
    for version, command in enumerate(commands, 1):
        run(*command)
        assert TableStore(spark, str(tmp_path)).snapshot().version == version


def test_monitor_writes_only_to_its_own_store(run, odd_dir, tmp_path):
    warehouse = tmp_path / "warehouse"
    monitor_dir = tmp_path / "own"
    run("init", warehouse, "--adopt", odd_dir)
    run("monitor", "places", f"{odd_dir}/intentos.parquet", warehouse, monitor_dir)
    assert "Villa 3" in run("sql", monitor_dir, "SELECT * FROM new_places")
    assert "new_places" not in run("tables", warehouse)


def test_runs_query_by_name(run, odd_dir):
    assert "source_total" in run("query", "reconcile_totals", odd_dir)


def test_help_lists_query_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert re.search(r"\nquarter_ranking +Rank the quarters", capsys.readouterr().out)


def test_deliveries_are_not_reapplied_after_rebuild(run, odd_dir, tmp_path):
    log_path = f"{odd_dir}/intentos.parquet"
    warehouse = tmp_path / "warehouse"
    assert "top_platforms" in run("rebuild", log_path, warehouse, tmp_path / "reports")
    assert "applied 0 deliveries" in run("load-deliveries", log_path, warehouse)


def test_missing_input_prints_error_and_exits_nonzero(run, tmp_path):
    output = run(
        "load-log", tmp_path / "absent", tmp_path, "--mode", "overwrite", status=1
    )
    assert "input not found" in output
