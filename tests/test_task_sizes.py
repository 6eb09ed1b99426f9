"""Test that the task count scales with input size, so that per-task memory stays bounded."""

from __future__ import annotations

import pytest

from starloom.errors import IntegrityError
from starloom.models import spikes
from starloom.operators import constraints, sizing
from starloom.plans import views
from starloom.queries import loads, quality
from starloom.queries.trial import create_store_with_tables
from starloom.schema import STAR
from starloom.session import settings
from starloom.sources.store import TableStore
from tests.support import (
    assert_rows,
    attempt,
    measure_max_stage_tasks,
    add_row_numbers,
    write_tables,
)
from tests.test_models import generate_traffic_grid

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def test_limit_task_size_scales_shuffle_partitions_and_restores_conf(spark):
    original_conf = spark.conf.getAll
    partition_counts = []
    for num_rows in (2**30, 2**33):
        with sizing.limit_task_size(spark.range(num_rows)):
            partition_counts.append(int(spark.conf.get(INITIAL_PARTITIONS_KEY)))
    assert partition_counts[1] == pytest.approx(8 * partition_counts[0], rel=0.01)
    assert spark.conf.getAll == original_conf


def test_smaller_split_size_is_preserved_and_unknown_size_adds_no_partitions(spark):
    unknown_size_df = spark.createDataFrame(spark.sparkContext.emptyRDD(), "n int")
    with settings(spark, {MAX_PARTITION_BYTES_KEY: "2MB"}), sizing.limit_task_size(
        unknown_size_df
    ):
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == "2MB"
        assert spark.conf.get(INITIAL_PARTITIONS_KEY, None) is None


def test_slice_aggregation_limits_cells_per_task(spark, monkeypatch):
    def explain_spikes() -> None:
        spikes_df = spikes.explain_failure_spikes(log_df)
        assert_rows(
            spikes_df.select("nombre_plataforma", "provincia", "failures"),
            [("3", "7", 40)],
        )

    log_df = generate_traffic_grid(spark, "day = 9 AND platform = 3 AND province = 7")
    monkeypatch.setattr(spikes, "_CELLS_PER_TASK", 300)
    assert measure_max_stage_tasks(spark, explain_spikes) >= 60 * 400 / 300


NUM_FILES = 48


@pytest.fixture
def long_log(tmp_path, monkeypatch) -> str:
    """Return a data directory whose log has one attempt per file and one file per input split."""
    log_rows = add_row_numbers(attempt(place=f"{n}, Salta") for n in range(NUM_FILES))
    data_dir = write_tables(tmp_path, {"intentos": log_rows}, parts=NUM_FILES)
    max_file_bytes = max(part.stat().st_size for part in tmp_path.glob("*/*.parquet"))
    monkeypatch.setattr(sizing, "_SPLIT_BYTES", max_file_bytes)
    monkeypatch.setattr(sizing, "_SHUFFLE_GROWTH", 0)
    return data_dir


def test_audit_reads_log_in_small_splits(spark, long_log):
    def run_audit() -> None:
        audit_df = quality.delivery_audit(spark, long_log)
        assert [(row.n_rows, row.seen_before) for row in audit_df.collect()] == [
            (NUM_FILES, 0)
        ]

    assert measure_max_stage_tasks(spark, run_audit) >= NUM_FILES


def test_initial_load_reads_log_in_small_splits(spark, long_log):
    def run_load() -> None:
        assert loads.create_and_load_warehouse(spark, long_log).count() == NUM_FILES

    assert measure_max_stage_tasks(spark, run_load) >= NUM_FILES


def test_rebuild_reads_log_in_small_splits(spark, long_log):
    def run_rebuild() -> None:
        report_df = loads.rebuild_and_report(spark, long_log).filter(
            "report = 'top_platforms'"
        )
        assert_rows(report_df.select("label", "total"), [("A", NUM_FILES)])

    assert measure_max_stage_tasks(spark, run_rebuild) >= NUM_FILES


@pytest.fixture
def large_star(spark, tmp_path, monkeypatch) -> TableStore:
    """Return a star schema store with one fact per file and one file per input split.

    The last fact references a place that is missing from the dimension table.
    """
    dimension_rows = {
        "tiempo": [(1, 15, 1, 2024, 1)],
        "ubicacion": [(n, str(n), "Salta") for n in range(1, NUM_FILES)],
        "plataforma": [(1, "A", "1")],
        "dispositivo": [(1, "TV", "OS")],
    }
    fact_rows = [(n, 1, n, 1, 1, n, 1) for n in range(1, NUM_FILES + 1)]
    write_tables(tmp_path, dimension_rows)
    data_dir = write_tables(tmp_path, {"consumo": fact_rows}, parts=NUM_FILES)
    max_file_bytes = max(
        part.stat().st_size for part in tmp_path.glob("consumo.parquet/*")
    )
    monkeypatch.setattr(sizing, "_SPLIT_BYTES", max_file_bytes)
    monkeypatch.setattr(sizing, "_SHUFFLE_GROWTH", 0)
    return create_store_with_tables(spark, data_dir, STAR)


@pytest.mark.parametrize("only_new", [True, False])
def test_constraints_are_checked_in_small_splits(spark, large_star, only_new):
    def check_constraints() -> None:
        with pytest.raises(
            IntegrityError, match=r"of consumo \(unknown reference: 1\)$"
        ):
            if only_new:
                constraints.require_no_new_violations(
                    snapshot, {table.primary_key: 0 for table in STAR}
                )
            else:
                constraints.require_no_violations(snapshot)

    snapshot = large_star.snapshot()
    original_conf = spark.conf.getAll
    assert measure_max_stage_tasks(spark, check_constraints) >= NUM_FILES
    assert spark.conf.getAll == original_conf


def test_status_view_is_built_in_small_splits(spark, large_star):
    def build_view() -> None:
        view_df = views.store_status_view(large_star).select(
            "ciudad", "total_intentos_conexion"
        )
        assert_rows(view_df, [(str(n), n + 1) for n in range(1, NUM_FILES)])

    assert measure_max_stage_tasks(spark, build_view) >= NUM_FILES


def test_initial_load_resolves_keys_with_more_partitions_than_session_default(
    spark, tmp_path, monkeypatch
):
    log_rows = add_row_numbers(attempt(place=f"{n}, Salta") for n in range(NUM_FILES))
    data_dir = write_tables(tmp_path, {"intentos": log_rows})
    monkeypatch.setattr(sizing, "_SPLIT_BYTES", 16 * 1024)
    single_partition_conf = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }
    with settings(spark, single_partition_conf):
        facts_df = loads.create_and_load_warehouse(spark, data_dir)
    assert facts_df.count() == NUM_FILES
    assert len(facts_df.inputFiles()) > 1
