"""Test atomic multi-table commits and scratch directory handling."""

from __future__ import annotations

import shutil
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from starloom.errors import ConcurrentWriteError, StarloomError
from starloom.sources import store as store_module
from starloom.sources.scratch import materialize, get_scratch_root, work_folder
from starloom.sources.store import TableStore
from tests.support import assert_rows, make_df, add_row_numbers


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(spark, rows, "key string, value bigint")


def test_commit_is_atomic_and_retains_previous_versions(store, pairs):
    with store.publish() as txn:
        txn.replace("a", pairs(("old", 1)))
    with store.publish() as txn:
        txn.replace("a", pairs(("new", 2)))
        txn.replace("b", txn["a"])
        txn.progress["step"] = 2
        assert (list(store.snapshot()), store.snapshot().progress) == (["a"], {})
    assert_rows(
        store.snapshot().sql("SELECT * FROM a UNION ALL SELECT * FROM b"),
        [("new", 2)] * 2,
    )
    assert store.snapshot().progress == {"step": 2}
    assert_rows(store.snapshot(1)["a"], [("old", 1)])


def test_failed_task_rolls_back_and_leaves_no_orphan_files(store, pairs, tmp_path):
    with store.publish() as txn:
        txn.replace("a", pairs(("old", 1)))
    files_before = set(tmp_path.rglob("*"))
    with pytest.raises(PySparkException), store.publish() as txn:
        txn.replace("b", pairs(("new", 2)))
        txn.replace(
            "a", txn["a"].withColumn("value", raise_error(lit("no")).cast("long"))
        )
    assert_rows(store.snapshot()["a"], [("old", 1)])
    assert set(tmp_path.rglob("*")) == files_before


def test_second_concurrent_commit_is_rejected(store, pairs):
    with pytest.raises(ConcurrentWriteError), store.publish() as slow_txn:
        slow_txn.replace("a", pairs(("slow", 1)))
        with store.publish() as fast_txn:
            fast_txn.replace("a", pairs(("fast", 1)))
    assert_rows(store.snapshot()["a"], [("fast", 1)])


def test_append_resolves_columns_by_name(spark, store, pairs):
    with store.publish() as txn:
        txn.append("a", pairs(("x", 1)))
        txn.append("a", make_df(spark, [(2, "y")], "value int, key string"))
        txn.append("a", make_df(spark, [("z",)], "key string"))
        with pytest.raises(StarloomError, match="no column other"):
            txn.append("a", make_df(spark, [("z",)], "other string"))
    assert_rows(store.snapshot()["a"], [("x", 1), ("y", 2), ("z", None)])


def test_repeated_appends_are_compacted(store, pairs, monkeypatch):
    monkeypatch.setattr(store_module, "MERGE_EVERY", 3)
    for value in range(10):
        with store.publish() as txn:
            txn.append("a", pairs(("x", value)))
    assert_rows(store.snapshot()["a"], [("x", value) for value in range(10)])
    assert len(store.snapshot().folders("a")) == 2


def test_upserts_overwrite_by_key_and_are_compacted(store, pairs, monkeypatch):
    monkeypatch.setattr(store_module, "MERGE_EVERY", 3)
    expected = {"x": 0, "y": 0, None: 0}
    with store.publish() as txn:
        txn.replace("a", pairs(*expected.items()))
    for updates in ({"x": 1, "z": 1}, {None: 2, "z": None}, {"x": 3}, {None: 4}):
        with store.publish() as txn:
            txn.upsert("a", pairs(*updates.items()), ["key"])
        expected |= updates
        assert_rows(store.snapshot()["a"], expected.items())
    assert len(store.snapshot().folders("a")) == 2


def test_csv_round_trip_preserves_text_except_empty_strings(spark, store):
    # Synthetic edge cases: every sequence of up to three special characters.
    texts = [
        "".join(chars)
        for n in (1, 2, 3)
        for chars in product(',"\\ \t\r\n#é', repeat=n)
    ]
    rows = [
        (text, index, text) for index, text in enumerate([*texts, "NA", "null", None])
    ]
    with store.publish() as txn:
        input_df = make_df(
            spark, [*rows, ("", -1, "")], "first string, n bigint, last string"
        )
        txn.replace("a", input_df, file_format="csv")
    assert_rows(store.snapshot()["a"], [*rows, (None, -1, None)])


def test_external_partitioned_table_keeps_its_partition_column(store, pairs, tmp_path):
    source_dir = tmp_path / "source"
    pairs(("x", 1), ("y", 2)).write.partitionBy("key").parquet(str(source_dir))
    files_before = set(source_dir.rglob("*"))
    with store.publish() as txn:
        txn.create("a", pairs().schema, str(source_dir))
        txn.append("a", pairs(("z", 3)))
    with store.publish() as txn:
        txn.compact("a")
    for version in (1, 2):
        assert_rows(
            store.snapshot(version)["a"].select("key", "value"), zip("xyz", (1, 2, 3))
        )
    assert set(source_dir.rglob("*")) == files_before
    assert all(
        folder.startswith(store.location) for folder in store.snapshot().folders("a")
    )


def test_copied_store_reads_its_own_files(spark, store, pairs, tmp_path):
    with store.publish() as txn:
        txn.replace("a", pairs(("x", 1)))
    shutil.copytree(tmp_path / "store", tmp_path / "copy")
    copied_snapshot = TableStore(spark, str(tmp_path / "copy")).snapshot()
    assert all("/copy/" in path for path in copied_snapshot["a"].inputFiles())
    assert_rows(copied_snapshot["a"], [("x", 1)])


def test_work_folder_is_created_under_checkpoint_dir_and_cleaned_up(spark):
    with work_folder(spark) as work_dir:
        rows = add_row_numbers([(), ()])
        assert_rows(materialize(make_df(spark, rows, "n bigint"), work_dir), rows)
        path = Path(work_dir.removeprefix("file:"))
        assert path.parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert not path.exists()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    stub_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(StarloomError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=stub_context))
