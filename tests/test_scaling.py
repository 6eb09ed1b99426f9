"""Test the query plans, shuffle volumes and skew handling needed to scale to very large tables."""

from __future__ import annotations

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    spark_partition_id,
    when,
    xxhash64,
)

from starloom.operators import facts
from starloom.operators.attempts import normalize
from starloom.operators.dimensions import (
    except_cells,
    except_rows,
    resolve_keys,
    validate_new_keys,
    sightings,
    unseen_members,
)
from starloom.operators.joins import join_lookup, join_lookups, salts_needed
from starloom.plans import load
from starloom.plans.progress import filter_by_deliveries
from starloom.plans.warehouse import adopt_tables
from starloom.queries import ingest, reports, steps
from starloom.queries.trial import read_log
from starloom.reports.streaks import failure_streaks
from starloom.schema import FACT_KEY, LOG, MEASURES, PLACE
from starloom.session import settings
from starloom.sources.store import Transaction, Snapshot
from starloom.sources.tables import TableFolder
from tests.support import (
    assert_rows,
    attempt,
    make_df,
    make_log_df,
    get_executed_plan,
    collect_rows,
)

NO_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "64",
}
# Spark's default AQE skew handling, with its size thresholds scaled down for the test tables.
EARLY_SKEW_SPLITS = {
    **NO_BROADCAST,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}
ROWS, KEYS = 192_000, 5000


def make_skewed_df(spark, hot_key_interval: int) -> DataFrame:
    """Return rows where one in ``hot_key_interval`` has key 0. All other keys are unique."""
    key = when(col("id") % hot_key_interval == 0, 0).otherwise(col("id"))
    return spark.range(ROWS, numPartitions=32).withColumn("key", key)


def make_lookup_df(spark) -> DataFrame:
    return spark.range(2 * KEYS).groupBy((col("id") % KEYS).alias("key")).count()


def get_final_plan(df: DataFrame) -> str:
    df.toArrow()
    return get_executed_plan(df).partition("== Initial Plan ==")[0]


def count_shuffled_rows(df: DataFrame) -> float:
    """Execute ``df`` and count the rows written to shuffles. A reused exchange counts once."""
    df.toArrow()
    with redirect_stdout(StringIO()) as plan:
        df.explain("formatted")
    row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([^,)]+).*\n.* Exchange", plan.getvalue()
    )
    return sum(map(float, row_counts))


def test_lookup_is_broadcast_only_within_size_threshold(spark):
    assert "BroadcastHashJoin" in get_executed_plan(
        join_lookup(make_skewed_df(spark, 3), make_lookup_df(spark), ["key"])
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert "Broadcast" not in get_executed_plan(
            join_lookup(make_skewed_df(spark, 3), make_lookup_df(spark), ["key"])
        )


def test_hot_key_stays_distributed_across_chained_shuffle_joins(spark):
    with settings(spark, NO_BROADCAST):
        lookups = [(make_lookup_df(spark).select("key"), ["key"])] * 3
        joined_df = join_lookups(make_skewed_df(spark, 3), lookups, "left")
        partition_sizes = [
            size
            for _, size in collect_rows(joined_df.groupBy(spark_partition_id()).count())
        ]
    assert sum(partition_sizes) == ROWS
    assert max(partition_sizes) < ROWS / 3 / 5


def test_lookup_rows_are_replicated_only_for_hot_keys(spark):
    lookup_df = spark.range(ROWS).select(col("id").alias("key"))
    with settings(spark, NO_BROADCAST):
        assert (
            count_shuffled_rows(
                join_lookup(make_skewed_df(spark, 3), lookup_df, ["key"])
            )
            < 2.01 * ROWS
        )
        assert "_salt" not in get_executed_plan(
            join_lookup(make_skewed_df(spark, ROWS), lookup_df, ["key"])
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salting_does_not_change_join_results(spark, how):
    skewed_df = make_skewed_df(spark, 3).withColumn(
        "key", when(col("id") % 5 > 0, col("key"))
    )
    lookup_df = make_lookup_df(spark).withColumn("key", col("key").cast("int"))
    with settings(spark, NO_BROADCAST):
        salted_df = join_lookup(skewed_df, lookup_df, ["key"], how)
        assert "_salt" in get_executed_plan(salted_df)
        checksum = (count("*"), bit_xor(xxhash64(*salted_df.columns)))
        assert (
            salted_df.agg(*checksum).first()
            == skewed_df.join(lookup_df, "key", how).agg(*checksum).first()
        )


def test_lookups_without_skew_have_low_shuffle_overhead(spark, sample_dir):
    tables = TableFolder(spark, sample_dir)
    incoming_df = tables["ubicacion_nueva"]
    existing_df = tables["ubicacion"]
    place_count = incoming_df.count() + existing_df.count()
    staged_keys_df = tables["extracto"].select(*FACT_KEY, "id_fila")
    input_count = tables["consumo"].count() + staged_keys_df.count()
    with settings(spark, NO_BROADCAST):
        assert (
            count_shuffled_rows(steps.filter_by_key(spark, sample_dir))
            <= 1.5 * input_count
        )
        joined_df = join_lookup(tables["consumo"], staged_keys_df, FACT_KEY, "left")
        assert count_shuffled_rows(joined_df) <= 1.5 * input_count
        assert (
            count_shuffled_rows(
                validate_new_keys(incoming_df, existing_df, "id_ubicacion")
            )
            <= 1.5 * place_count
        )
        diff_df = except_cells(
            incoming_df.select(*PLACE.values), existing_df.select(*PLACE.values)
        )
        assert count_shuffled_rows(diff_df) <= 1.5 * place_count


def test_aqe_splits_partitions_still_skewed_after_salting(spark):
    with settings(spark, EARLY_SKEW_SPLITS):
        assert "skew=true" in get_final_plan(
            join_lookup(make_skewed_df(spark, 1), make_lookup_df(spark), ["key"])
        )


@pytest.mark.parametrize(
    "job",
    [
        lambda df, tables: unseen_members(
            sightings(df, PLACE), tables[PLACE.name], PLACE
        ),
        lambda df, tables: except_rows(
            df.select(*PLACE.natural_key), tables[PLACE.name]
        ),
        resolve_keys,
    ],
    ids=["unseen_members", "except_rows", "resolve_keys"],
)
def test_raw_rows_are_not_shuffled_when_a_dimension_is_larger_than_estimated(
    spark, sample_dir, job
):
    tables = TableFolder(spark, sample_dir)
    log_df = tables["intentos"]
    with settings(spark, {"spark.sql.adaptive.autoBroadcastJoinThreshold": "1"}):
        assert count_shuffled_rows(job(normalize(log_df), tables)) < log_df.count() / 10


@pytest.fixture
def merge(spark):
    """Return a function that upserts into a fact table where a third of the rows share one key."""
    columns = [col("key").alias(name) for name in (*FACT_KEY, *MEASURES)]
    existing_df = make_skewed_df(spark, 3).select(
        col("id").alias("id_consumo"), *columns
    )
    updates_df = facts.with_spare_ids(make_lookup_df(spark).select(*columns), ROWS).rows
    return lambda: facts.upsert_overwrite(existing_df, updates_df)


def test_large_merge_distributes_hot_fact_key_across_partitions(spark, merge):
    with settings(spark, NO_BROADCAST):
        partition_sizes = [
            size
            for _, size in collect_rows(merge().groupBy(spark_partition_id()).count())
        ]
    assert max(partition_sizes) < ROWS / 3 / 5


def test_small_merge_does_not_shuffle_fact_table(spark, merge):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        assert 0 < count_shuffled_rows(merge()) <= 2 * KEYS
    with settings(spark, NO_BROADCAST):
        assert count_shuffled_rows(merge()) > ROWS


def test_load_scans_log_once(spark, warehouse):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    log_df = make_log_df(spark, [attempt(), attempt(0), attempt(day="bad")])
    load.load_log(
        warehouse, log_df.mapInArrow(count_rows, log_df.schema), load.ADDITIVE
    )
    assert rows_scanned.value == 3


def test_small_batch_scans_fact_table_once_and_runs_few_jobs(
    spark, store, sample_dir, tmp_path, monkeypatch
):
    def load_one_attempt() -> None:
        with store.publish() as txn:
            load.Load.scan(
                txn, make_log_df(spark, [attempt()]), str(tmp_path)
            ).run_as_patch()

    adopt_tables(store, TableFolder(spark, sample_dir))
    load_one_attempt()
    original_getitem = Snapshot.__getitem__
    tables_read = []
    plans = []
    monkeypatch.setattr(
        Snapshot,
        "__getitem__",
        lambda self, name: tables_read.append(name) or original_getitem(self, name),
    )
    original_upsert = Transaction.upsert
    monkeypatch.setattr(
        Transaction,
        "upsert",
        lambda *args: plans.append(get_executed_plan(args[2]))
        or original_upsert(*args),
    )
    spark.sparkContext.setJobGroup("small batch", "")
    try:
        load_one_attempt()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert tables_read.count("consumo") == 1 and plans[0].count("consumo.parquet") == 1
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("small batch")) < 30


def test_streaks_of_hot_key_are_merged_across_ranges(spark):
    hot_flags = (
        "0" * 700 + "1" + "00001" * 100 + "000001" * 100 + "1" * 900 + "0" * 1200
    )
    cold_flags = "0" * 30 + "1" * 2 + "0" * 8
    rows = [
        (seq, *attempt(int(flag), platform="busy"))
        for seq, flag in enumerate(hot_flags, 1)
    ]
    rows += [
        (seq, *attempt(int(flag), platform="quiet"))
        for seq, flag in enumerate(cold_flags, -99)
    ]
    log_df = make_df(spark, rows, LOG.schema)
    expected = [
        (
            start_seq + streak.start(),
            len(streak[1]),
            start_seq + streak.end() - 1 if streak[2] else None,
        )
        for start_seq, flags in ((1, hot_flags), (-99, cold_flags))
        for streak in re.finditer("(0{5,})(1?)", flags)
    ]
    assert salts_needed(log_df, ["plataforma"]) is not None
    assert_rows(
        failure_streaks(log_df).select("first_seq", "failures", "recovery_seq"),
        expected,
    )


def test_streaks_of_low_volume_key_are_detected_in_one_window(spark):
    flags = "0" * 70 + "1" + "00001" * 10 + "0" * 5 + "1" * 40 + "0" * 60
    streaks_df = failure_streaks(
        make_log_df(spark, [attempt(int(flag)) for flag in flags])
    )
    assert_rows(
        streaks_df.select("first_seq", "last_seq", "failures", "recovery_seq"),
        [(1, 70, 70, 71), (122, 126, 5, 127), (167, 226, 60, None)],
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        by_os_plan = get_executed_plan(reports.failures_by_os(spark, sample_dir))
        measures_plan = get_executed_plan(ingest.grain_measures(spark, sample_dir))
        log_df = read_log(spark, sample_dir)
        deliveries_plan = get_executed_plan(
            filter_by_deliveries(log_df, ["2024-01-01", "2024-02-01"])
        )
    assert (
        "ReadSchema: struct<id_dispositivo:bigint,intentos_acceso_fallido:bigint>"
        in by_os_plan
    )
    assert re.search(r"PushedFilters: .*In\(conexion_exitosa, \[0,1\]\)", measures_plan)
    assert "seq" not in measures_plan and measures_plan.count("Exchange") == 1
    assert "PushedFilters: [In(entrega" in deliveries_plan
