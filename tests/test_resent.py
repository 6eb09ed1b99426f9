"""Test deduplication of resent row sequences, matched by short hash and then verified by value."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import xxhash64

from starloom.plans.resent import RESENT_ROWS, drop_resent_rows
from starloom.schema import LOG, RAW_VALUES
from starloom.session import settings
from tests.support import assert_rows, attempt, make_df, make_log_df, add_row_numbers

JAN, FEB = date(2024, 1, 1), date(2024, 2, 1)


def sent(delivery_date, platforms) -> list[tuple]:
    return [attempt(platform=str(name), delivery=delivery_date) for name in platforms]


def test_only_rows_near_a_hash_match_are_materialized_with_values(
    spark, store, monkeypatch
):
    original_parquet = DataFrameWriter.parquet
    row_counts = []

    def write_and_count_rows(writer, path):
        original_parquet(writer, path)
        written_df = spark.read.parquet(path)
        if (
            "localidad" in written_df.columns
            or ("digest", "binary") in written_df.dtypes
        ):
            row_counts.append(written_df.count())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count_rows)
    log_df = make_log_df(spark, sent(JAN, range(5000)) + sent(FEB, range(60, 70)))
    assert drop_resent_rows(store, log_df).count() == 5000
    assert max(row_counts) < 500


def test_hash_collisions_are_not_treated_as_duplicates(spark, store):
    original_rows = [
        attempt(platform=name, device=None, delivery=JAN) for name in "abcde"
    ]
    colliding_rows = [
        attempt(platform=None, device=name, delivery=FEB) for name in "abcde"
    ]
    log_df = make_log_df(spark, original_rows + colliding_rows)
    assert log_df.select(xxhash64(*RAW_VALUES)).distinct().count() == 5
    assert_rows(
        drop_resent_rows(store, log_df), add_row_numbers(original_rows + colliding_rows)
    )


def test_rows_with_null_or_duplicate_seq_are_evaluated_individually(spark, store):
    jan_rows = add_row_numbers(sent(JAN, "abcde"))
    seqs = [None, -70, 63, 64, 2**40, 2**40]
    feb_rows = [(seq, *row) for seq, row in zip(seqs, sent(FEB, "abcdee"))]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated_df = drop_resent_rows(
            store, make_df(spark, jan_rows + feb_rows, LOG.schema)
        )
    assert_rows(deduplicated_df, jan_rows + feb_rows[5:])
    assert_rows(store.snapshot()[RESENT_ROWS], feb_rows[:5])
