"""Test that the approximate reports match exact results within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from math import isqrt

import pytest
from pyspark.sql.functions import col, concat, floor, lit, sqrt, when

from starloom.queries import estimates
from starloom.queries.shared_sql import LOG_ROWS
from starloom.reports import sketches
from tests.support import collect_rows, sql_rows


def generate_log(spark, num_rows: int, city_fn, flag: int):
    """Generate a log with more places than a sketch can hold. ``city_fn`` maps row ID to city."""
    return spark.range(num_rows, numPartitions=12).select(
        col("id").alias("seq"),
        concat(lit("2024-"), col("id") % 3 + 1, lit("-1")).alias("fecha"),
        concat(city_fn(col("id")), lit(", Chaco")).alias("localidad"),
        *(
            lit("A").alias(name)
            for name in ("plataforma", "dispositivo", "sistema_operativo")
        ),
        lit(flag).alias("conexion_exitosa"),
    )


def test_platform_reach_is_within_error_bounds(spark, data_dir):
    exact = sql_rows(
        f"""WITH {LOG_ROWS}
        SELECT plataforma, date_trunc('month', fecha_date)::DATE AS month_start,
            count(*), count(DISTINCT localidad)
        FROM attempts WHERE conexion_exitosa = 1 GROUP BY plataforma, ROLLUP (month_start)""",
        data_dir,
    )
    rows = collect_rows(estimates.approx_platform_reach(spark, data_dir))
    estimated = {row[:3]: row[3] for row in rows}
    assert len(rows) == len(exact)
    for *group_key, place_count in exact:
        assert estimated[tuple(group_key)] == pytest.approx(
            place_count, rel=0.05, abs=2
        )


def test_platform_reach_is_within_error_bounds_at_high_cardinality(spark):
    log_df = generate_log(spark, 600_000, lambda row_id: row_id % 300_000, flag=1)
    place_counts = sorted(
        row[0] for row in collect_rows(sketches.platform_reach(log_df), "places")
    )
    assert place_counts == pytest.approx([100_000, 100_000, 100_000, 300_000], rel=0.05)


def test_quantiles_are_within_rank_error_bounds(spark, data_dir):
    exact = dict(
        sql_rows(
            """SELECT nombre_plataforma, list(attempts ORDER BY attempts)
            FROM (SELECT *, total_conexiones_exitosas + intentos_acceso_fallido AS attempts
                  FROM consumo JOIN plataforma USING (id_plataforma))
            WHERE attempts IS NOT NULL GROUP BY ALL""",
            data_dir,
        )
    )
    rows = collect_rows(estimates.approx_attempt_quantiles(spark, data_dir))
    assert len(rows) == len(exact)
    for platform, fact_count, *quantiles in rows:
        values = exact[platform]
        assert fact_count == len(values) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in values
            assert bisect_left(values, value) <= (probability + 0.005) * fact_count
            assert bisect_right(values, value) >= (probability - 0.005) * fact_count


def assert_hotspots(rows: list[tuple], exact: dict[tuple, int]) -> None:
    estimated = {row[:3]: row[3] for row in rows}
    total_failures = sum(exact.values())
    assert len(estimated) == len(rows)
    assert {
        key for key, count in exact.items() if count * 1000 >= total_failures
    } <= set(estimated)
    for key, estimate in estimated.items():
        assert exact[key] >= 0.0005 * total_failures
        assert estimate == pytest.approx(exact[key], abs=0.0005 * total_failures)


def test_hotspots_are_within_error_bounds(spark, data_dir):
    exact = sql_rows(
        f"""WITH {LOG_ROWS} SELECT ciudad, provincia, plataforma, count(*)
        FROM attempts WHERE conexion_exitosa = 0 GROUP BY ALL""",
        data_dir,
    )
    rows = collect_rows(estimates.approx_failure_hotspots(spark, data_dir))
    assert_hotspots(rows, {row[:3]: row[3] for row in exact})


def test_hotspots_are_within_error_bounds_at_high_cardinality(spark):
    # Half of the rows have a unique place. The others form groups of every size up to 775.
    log_df = generate_log(
        spark,
        600_000,
        lambda row_id: when(row_id % 2 == 0, -row_id).otherwise(floor(sqrt(row_id))),
        0,
    )
    cities = (
        -row_id if row_id % 2 == 0 else isqrt(row_id) for row_id in range(600_000)
    )
    exact = Counter((str(city), "Chaco", "A") for city in cities)
    assert_hotspots(collect_rows(sketches.failure_hotspots(log_df)), exact)
