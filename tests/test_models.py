"""Tests for models against reference implementations, held-out attempts and injected outages."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import product
from math import inf, isfinite, log
from random import Random
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from starloom.models.failure_risk import fit_failure_model, score_later_attempts
from starloom.models.forecast import demand_forecast
from starloom.models.segments import place_segments
from starloom.models.spikes import explain_failure_spikes
from starloom.operators.attempts import filter_countable
from starloom.queries import estimates
from starloom.queries.shared_sql import LOG_ROWS
from starloom.sources.tables import TableFolder
from tests.support import attempt, make_log_df, collect_rows, sql_rows

SPLIT_DAY = date(2024, 7, 1)
FIRST_DAY = date(2024, 12, 1)


def query_attempts(data_dir: str, columns: str) -> list[tuple]:
    return sql_rows(f"WITH {LOG_ROWS} SELECT {columns} FROM attempts", data_dir)


def test_failure_factors_match_row_by_row_reference(spark, data_dir):
    dimensions = ("plataforma", "dispositivo", "ubicacion")
    fact_rows = sql_rows(
        """SELECT id_plataforma, id_dispositivo, id_ubicacion,
            total_conexiones_exitosas, intentos_acceso_fallido FROM consumo""",
        data_dir,
    )
    facts = [
        (list(zip(dimensions, row)), row[3] + row[4], row[4])
        for row in fact_rows
        if None not in row and min(row[3:]) >= 0
    ]
    attempts, failures = Counter(), Counter()
    for members, n_attempts, n_failures in facts:
        attempts.update(dict.fromkeys(members, n_attempts))
        failures.update(dict.fromkeys(members, n_failures))
    base_rate = failures.total() / (attempts.total() or 1)
    factors = dict.fromkeys(attempts, 1.0)
    for _, dim_index in product(range(10), range(3)):
        expected = Counter()
        for (p, d, u), n_attempts, _ in facts:
            expected[(p, d, u)[dim_index]] += (
                n_attempts * base_rate * factors[p] * factors[d] * factors[u]
            )
        for member, divisor in expected.items():
            factors[member] *= failures[member] / divisor if divisor else 1

    rows = collect_rows(estimates.failure_factors(spark, data_dir))
    assert Counter(row[:4] for row in rows) == {
        (*m, attempts[m], failures[m]): 1 for m in factors
    }
    assert {row[:2]: row[4] for row in rows} == pytest.approx(factors, rel=1e-9)


def test_failure_model_scores_all_holdout_attempts_and_beats_base_rate(spark, data_dir):
    labeled_rows = query_attempts(data_dir, "seq, conexion_exitosa = 0, fecha_date")
    train_labels = [failed for _, failed, day in labeled_rows if day < SPLIT_DAY]
    rows = collect_rows(estimates.failure_model(spark, data_dir))
    assert sorted(row[:2] for row in rows) == sorted(
        r[:2] for r in labeled_rows if r[2] >= SPLIT_DAY
    )
    assert all(0 < risk < 1 for *_, risk in rows)
    if len(train_labels) >= 30_000:
        base_rate = fmean(train_labels)
        log_loss = fmean(-log(risk if failed else 1 - risk) for _, failed, risk in rows)
        baseline_loss = fmean(
            -log(base_rate if failed else 1 - base_rate) for _, failed, _ in rows
        )
        assert log_loss < 0.9 * baseline_loss


def test_holdout_labels_do_not_leak_into_scores(spark, odd_dir):
    log_df = TableFolder(spark, odd_dir)["intentos"]
    flag = col("conexion_exitosa")
    is_holdout = col("fecha").try_cast("date") >= SPLIT_DAY
    flipped_df = log_df.withColumn(
        "conexion_exitosa", when(is_holdout, 1 - flag).otherwise(flag)
    )
    original_scores, flipped_scores = (
        dict(collect_rows(score_later_attempts(df, SPLIT_DAY), "seq", "p_failure"))
        for df in (log_df, flipped_df)
    )
    assert original_scores and original_scores == pytest.approx(flipped_scores)


def test_failure_only_training_data_yields_valid_probabilities(spark):
    rows = [attempt(0)] * 50 + [
        attempt(day="2024-08-01", platform=name) for name in "AZ"
    ]
    scored_df = score_later_attempts(make_log_df(spark, rows), SPLIT_DAY).orderBy("seq")
    (seen_risk,), (unseen_risk,) = collect_rows(scored_df, "p_failure")
    assert 0.5 < unseen_risk < seen_risk < 1


def test_failure_model_keeps_all_terms_at_high_cardinality(spark):
    platforms_df = spark.range(150_000).select(
        col("id").cast("string").alias("plataforma")
    )
    log_df = make_log_df(spark, [attempt(0)]).drop("plataforma").join(platforms_df)
    effects_df = fit_failure_model(filter_countable(log_df)).setup_effects
    assert effects_df.select("term").distinct().count() == 2 * 150_000 + 2


def test_forecast_covers_all_platforms_and_beats_seasonal_naive_baseline(
    spark, data_dir
):
    counts = Counter(query_attempts(data_dir, "plataforma, fecha_date"))
    platforms = {platform for platform, day in counts if day < FIRST_DAY}
    days = [FIRST_DAY + timedelta(days=offset) for offset in range(28)]
    rows = collect_rows(estimates.demand_forecast(spark, data_dir))
    expected = [(*key, counts[key]) for key in product(platforms, days)]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert all(isfinite(forecast) and forecast >= 0 for *_, forecast in rows)
    if counts.total() >= 30_000:
        error = sum(abs(actual - forecast) for *_, actual, forecast in rows)
        last_week = {
            day: days[offset % 7] - timedelta(days=7) for offset, day in enumerate(days)
        }
        naive_error = sum(
            abs(actual - counts[name, last_week[day]]) for name, day, actual, _ in rows
        )
        assert error < naive_error


def test_forecast_captures_weekly_seasonality_and_ignores_future_data(spark):
    days = [FIRST_DAY - timedelta(days=lag) for lag in range(1, 71)]
    rows = [
        attempt(day=str(day))
        for day in days
        for _ in range(90 if day.weekday() > 4 else 30)
    ]
    rows += [attempt(day="2024-12-02", platform=name) for name in "AZ"] * 500
    for name, day, _, forecast in collect_rows(
        demand_forecast(make_log_df(spark, rows), FIRST_DAY, days=14)
    ):
        assert (name, forecast) == (
            "A",
            pytest.approx(90 if day.weekday() > 4 else 30, rel=0.05),
        )


def test_old_attempts_still_contribute_to_forecast(spark):
    forecast_df = demand_forecast(
        make_log_df(spark, [attempt(day="2024-03-01")] * 100), FIRST_DAY
    )
    assert all(0 < row[-1] < 0.01 for row in collect_rows(forecast_df))


@pytest.mark.parametrize("limit, factor", [(1, 1), (1.25, 1.25), (inf, 1.9)])
def test_seasonal_factor_handles_empty_week_and_is_capped(spark, limit, factor):
    volumes = {lag: 100 if 336 < lag <= 364 else 50 for lag in range(1, 500)}
    volumes |= dict.fromkeys(range(400, 407), 0)
    days = [
        str(FIRST_DAY - timedelta(days=lag))
        for lag, n in volumes.items()
        for _ in range(n)
    ]
    log_df = make_log_df(spark, (attempt(day=day) for day in days))
    forecast_df = demand_forecast(log_df, FIRST_DAY, max_seasonal_change=limit)
    assert fmean(row[-1] for row in collect_rows(forecast_df)) == pytest.approx(
        50 * factor, rel=0.06
    )


def test_segments_are_compact_and_centroid_distances_are_exact(spark, data_dir):
    platform_counts = defaultdict(Counter)
    for city, province, platform in query_attempts(
        data_dir, "ciudad, provincia, plataforma"
    ):
        platform_counts[city, province][platform] += 1
    rows = collect_rows(estimates.place_segments(spark, data_dir))
    eligible_places = [
        (*place, counts.total())
        for place, counts in platform_counts.items()
        if counts.total() >= 20
    ]
    assert sorted(row[:3] for row in rows) == sorted(eligible_places)
    if not rows:
        return

    platforms = sorted(set().union(*platform_counts.values()))
    profiles = np.array(
        [
            [platform_counts[row[:2]][name] / row[2] for name in platforms]
            for row in rows
        ]
    )
    segments, distances = (np.array([row[column] for row in rows]) for column in (3, 4))
    assert set(segments) <= set(range(6))
    centroids = {
        segment: profiles[segments == segment].mean(axis=0) for segment in set(segments)
    }
    assigned_dist = (
        (profiles - [centroids[segment] for segment in segments]) ** 2
    ).sum(axis=1)
    nearest_dist = np.min(
        [((profiles - centroid) ** 2).sum(axis=1) for centroid in centroids.values()],
        axis=0,
    )
    assert distances == pytest.approx(assigned_dist, abs=1e-12)
    assert np.mean(assigned_dist <= nearest_dist + 1e-12) >= 0.95
    assert assigned_dist.sum() <= 0.75 * ((profiles - profiles.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize("platforms", ["A", "AAB", "ABCAB"])
def test_one_segment_per_profile_when_profiles_are_fewer_than_segments(
    spark, platforms
):
    rows = [
        attempt(place=f"{n}, Salta", platform=name) for n, name in enumerate(platforms)
    ]
    assignments = collect_rows(
        place_segments(make_log_df(spark, rows * 20)), "segment", "distance"
    )
    assert len(assignments) == len(platforms) and len(set(assignments)) == len(
        set(platforms)
    )
    assert all(distance == 0 for _, distance in assignments)


def test_segmentation_separates_places_with_hundreds_of_platforms(spark):
    place_platform_pairs = product(range(50), range(128))
    rows = [
        attempt(place=f"{n}, Salta", platform=f"{n < 30} {name}")
        for n, name in place_platform_pairs
    ]
    assignments = collect_rows(
        place_segments(make_log_df(spark, rows)), "segment", "distance"
    )
    assert sorted(Counter(segment for segment, _ in assignments).values()) == [20, 30]
    assert max(distance for _, distance in assignments) < 1e-12


def generate_traffic(
    outages: dict[int, list[dict]], crowded_day: int | None = None
) -> list[tuple]:
    """Generate 40 days of attempts. ``outages`` maps day offsets to slices that mostly fail.

    Platform C has a high baseline failure rate and gets six times its traffic on ``crowded_day``.
    """
    rng, rows = Random(11), []
    provinces = ["x, Chaco", "x, Salta", "x, Jujuy"]
    for offset, *values in product(
        range(40), provinces, "ABC", ["TV", "Box", "Stick"], ["O1", "O2"]
    ):
        attributes = dict(zip(("place", "platform", "device", "system"), values))
        in_outage = any(
            outage.items() <= attributes.items() for outage in outages.get(offset, [])
        )
        failure_rate = (
            0.9 if in_outage else 0.4 if attributes["platform"] == "C" else 0.1
        )
        is_surge = offset == crowded_day and attributes["platform"] == "C"
        day = str(date(2024, 3, 1) + timedelta(days=offset))
        rows += [
            attempt(int(rng.random() > failure_rate), day, **attributes)
            for _ in range(60 if is_surge else 10)
        ]
    return rows


def test_injected_outages_are_detected_and_attributed(spark):
    outages = {
        4: [{"platform": "A"}],
        5: [{"platform": "A"}],
        14: [{"platform": "B", "system": "O2"}, {"device": "TV", "place": "x, Salta"}],
        24: [{}],
    }
    spikes_df = explain_failure_spikes(
        make_log_df(spark, generate_traffic(outages))
    ).orderBy("first_day", "rank")
    slice_cols = (
        "nombre_plataforma",
        "tipo_dispositivo",
        "sistema_operativo",
        "provincia",
    )
    assert collect_rows(
        spikes_df.select(F.day("first_day"), F.day("last_day"), "rank", *slice_cols)
    ) == [
        (5, 6, 1, "A", None, None, None),
        (15, 15, 1, "B", None, "O2", None),
        (15, 15, 2, None, "TV", None, "Salta"),
        (25, 25, 1, None, None, None, None),
    ]
    assert collect_rows(spikes_df, "attributes")[1] == (
        "nombre_plataforma, sistema_operativo",
    )


def generate_traffic_grid(spark, outage_predicate: str):
    """Generate 60 days of attempts for 20 platforms in 20 provinces.

    The baseline failure rate is 20%, and all attempts matching ``outage_predicate`` fail.
    """
    grid_df = spark.range(60 * 400 * 40).selectExpr(
        "id",
        "int(id % 60) AS day",
        "id DIV 60 % 20 AS platform",
        "id DIV 1200 % 20 AS province",
    )
    return grid_df.selectExpr(
        "string(date'2024-03-01' + day) AS fecha",
        "concat('x, ', province) AS localidad",
        "string(platform) AS plataforma",
        "'TV' AS dispositivo",
        "'OS' AS sistema_operativo",
        f"int(pmod(xxhash64(id), 5) > 0 AND NOT ({outage_predicate})) AS conexion_exitosa",
    )


def test_consecutive_outages_have_separate_date_ranges(spark):
    spikes_df = explain_failure_spikes(
        generate_traffic_grid(spark, "day < 10 AND platform = day DIV 2")
    )
    actual_df = spikes_df.select(
        F.day("first_day"), F.day("last_day"), "attributes", "nombre_plataforma"
    )
    expected = [(2 * n + 1, 2 * n + 2, "nombre_plataforma", str(n)) for n in range(5)]
    assert sorted(collect_rows(actual_df)) == expected


def test_same_day_outages_each_report_share_of_total_excess(spark):
    spikes_df = explain_failure_spikes(
        generate_traffic_grid(spark, "day = 5 AND platform < 5 AND province = platform")
    )
    rows = collect_rows(
        spikes_df.orderBy("provincia"), "nombre_plataforma", "provincia", "excess_share"
    )
    assert [row[:2] for row in rows] == [(str(n), str(n)) for n in range(5)]
    assert all(0.1 < share < 0.21 for *_, share in rows)


def test_detects_outage_of_one_platform_in_one_province(spark):
    spikes_df = explain_failure_spikes(
        generate_traffic_grid(spark, "day = 9 AND platform = 3 AND province = 7")
    )
    assert collect_rows(
        spikes_df, "first_day", "nombre_plataforma", "provincia", "failures"
    ) == [(date(2024, 3, 10), "3", "7", 40)]


def test_traffic_surge_on_high_failure_platform_is_not_a_spike(spark):
    assert explain_failure_spikes(
        make_log_df(spark, generate_traffic({}, crowded_day=9))
    ).isEmpty()


def test_duplicated_attempts_are_not_a_spike(spark):
    assert explain_failure_spikes(
        make_log_df(spark, generate_traffic({}) * 8)
    ).isEmpty()


def test_every_severe_platform_outage_has_a_matching_spike(spark, data_dir):
    outages = sql_rows(
        f"""WITH {LOG_ROWS}
        SELECT plataforma, fecha_date FROM attempts GROUP BY plataforma, fecha_date
        QUALIFY count(*) >= 25 AND avg(conexion_exitosa) < 0.25
            AND sum(sum(conexion_exitosa)) OVER (PARTITION BY plataforma)
                > 0.75 * sum(count(*)) OVER (PARTITION BY plataforma)""",
        data_dir,
    )
    spikes_df = estimates.explain_failure_spikes(spark, data_dir)
    spike_rows = collect_rows(spikes_df, "nombre_plataforma", "first_day", "last_day")
    for platform, day in outages:
        assert any(
            name == platform and start <= day <= end for name, start, end in spike_rows
        )
