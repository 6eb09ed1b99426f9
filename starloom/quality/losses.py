"""Measure the data dropped or distorted by the warehouse load rules, relative to the raw log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, equal_null, when

from starloom.functions.measures import outcome_counts, total
from starloom.operators.attempts import count_outcomes, normalize_all
from starloom.operators.batches import (
    FAILURES_IF_NEW,
    creates_fact,
    latest_measures,
    with_failures_if_new,
)
from starloom.operators.dimensions import stored_operating_systems
from starloom.operators.joins import join_lookup
from starloom.operators.summary import reconcile
from starloom.schema import FAILURES, GRAIN, SUCCESSES


def reconcile_totals(log: DataFrame) -> DataFrame:
    """Compute the reconciliation totals for a single-batch load without running the load."""
    return reconcile(
        normalize_all(log).groupBy("malformed", *GRAIN).agg(*outcome_counts())
    )


def lost_failures(log: DataFrame) -> DataFrame:
    """Count the failures in grains with no successes, per platform and quarter."""
    is_dropped = ~creates_fact()
    return (
        count_outcomes(log)
        .filter(col(FAILURES) > 0)
        .groupBy("nombre_plataforma", "trimestre")
        .agg(
            F.sum(FAILURES).alias("failures"),
            count_if(is_dropped).alias("lost_grains"),
            total(when(is_dropped, col(FAILURES))).alias("lost_failures"),
        )
        .withColumn("lost_share", col("lost_failures") / col("failures"))
    )


def load_mode_difference(log: DataFrame) -> DataFrame:
    """Compare actual counts per grain with each load mode's result, one batch per delivery."""
    counts = with_failures_if_new(count_outcomes(log, ("entrega", *GRAIN)), "entrega")
    latest = latest_measures("entrega")
    return (
        counts.groupBy(*GRAIN)
        .agg(
            F.sum(SUCCESSES).alias("successes"),
            F.sum(FAILURES).alias("failures"),
            latest[SUCCESSES].alias("overwrite_successes"),
            latest[FAILURES].alias("overwrite_failures"),
            F.sum(FAILURES_IF_NEW).alias("additive_failures"),
        )
        .filter(col("successes") > 0)
    )


def os_attribution_gap(log: DataFrame, devices: DataFrame) -> DataFrame:
    """Count attempts by the OS reported in the log and the OS stored in the device dimension."""
    counts = count_outcomes(log, ("tipo_dispositivo", "sistema_operativo"))
    return (
        join_lookup(counts, stored_operating_systems(devices), ["tipo_dispositivo"])
        .groupBy(col("sistema_operativo").alias("reported_os"), "stored_os")
        .agg(F.sum(SUCCESSES).alias("successes"), F.sum(FAILURES).alias("failures"))
        .withColumn("agrees", equal_null("reported_os", "stored_os"))
    )
