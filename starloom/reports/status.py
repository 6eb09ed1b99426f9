"""The status view, which marks each grain as up to date or not, and the reports built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    sequence,
)

from starloom.functions.measures import (
    FAILURE_THRESHOLD,
    OUTDATED,
    SUCCESS_THRESHOLD,
    sums,
    update_status,
)
from starloom.operators.joins import join_dimensions
from starloom.operators.ranking import top_k
from starloom.schema import FACT, FAILURES, GRAIN, MEASURES, SUCCESSES
from starloom.sources.tables import Tables

TOTAL = "total_intentos_conexion"
STATUS = "estado_actualizacion"


def sum_measures_by_grain(joined_facts: DataFrame) -> DataFrame:
    """Sum both measures by grain, given facts joined to their dimensions.

    Members with the same name are grouped together, as are days in the same quarter.
    """
    return joined_facts.groupBy(*GRAIN).agg(*sums(*MEASURES))


def classify_status(
    grain_totals: DataFrame,
    success_threshold: int = SUCCESS_THRESHOLD,
    failure_threshold: int = FAILURE_THRESHOLD,
) -> DataFrame:
    """Derive total attempts and update status per grain. The total is null if either measure is."""
    successes = col(SUCCESSES)
    failures = col(FAILURES)
    status = update_status(successes, failures, success_threshold, failure_threshold)
    return grain_totals.select(
        *GRAIN, (successes + failures).alias(TOTAL), status.alias(STATUS)
    )


def status_view(
    tables: Tables,
    success_threshold: int = SUCCESS_THRESHOLD,
    failure_threshold: int = FAILURE_THRESHOLD,
) -> DataFrame:
    """Return attempts and update status per grain for facts that match all four dimensions."""
    grain_totals = sum_measures_by_grain(join_dimensions(tables[FACT.name], tables))
    return classify_status(grain_totals, success_threshold, failure_threshold)


def platform_totals(view: DataFrame) -> DataFrame:
    """Sum the status view's attempts by platform."""
    return view.groupBy("nombre_plataforma").agg(*sums(TOTAL))


def top_platforms(view: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` platforms with the most attempts in the status view, ordered by rank."""
    return top_k(
        platform_totals(view), TOTAL, "nombre_plataforma", "ranking_plataforma", k
    )


def outdated_devices(view: DataFrame) -> DataFrame:
    """Count the outdated status view rows and the places they occur in, per device type."""
    place_counts = view.groupBy("tipo_dispositivo", "ciudad", "provincia").agg(
        count("*").alias("view_rows"),
        count_if(col(STATUS) == OUTDATED).alias("outdated_rows"),
    )
    return place_counts.groupBy("tipo_dispositivo").agg(
        *sums("view_rows", "outdated_rows"),
        (F.sum("outdated_rows") / F.sum("view_rows")).alias("outdated_share"),
        count_if(col("outdated_rows") > 0).alias("outdated_places"),
    )


def threshold_sweep(tables: Tables, highest: int = 10) -> DataFrame:
    """Count up-to-date view rows and their attempts for each threshold pair from 1 to ``highest``.

    Each row has a maximum success threshold and a minimum failure threshold at which it is up to
    date. Rows are pre-aggregated by those two bounds, so only that small table is exploded across
    the threshold grid.
    """
    facts = tables[FACT.name]
    successes = col(SUCCESSES)
    failures = col(FAILURES)
    counts_by_bounds = (
        sum_measures_by_grain(join_dimensions(facts, tables))
        .filter((successes > 1) & (failures < highest))
        .groupBy(
            least(successes - 1, lit(highest)).cast("int").alias("up_to"),
            greatest(failures + 1, lit(1)).cast("int").alias("down_to"),
        )
        .agg(
            count("*").alias("updated_rows"),
            F.sum(successes + failures).alias("updated_attempts"),
        )
    )
    # A zero-count row spanning the whole grid ensures every threshold pair appears in the output.
    zero_fill_row = facts.sparkSession.range(1).select(*map(lit, (highest, 1, 0, 0)))
    return (
        counts_by_bounds.union(zero_fill_row)
        .withColumn("success_threshold", explode(sequence(lit(1), "up_to")))
        .withColumn("failure_threshold", explode(sequence("down_to", lit(highest))))
        .groupBy("success_threshold", "failure_threshold")
        .agg(*sums("updated_rows", "updated_attempts"))
    )
