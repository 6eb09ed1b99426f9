"""Reports on the fact table.

Reports that need only one dimension pre-aggregate the facts by its key. The join then sees one row
per member, so it is unaffected by skew. Facts with a null or unmatched foreign key for a joined
dimension are excluded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    explode,
    lit,
    rank,
    row_number,
    sequence,
    try_divide,
    when,
)

from starloom.functions.faults import all_not_null
from starloom.functions.measures import sums, total
from starloom.operators.joins import join_dimensions, union_all
from starloom.operators.ranking import rank_by_total
from starloom.reports.status import TOTAL, top_platforms
from starloom.schema import (
    DEVICE,
    FACT,
    FAILURES,
    GRAIN,
    MEASURES,
    PLACE,
    PLATFORM,
    SUCCESSES,
    TIME,
    Dimension,
)
from starloom.sources.tables import Tables


def aggregate_by_dimension(
    tables: Tables, dimension: Dimension, *aggregates: Column
) -> DataFrame:
    """Aggregate the facts by one dimension's key, then join that dimension."""
    join_key = dimension.primary_key
    return (
        tables[FACT.name]
        .groupBy(join_key)
        .agg(*aggregates)
        .join(tables[dimension.name], join_key)
    )


def quarter_ranking(tables: Tables) -> DataFrame:
    """Rank quarters by attempts across all years. Facts with a null measure contribute nothing."""
    attempts = F.sum(col(SUCCESSES) + col(FAILURES)).alias("total_conexiones")
    daily_totals = aggregate_by_dimension(tables, TIME, attempts)
    totals = daily_totals.groupBy("trimestre").agg(*sums("total_conexiones"))
    return (
        rank_by_total(totals, "total_conexiones", "puesto")
        .select("puesto", "total_conexiones", "trimestre")
        .orderBy("puesto", asc_nulls_last("trimestre"))
    )


def successes_by_os(tables: Tables) -> DataFrame:
    """Sum successful connections by the operating system in the device dimension."""
    return _sum_measure_by_os(tables, SUCCESSES, SUCCESSES)


def failures_by_os(tables: Tables) -> DataFrame:
    """Sum failed attempts by the operating system in the device dimension."""
    return _sum_measure_by_os(tables, FAILURES, "total_intentos_fallidos")


def _sum_measure_by_os(tables: Tables, measure: str, output_col: str) -> DataFrame:
    device_totals = aggregate_by_dimension(
        tables, DEVICE, F.sum(measure).alias(output_col)
    )
    totals = device_totals.groupBy("sistema_operativo").agg(*sums(output_col))
    return totals.orderBy(asc_nulls_last("sistema_operativo"))


def standard_reports(tables: Tables, view: DataFrame) -> DataFrame:
    """Union the four standard reports as ``report``, ``label``, ``total`` and ``ranking``."""
    null_rank = lit(None).cast("long")
    reports = {
        "quarter_ranking": quarter_ranking(tables).select(
            col("trimestre").cast("string"), "total_conexiones", "puesto"
        ),
        "top_platforms": top_platforms(view).select(
            "nombre_plataforma", TOTAL, "ranking_plataforma"
        ),
        "successes_by_os": successes_by_os(tables).select("*", null_rank),
        "failures_by_os": failures_by_os(tables).select("*", null_rank),
    }
    return union_all(
        df.select(lit(name), "*").toDF("report", "label", "total", "ranking")
        for name, df in reports.items()
    )


def flat_star(tables: Tables) -> DataFrame:
    """Denormalize the star schema, keeping only facts that match all four dimensions."""
    return join_dimensions(tables[FACT.name], tables).select(
        FACT.primary_key, *GRAIN, "conexion", "sistema_operativo", *MEASURES
    )


def geography_rollup(tables: Tables) -> DataFrame:
    """Compute successes, failures and the failure rate per city, per province and overall."""
    grouping_id = F.grouping_id()
    level = (
        when(grouping_id == 0, "city")
        .when(grouping_id == 1, "province")
        .otherwise("all")
    )
    failure_rate = try_divide("failures", col("successes") + col("failures"))
    return (
        aggregate_by_dimension(tables, PLACE, *_outcome_totals())
        .rollup("provincia", "ciudad")
        .agg(level.alias("level"), *sums("successes", "failures"))
        .select("level", "provincia", "ciudad", "successes", "failures")
        .withColumn("failure_rate", failure_rate)
    )


def platform_os_quarter_cube(tables: Tables) -> DataFrame:
    """Build a cube of measures and distinct places over platform, operating system and quarter.

    ``rolled_up`` is a bitmask of the rolled-up columns: 4 for platform, 2 for OS, 1 for quarter.

    ``cube`` with a distinct count would shuffle eight copies of every row. Instead, the facts are
    pre-aggregated and repartitioned by place, so the copies are created and merged within a task.
    """
    grouping_bits = {"nombre_plataforma": 4, "sistema_operativo": 2, "trimestre": 1}
    masked_cols = {
        col_name: when(col("rolled_up").bitwiseAND(bit) == 0, col(col_name))
        for col_name, bit in grouping_bits.items()
    }
    return (
        join_dimensions(tables[FACT.name], tables, [PLATFORM, DEVICE, TIME])
        .groupBy(*grouping_bits, "id_ubicacion")
        .agg(*_outcome_totals())
        .repartition("id_ubicacion")
        .withColumn("rolled_up", explode(sequence(lit(0), lit(7))))
        .withColumns(masked_cols)
        .groupBy("rolled_up", *grouping_bits, "id_ubicacion")
        .agg(*sums("successes", "failures"))
        .groupBy("rolled_up", *grouping_bits)
        .agg(*sums("successes", "failures"), count("id_ubicacion").alias("places"))
    )


def top_platforms_per_place(tables: Tables, k: int = 5) -> DataFrame:
    """Return each place's top ``k`` platforms by attempts, breaking ties at the cutoff by name."""
    group_cols = ("ciudad", "provincia", "nombre_plataforma")
    attempts = (total(SUCCESSES) + total(FAILURES)).alias("attempts")
    joined_facts = join_dimensions(tables[FACT.name], tables, [PLATFORM, PLACE])
    place_window = Window.partitionBy("ciudad", "provincia")
    position = row_number().over(
        place_window.orderBy(desc("attempts"), "nombre_plataforma")
    )
    return (
        joined_facts.filter(all_not_null(*group_cols))
        .groupBy(*group_cols)
        .agg(attempts)
        .withColumn("position", position)
        .filter(col("position") <= k)
        .select(*group_cols, "attempts")
        .withColumn(
            "ranking", rank().over(place_window.orderBy(desc("attempts"))).cast("long")
        )
    )


def _outcome_totals() -> list[Column]:
    return [total(SUCCESSES).alias("successes"), total(FAILURES).alias("failures")]
