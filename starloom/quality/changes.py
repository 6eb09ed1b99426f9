"""Pre-merge checks that validate staged rows and preview a load's impact on the fact table."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    count_if,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from starloom.functions.measures import total
from starloom.operators.attempts import count_outcomes
from starloom.operators.batches import creates_fact
from starloom.operators.dimensions import resolve_grain_keys
from starloom.operators.joins import join_dimensions
from starloom.schema import DIMENSIONS, FACT, FACT_KEY, MEASURES, Dimension
from starloom.sources.tables import Tables


def misnamed_rows(staged: DataFrame, tables: Tables) -> DataFrame:
    """Per extract, count rows whose names differ from the referenced members and report the first.

    Merges match on id only. An extract generated against another warehouse, or before a rebuild,
    passes the foreign key check and is then attributed to the wrong members. Null and unknown ids
    are left to that check. Empty strings equal null because CSV does not distinguish them.
    """

    def build_name_array(dimension: Dimension) -> Column:
        string_cols = (F.col(name).cast("string") for name in dimension.grain_columns)
        return array(*(coalesce(col, lit("")) for col in string_cols))

    name_lookups = {
        dim.name: tables[dim.name].select(
            dim.primary_key, build_name_array(dim).alias(dim.name)
        )
        for dim in DIMENSIONS
    }
    has_mismatch = reduce(
        or_, (F.col(dim.name) != build_name_array(dim) for dim in DIMENSIONS)
    )
    return (
        join_dimensions(staged, name_lookups, how="left")
        .groupBy("lote")
        .agg(
            count("*").alias("n_rows"),
            count_if(has_mismatch).alias("misnamed_rows"),
            F.min(when(has_mismatch, F.col("id_fila"))).alias("first_misnamed_row"),
        )
    )


def summarize_overwrite_impact(log: DataFrame, tables: Tables) -> DataFrame:
    """Count the facts an overwrite load would insert, update and decrease, by quarter and platform.

    Decreases (``lowered``) need review: they mean the log only partially covers a grain and would
    overwrite its larger existing counts. This is a dry run, so nothing is written.
    """
    incoming = resolve_grain_keys(count_outcomes(log).filter(creates_fact()), tables)
    existing_facts = tables[FACT.name].select(*FACT_KEY, struct(*MEASURES).alias("old"))
    is_new = isnull("old")
    success_delta, failure_delta = (
        F.col(name) - zeroifnull(f"old.{name}") for name in MEASURES
    )
    return (
        incoming.join(existing_facts, list(FACT_KEY), "left")
        .filter(is_new | (F.col("old") != struct(*MEASURES)))
        .groupBy("trimestre", "nombre_plataforma")
        .agg(
            count_if(is_new).alias("inserted"),
            count_if(~is_new).alias("updated"),
            count_if((success_delta < 0) | (failure_delta < 0)).alias("lowered"),
            total(success_delta).alias("success_change"),
            total(failure_delta).alias("failure_change"),
        )
    )
