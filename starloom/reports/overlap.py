"""Geographic overlap in usage between platforms."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    isnotnull,
    posexplode,
)

from starloom.operators.joins import join_lookup
from starloom.operators.vectors import index_categories, indicator_vector
from starloom.schema import FACT, PLATFORM, SUCCESSES
from starloom.sources.scratch import materialize
from starloom.sources.tables import Tables


def platform_overlap(tables: Tables) -> DataFrame:
    """Compute the shared place count and Jaccard index for each pair of overlapping platforms.

    A place counts for a platform if the platform has at least one success there. Each place is
    encoded as a sparse indicator vector of its platforms, and summing the vectors of a platform's
    places gives its co-occurrence counts with every other platform. This avoids generating a row
    per place and platform pair, and allows partial aggregation before the shuffle.
    """
    name_index = index_categories(tables[PLATFORM.name], "nombre_plataforma")
    platforms = tables[PLATFORM.name].join(name_index, "nombre_plataforma")
    successful_facts = tables[FACT.name].filter(
        isnotnull("id_ubicacion") & (col(SUCCESSES) > 0)
    )
    place_vectors = (
        join_lookup(successful_facts, materialize(platforms), [PLATFORM.primary_key])
        .groupBy("id_ubicacion")
        .agg(collect_set("index").alias("indexes"))
        .withColumn("vector", indicator_vector(name_index.count(), col("indexes")))
    )
    counts = vector_to_array(col("sums")).cast("array<long>")
    shared_places = col("shared_places")
    # A platform's largest overlap is with itself, so the maximum is its own place count.
    places_b = F.max(shared_places).over(Window.partitionBy("b"))
    pairs = (
        place_vectors.select(explode("indexes").alias("a"), "vector")
        .groupBy("a")
        .agg(count("*").alias("places_a"), Summarizer.sum(col("vector")).alias("sums"))
        .select("a", "places_a", posexplode(counts).alias("b", "shared_places"))
        .filter(shared_places > 0)
        .withColumn(
            "jaccard", shared_places / (col("places_a") + places_b - shared_places)
        )
        .filter(col("a") < col("b"))
    )
    named_pairs = pairs.join(name_index.toDF("platform_a", "a"), "a").join(
        name_index.toDF("platform_b", "b"), "b"
    )
    return named_pairs.select("platform_a", "platform_b", "shared_places", "jaccard")
