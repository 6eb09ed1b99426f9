"""Compute connected components by alternating the large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
steps is logarithmic in the path length, the number of edges never grows, and no step collects a
component or a node's neighbours in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from starloom.operators.joins import join_lookup
from starloom.sources.scratch import materialize, work_folder


def connected_components(
    links: DataFrame, result_folder: str | None = None
) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the smallest id in its component.

    That id is its ``root``. Root nodes have no row of their own. The result is materialized under
    ``result_folder``, or under the scratch root by default.
    """
    src, dst = links.columns
    edges = links.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    with work_folder(links.sparkSession) as work_dir:
        edges = materialize(
            edges.filter(col("node") != col("root")).distinct(), work_dir
        )
        while not _is_star_forest(edges):
            edges = materialize(
                _small_star(materialize(_large_star(edges), work_dir)), work_dir
            )
        return materialize(edges, result_folder)


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("node").alias(join_key)).agg(
        F.min(edges["root"]).alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    joined = join_lookup(edges, _min_neighbours(edges, "root"), ["root"], "left")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    joined = join_lookup(edges, _min_neighbours(edges, "node"), ["node"])
    node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return joined.select(node.alias("node"), col("lowest").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("end", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.min("end").alias("end"), count("*").alias("edges")
    )
    return degrees.filter((col("end") == 0) & (col("edges") > 1)).isEmpty()
