"""Exact top-k inner product search for many queries, using a Voronoi k-nearest-neighbour join.

See Lu et al., "Efficient Processing of k Nearest Neighbor Joins using MapReduce" (VLDB 2012).
Vectors are first mapped onto the unit sphere, where a larger inner product means a smaller distance.
Data vectors gain an extra coordinate, and queries are normalized, which preserves their ranking.

1. Assign queries and data to the *cell* of their nearest pivot. Summarize each cell by its maximum
   query-to-pivot distance and its k smallest data-to-pivot distances.
2. Apply the triangle inequality to the summaries to bound the k-th neighbour distance of each query
   cell. This gives the minimum pivot distance at which a data vector is a candidate for that cell.
3. Combine nearby query cells into *groups*. Replicate a vector only to groups where it is a candidate.
4. Score each group in tasks of bounded size using the original vectors, then merge their top-k results.

The bounds are only used for pruning, so the result does not depend on the pivots. On data without
cluster structure nothing is pruned, and the join degrades to a blockwise cross join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    ceil,
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sqrt,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from starloom.llm.arrays import column_to_matrix
from starloom.llm.binary_codes import l2_normalize
from starloom.llm.frames import bounded_sample, deduplicate_by_id, settle
from starloom.llm.vectors import is_finite, most_common_dimension
from starloom.sources.scratch import work_folder

MAX_PIVOTS = 1024
_SAMPLE_PER_PIVOT, _PIVOT_ITERATIONS = 32, 8
# Exceeds the rounding error that can accumulate when summing distances on the unit sphere.
_TOLERANCE = 1e-5
_SCORES_PER_BATCH = 1 << 21


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    *,
    skip_same_id: bool = False,
    pivots: int = 128,
    group_size: int = 4096,
    block_size: int = 8192,
) -> DataFrame:
    """Return the top ``k`` data vectors per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``. The score is the inner product: an exact long if
    both hold integers, otherwise a double. Ties go to the smaller id, and a query with fewer than
    ``k`` candidates gets all of them. ``skip_same_id`` excludes self-matches. Each task holds about
    ``group_size`` queries and ``block_size`` data vectors, regardless of skew. The pivots are fitted
    on a sample of 32 vectors per pivot.

    Vectors are excluded if they are null or empty, have a null or non-finite component, do not have
    the data's most common dimension, or have a norm large enough to overflow a score. Rows with a
    null ``vec_id`` are dropped, and for duplicate ids the row with the greatest vector is used.
    """
    if min(k, pivots, group_size, block_size) < 1 or pivots > MAX_PIVOTS:
        raise ValueError(
            f"k and the sizes must be positive, and pivots at most {MAX_PIVOTS}"
        )
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (queries, data)
    )
    numeric_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries, data = _prepare_vectors(queries, numeric_type), _prepare_vectors(
        data, numeric_type
    )
    has_valid_dimension = size("embedding") == most_common_dimension(data)
    with work_folder(data.sparkSession) as work_dir:
        data = settle(data.filter(has_valid_dimension), work_dir)
        queries, data, centroids = _assign_cells(
            queries.filter(has_valid_dimension), data, pivots, work_dir
        )
        groups_df, routes_df = plan_groups(
            queries, data, centroids, k + skip_same_id, group_size
        )
        query_slices_df, data_blocks_df = _partition_join_inputs(
            queries, data, groups_df, routes_df, block_size
        )
        task_keys = ("group", "slice", "block")
        block_top_k_df = (
            query_slices_df.groupBy(*task_keys)
            .cogroup(data_blocks_df.groupBy(*task_keys))
            .applyInArrow(
                lambda left, right: _find_block_top_k(left, right, k, skip_same_id),
                f"query_id long, vec_id long, score {numeric_type}",
            )
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        rank = row_number().over(rank_window)
        ranked_df = block_top_k_df.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        )
        return settle(ranked_df.filter(col("rank") <= k))


def compute_distance_lower_bounds(
    centroids: np.ndarray,
    radii: np.ndarray,
    cells: np.ndarray,
    distances: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return the minimum distance from a candidate neighbour to its pivot, per query cell and data cell.

    Queries lie within ``radii`` of their pivots. ``cells`` and ``distances`` list the ``k`` data
    vectors nearest to the pivot in each cell.
    """
    pivot_distances = _pairwise_distances(centroids, centroids)
    if len(cells) < k:
        return np.full(pivot_distances.shape, -np.inf)
    kth_upper_bounds = radii + np.array(
        [np.partition(row[cells] + distances, k - 1)[k - 1] for row in pivot_distances]
    )
    return pivot_distances - (radii + kth_upper_bounds + _TOLERANCE)[:, None]


def plan_groups(
    queries: DataFrame, data: DataFrame, centroids: np.ndarray, k: int, group_size: int
) -> tuple[DataFrame, DataFrame]:
    """Build the group and routing tables from rows with ``cell`` and ``distance``.

    The first maps each query ``cell`` to its ``group`` and that group's number of ``slices``. The
    second routes data in a ``cell`` to a ``group`` if its distance is >= ``least``. The size of both
    tables is bounded by the number of pivots.
    """
    spark = data.sparkSession
    counts = np.zeros(len(centroids), np.int64)
    radii = np.zeros(len(centroids))
    cell_stats_df = queries.groupBy("cell").agg(F.count("*"), F.max("distance"))
    for cell, count, radius in cell_stats_df.collect():
        counts[cell], radii[cell] = count, radius
    rank = row_number().over(Window.partitionBy("cell").orderBy("distance"))
    nearest_df = data.select("cell", "distance", rank.alias("place")).filter(
        col("place") <= k
    )
    cells, distances, _ = (column.to_numpy() for column in nearest_df.toArrow().columns)
    lower_bounds = compute_distance_lower_bounds(centroids, radii, cells, distances, k)

    groups, routes = [], []
    for group, group_cells in enumerate(
        _group_nearby_cells(centroids, counts, group_size)
    ):
        num_slices = -(-int(counts[group_cells].sum()) // group_size)
        groups += [(cell, group, num_slices) for cell in group_cells.tolist()]
        group_bounds = enumerate(lower_bounds[group_cells].min(axis=0).tolist())
        routes += [(cell, group, num_slices, bound) for cell, bound in group_bounds]
    return (
        spark.createDataFrame(groups, "cell long, group long, slices long"),
        spark.createDataFrame(
            routes, "cell long, group long, slices long, least double"
        ),
    )


def _prepare_vectors(vectors: DataFrame, numeric_type: str) -> DataFrame:
    df = deduplicate_by_id(vectors.select("vec_id", "embedding"), "vec_id", "embedding")
    max_squared_norm = 0.999 * 2.0**63 if numeric_type == "long" else 1e300
    df = df.filter(is_finite() & (_squared_norm() < max_squared_norm))
    return df.select(
        col("vec_id").cast("long"), col("embedding").cast(f"array<{numeric_type}>")
    )


def _squared_norm() -> Column:
    return aggregate("embedding", lit(0.0), lambda acc, x: acc + F.pow(x, 2))


def _assign_cells(
    queries: DataFrame, data: DataFrame, pivots: int, work_dir: str
) -> tuple[DataFrame, DataFrame, np.ndarray]:
    """Add each row's ``cell`` and its ``distance`` to the pivot. Also return the pivots."""
    max_norm = data.agg(sqrt(F.max(_squared_norm()))).first()[0] or 1.0

    def augment_data(vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / max_norm
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )

    def augment_queries(vectors: np.ndarray) -> np.ndarray:
        return np.column_stack([l2_normalize(vectors), np.zeros(len(vectors))])

    sample = bounded_sample(data, "vec_id", pivots * _SAMPLE_PER_PIVOT).toArrow()[
        "embedding"
    ]
    centroids = _k_means(augment_data(column_to_matrix(sample)), pivots)

    def assign_to_nearest_pivot(
        df: DataFrame, augment: Callable[[np.ndarray], np.ndarray]
    ) -> DataFrame:
        @arrow_udf("cell long, distance double")
        def nearest_pivot(vectors: pa.Array) -> pa.Array:
            distances = _pairwise_distances(
                augment(column_to_matrix(vectors)), centroids
            )
            nearest = [distances.argmin(axis=1), distances.min(axis=1)]
            return pa.StructArray.from_arrays(nearest, ["cell", "distance"])

        df = df.withColumn("nearest", nearest_pivot("embedding"))
        return settle(df.select("vec_id", "embedding", "nearest.*"), work_dir)

    return (
        assign_to_nearest_pivot(queries, augment_queries),
        assign_to_nearest_pivot(data, augment_data),
        centroids,
    )


def _k_means(points: np.ndarray, num_clusters: int) -> np.ndarray:
    centroids = np.unique(points[:num_clusters], axis=0)
    for _ in range(_PIVOT_ITERATIONS if len(points) else 0):
        labels = _pairwise_distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return centroids


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_distances = (
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _group_nearby_cells(
    centroids: np.ndarray, counts: np.ndarray, group_size: int
) -> Iterator[np.ndarray]:
    """Greedily group the largest remaining cell with its nearest cells while their queries fit."""
    pivot_distances = _pairwise_distances(centroids, centroids)
    remaining = np.flatnonzero(counts)
    while len(remaining):
        remaining = remaining[
            np.argsort(
                pivot_distances[remaining[counts[remaining].argmax()], remaining],
                kind="stable",
            )
        ]
        num_cells = max(
            np.searchsorted(np.cumsum(counts[remaining]), group_size, "right"), 1
        )
        yield remaining[:num_cells]
        remaining = remaining[num_cells:]


def _partition_join_inputs(
    queries: DataFrame,
    data: DataFrame,
    groups_df: DataFrame,
    routes_df: DataFrame,
    block_size: int,
) -> tuple[DataFrame, DataFrame]:
    """Key both sides of the join by ``group``, query ``slice`` and data ``block``."""
    candidates_df = data.join(broadcast(routes_df), "cell").filter(
        col("distance") >= col("least")
    )
    block_counts_df = candidates_df.groupBy("group").agg(
        ceil(F.count("*") / block_size).alias("blocks")
    )

    def salt_and_replicate(
        df: DataFrame, salt_column: str, replica_column: str
    ) -> DataFrame:
        df = df.join(broadcast(block_counts_df), "group")
        df = df.withColumn(
            salt_column, pmod(xxhash64("vec_id"), col(f"{salt_column}s"))
        )
        df = df.withColumn(
            replica_column, explode(sequence(lit(0), col(f"{replica_column}s") - 1))
        )
        output_columns = ("group", "slice", "block", "vec_id", "embedding")
        return df.select(*(col(name).alias(name) for name in output_columns))

    grouped_queries_df = queries.join(broadcast(groups_df), "cell")
    return salt_and_replicate(grouped_queries_df, "slice", "block"), salt_and_replicate(
        candidates_df, "block", "slice"
    )


def _find_block_top_k(
    queries: pa.Table, data: pa.Table, k: int, skip_same_id: bool
) -> pa.Table:
    """Return the top ``k`` candidates in a data block for each query in a slice."""
    data = data.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    data_ids = data["vec_id"].to_numpy()
    query_matrix = column_to_matrix(queries["embedding"])
    data_matrix = column_to_matrix(data["embedding"])
    effective_k = min(k + skip_same_id, len(data_ids))
    batch_results = [(query_ids[:0], data_ids[:0], data_matrix.ravel()[:0])]
    batch_size = _SCORES_PER_BATCH // max(len(data_ids), 1) + 1
    for start in range(0, len(query_ids) if effective_k else 0, batch_size):
        scores = _inner_products(query_matrix[start : start + batch_size], data_matrix)
        cutoff = np.partition(scores, -effective_k, axis=1)[:, [-effective_k]]
        above_cutoff = scores > cutoff
        at_cutoff = scores == cutoff
        remaining_slots = effective_k - above_cutoff.sum(axis=1, keepdims=True)
        row, column = np.nonzero(
            above_cutoff | at_cutoff & (at_cutoff.cumsum(axis=1) <= remaining_slots)
        )
        batch_results.append(
            (query_ids[start + row], data_ids[column], scores[row, column])
        )
    query_id, vec_id, score = map(np.concatenate, zip(*batch_results))
    top_k = pa.table({"query_id": query_id, "vec_id": vec_id, "score": score})
    return top_k.filter(query_id != vec_id) if skip_same_id else top_k


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products, using the faster float64 path for integers when it is exact."""
    score_bound = float(np.abs(left).max()) * float(np.abs(right).max()) * left.shape[1]
    if score_bound >= 2.0**53:
        return left @ right.T
    return (left.astype(np.float64) @ right.T.astype(np.float64)).astype(left.dtype)
