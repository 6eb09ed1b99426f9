"""Near-duplicate embedding detection using multi-index Hamming tables and cosine verification.

Each ``binary_codes`` table is partitioned into *cells* by label and substring prefix. A vector is
stored in its own cell and probes the cells reached by clearing one prefix bit. The search runs in
two passes: first on the codes alone, then on the few rows that have a neighbour, so only those rows
need their vectors shuffled. Pairs are aggregated within the task that finds them and are never
shuffled. Skewed cells are split into tiles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    bitwise_not,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    log2,
    posexplode,
    sequence,
    size,
    transform,
)

from starloom.llm.arrays import merge_components, matrix_to_column, column_to_matrix
from starloom.llm.binary_codes import (
    BinaryQuantizer,
    fit_quantizer,
    find_neighbour_pairs,
    l2_normalize,
)
from starloom.llm.frames import (
    TILE_COLUMNS,
    bounded_sample,
    deduplicate_by_id,
    settle,
    replicate_to_tiles,
)
from starloom.llm.vectors import is_finite, most_common_dimension
from starloom.operators.components import connected_components
from starloom.operators.joins import join_lookup
from starloom.sources.scratch import work_folder

_CELL_KEY = ["label", "table", "prefix"]
_COMPONENTS_PER_BATCH = 1 << 21


def find_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    *,
    recall: float = 0.995,
    code_bits: int = 256,
    sample_size: int = 8192,
    cell_size: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Link rows with the same ``label`` whose ``embedding`` cosine similarity is >= ``threshold``.

    Returns one row per vector: ``vec_id``, ``n_links`` (number of directly linked vectors),
    ``component_id`` (smallest id in its connected component) and ``kept`` (whether that is its own
    id). No link is below the threshold. About a ``recall`` fraction of pairs at the threshold are
    found, and recall is higher for more similar pairs.

    The quantizer is fitted on at most ``sample_size`` vectors; every vector is indexed. Increasing
    ``code_bits`` makes the tables more selective at the same recall, which helps for large labels.
    Each cell stores about ``cell_size`` vectors.

    A vector gets no links if its label is null, or if it is null, is zero, has a null or non-finite
    component, or does not have the most common dimension. Rows with a null ``vec_id`` are dropped,
    and for duplicate ids the row with the greatest vector is used. Other columns are ignored.
    """
    if (
        not (-1 <= threshold <= 1 and 0 < recall <= 1)
        or min(code_bits, sample_size, cell_size) < 1
    ):
        raise ValueError(
            "threshold must be a cosine, recall a share, and the sizes positive"
        )
    deduped_df = deduplicate_by_id(
        vectors.select("vec_id", "embedding", "label"), "vec_id", "embedding"
    )
    deduped_df = deduped_df.withColumn("vec_id", col("vec_id").cast("long"))
    is_valid_vector = is_finite() & exists("embedding", lambda x: x != 0)
    valid_df = deduped_df.filter(is_valid_vector & isnotnull("label"))
    valid_df = valid_df.filter(size("embedding") == most_common_dimension(valid_df))
    with work_folder(vectors.sparkSession) as work_dir:
        by_embedding = valid_df.groupBy("label", "embedding")
        distinct_df = settle(
            by_embedding.agg(F.min("vec_id").alias("node"), count("*").alias("n")),
            work_dir,
        )
        nodes_df = distinct_df.selectExpr("node", "n - 1 AS links", "node AS root")
        sample = bounded_sample(distinct_df, "node", sample_size, seed).toArrow()[
            "embedding"
        ]
        if len(sample):
            quantizer = fit_quantizer(
                column_to_matrix(sample), code_bits, threshold, recall, seed
            )
            links_df = settle(
                _find_links(distinct_df, quantizer, threshold, cell_size, work_dir),
                work_dir,
            )
            roots_df = connected_components(links_df.select("node", "root"), work_dir)
            nodes_df = nodes_df.union(links_df).unionByName(
                roots_df, allowMissingColumns=True
            )
        aggregations = (F.sum("links").alias("links"), F.min("root").alias("root"))
        nodes_df = nodes_df.groupBy("node").agg(*aggregations)

        duplicate_groups_df = distinct_df.filter("n > 1")
        duplicates_df = join_lookup(
            valid_df, duplicate_groups_df, ["label", "embedding"]
        ).select("vec_id", "node")
        members_df = deduped_df.select("vec_id").join(duplicates_df, "vec_id", "left")
        members_df = settle(
            members_df.withColumn("node", coalesce("node", "vec_id")), work_dir
        )
        component_id = coalesce("root", "vec_id")
        return settle(
            join_lookup(
                members_df, nodes_df.filter("links > 0"), ["node"], "left"
            ).select(
                "vec_id",
                coalesce("links", lit(0)).alias("n_links"),
                component_id.alias("component_id"),
                (component_id == col("vec_id")).alias("kept"),
            )
        )


def _find_links(
    distinct_df: DataFrame,
    quantizer: BinaryQuantizer,
    threshold: float,
    cell_size: int,
    work_dir: str,
) -> DataFrame:
    """Return the ``links`` count and smallest connected node for each linked ``node``, per tile."""

    def group_by_tile(df: DataFrame) -> GroupedData:
        tiles_df = replicate_to_tiles(
            df, _CELL_KEY, "node", lit(0.25 / cell_size), work_dir
        )
        # Input already partitioned by cell would otherwise keep all of a cell's tiles in one task.
        return tiles_df.repartition(*_CELL_KEY, *TILE_COLUMNS).groupBy(
            *_CELL_KEY, *TILE_COLUMNS
        )

    def filter_candidates(tile: pa.Table) -> pa.Table:
        has_neighbour = np.zeros(len(tile), bool)
        for left, right in _find_candidate_pairs(tile, quantizer):
            has_neighbour[left] = has_neighbour[right] = True
        return tile.drop_columns(["chunk", *TILE_COLUMNS]).filter(has_neighbour)

    entries_df = _entries(distinct_df, quantizer, cell_size, work_dir)
    candidates_df = (
        group_by_tile(entries_df)
        .applyInArrow(filter_candidates, entries_df.schema.toNullable())
        .distinct()
    )
    candidates_df = settle(
        candidates_df.join(distinct_df.drop("label"), "node"), work_dir
    )
    schema = "node long, links long, root long"
    return group_by_tile(candidates_df).applyInArrow(
        lambda tile: _rerank(tile, quantizer, threshold), schema
    )


def _entries(
    distinct_df: DataFrame, quantizer: BinaryQuantizer, cell_size: int, work_dir: str
) -> DataFrame:
    """Build an index entry with each node's ``code`` for every cell it is ``stored`` in or probes."""

    @arrow_udf("array<int>")
    def encode(vectors: pa.Array) -> pa.Array:
        return matrix_to_column(
            quantizer.substrings(l2_normalize(column_to_matrix(vectors)))
        )

    required_bits = ceil(log2(greatest(count("*") / cell_size, lit(1)))).cast("int")
    prefix_bits = least(required_bits, lit(quantizer.substring_bits))
    label_bits_df = distinct_df.groupBy("label").agg(prefix_bits.alias("bits"))
    codes_df = settle(
        distinct_df.select("node", "label", encode("embedding").alias("code")), work_dir
    )
    substrings_df = join_lookup(
        codes_df, settle(label_bits_df, work_dir), ["label"]
    ).select("*", posexplode("code").alias("table", "substring"))
    prefix = call_function(
        "shiftright", col("substring"), quantizer.substring_bits - col("bits")
    )
    masks = transform(sequence(lit(0), "bits"), lambda bit: F.pow(2, bit).cast("long"))
    probe_prefixes = array_distinct(
        transform(masks, lambda mask: prefix.bitwiseAND(bitwise_not(mask)))
    )
    entries_df = substrings_df.withColumn("prefix", explode(probe_prefixes))
    return entries_df.select(
        *_CELL_KEY, "node", "code", (col("prefix") == prefix).alias("stored")
    )


def _find_candidate_pairs(
    tile: pa.Table, quantizer: BinaryQuantizer
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the neighbour pairs assigned to this tile. Each pair belongs to exactly one tile."""
    chunk = tile["chunk"].to_numpy()
    is_off_diagonal = tile[TILE_COLUMNS[0]][0] != tile[TILE_COLUMNS[1]][0]
    stored = np.flatnonzero(tile["stored"].to_numpy())
    for left, right in find_neighbour_pairs(
        column_to_matrix(tile["code"]), tile["table"][0].as_py(), stored, quantizer
    ):
        belongs_to_tile = (chunk[left] != chunk[right]) == is_off_diagonal
        yield left[belongs_to_tile], right[belongs_to_tile]


def _rerank(tile: pa.Table, quantizer: BinaryQuantizer, threshold: float) -> pa.Table:
    tile = tile.sort_by("node")
    nodes = tile["node"].to_numpy()
    row_counts = tile["n"].to_numpy()
    unit_vectors = l2_normalize(column_to_matrix(tile["embedding"]))
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for pairs in _find_candidate_pairs(tile, quantizer):
        num_batches = len(pairs[0]) * unit_vectors.shape[1] // _COMPONENTS_PER_BATCH + 1
        for left, right in np.array_split(np.array(pairs), num_batches, axis=1):
            is_match = (
                np.einsum("ij,ij->i", unit_vectors[left], unit_vectors[right])
                >= threshold
            )
            left, right = left[is_match], right[is_match]
            np.add.at(
                link_counts, np.append(left, right), row_counts[np.append(right, left)]
            )
            roots = merge_components(roots, left, right)
    return pa.table({"node": nodes, "links": link_counts, "root": nodes[roots]}).filter(
        link_counts > 0
    )
