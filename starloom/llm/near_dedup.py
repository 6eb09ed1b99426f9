"""Near-duplicate detection using DartMinHash LSH with exact verification.

Two texts are *linked* if the count-weighted Jaccard similarity of their word shingles is at least
the threshold. A *class* is a connected component of the resulting graph.

1. Texts with identical shingles are deduplicated, keeping the smallest id.
2. Texts whose signatures match on a full band share an LSH *bucket*.
3. Each member is compared with its bucket's pivot, the smallest id. This takes linear time and
   connects nearly all members of even a very large group of duplicates.
4. If a bucket still spans multiple classes, its remaining pairs are compared in tiles of bounded
   size. Candidates are never capped, and no step returns more links than it has texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, greatest, lit, struct

from starloom.llm.arrays import (
    binary_column,
    byte_view,
    merge_components,
    matrix_to_column,
    splitmix64,
    offsets,
    segment_ids,
    concat_ranges,
    runs,
    assign_shards,
)
from starloom.llm.dart_minhash import compute_signatures
from starloom.llm.frames import (
    TILE_COLUMNS,
    never_broadcast,
    deduplicate_by_id,
    settle,
    shard_count,
    replicate_to_tiles,
    total,
)
from starloom.llm.packets import PACKET_SCHEMA, partition_into_packets, unpack
from starloom.llm.words import (
    WeightedSets,
    shingle_counts,
    split_words,
    text_blocks,
    text_bytes,
)
from starloom.operators.components import connected_components
from starloom.operators.joins import join_lookup
from starloom.sources.scratch import work_folder

_SHINGLES_PER_SHARD = 1 << 20
_SHINGLES_PER_CHUNK = 1 << 19
_TEXTS_PER_CHUNK = 1 << 10
_SHINGLES_PER_PRODUCT = 1 << 11
_LINKS = "doc_id long, partner long"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity ``s`` shares a bucket with probability ``1 - (1 - s**rows)**bands``. The
    defaults miss 6 in 100,000 pairs at 0.8, and fewer than 1 in a million at 0.85 or above.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    rows: int = 6
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.rows) < 1
        ):
            raise ValueError("threshold must be in (0, 1], and the sizes positive")


def find_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the smallest id in the class) and ``kept`` per document.

    A text shorter than one shingle only matches texts with the same words. Null, empty and blank
    texts form a single class. Rows with a null ``doc_id`` are dropped, and the rest are
    deduplicated by id, keeping the greatest ``text``. Other columns are ignored.
    """
    return _compute_classes(
        deduplicate_by_id(docs.select("doc_id", "text"), "doc_id", "text"), similarity
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the lowest-id document per class from ``find_duplicate_classes``, with all columns."""
    docs = deduplicate_by_id(docs, "doc_id", "text")
    duplicates = never_broadcast(
        _compute_classes(docs, similarity).filter(~col("kept"))
    )
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


def _compute_classes(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    texts = docs.select(col("doc_id").cast("long"), text_bytes())
    with work_folder(docs.sparkSession) as work:
        signatures = settle(_compute_lsh_bands(texts, similarity), work)
        canonical_ids = settle(
            _min_id_per_duplicate_key(signatures, "digest", "node"), work
        )
        nodes = join_lookup(signatures, canonical_ids, ["digest"], "left")
        node = coalesce("node", "doc_id").alias("node")
        nodes = settle(nodes.select("doc_id", node, "bands"), work)
        members = settle(
            _find_shared_buckets(nodes.filter("doc_id = node"), work), work
        )
        bags = settle(
            _build_shingle_bags(
                texts.join(_distinct_doc_ids(members), "doc_id", "left_semi"),
                similarity,
            ),
            work,
        )

        roots = connected_components(
            _find_pivot_links(members, bags, similarity.threshold), work
        )
        non_pivots = members.filter("doc_id != pivot").select("doc_id", "bucket")
        links = _find_remaining_links(
            _with_roots(non_pivots, "doc_id", roots), bags, similarity, work
        )
        if not links.isEmpty():
            roots = connected_components(roots.union(links), work)
        classes = _with_roots(nodes.select("doc_id", "node"), "node", roots)
        is_root = col("doc_id") == col("root")
        return settle(
            classes.select(
                "doc_id", col("root").alias("class_id"), is_root.alias("kept")
            )
        )


def _compute_lsh_bands(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each text's shingle ``digest`` and the LSH bucket for each of its ``bands``."""

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            shingles = shingle_counts(
                split_words(block["text"]), similarity.shingle_words
            )
            signatures = compute_signatures(
                shingles, similarity.bands * similarity.rows, similarity.seed
            )
            bands = (
                splitmix64(signatures)
                .reshape(len(block), similarity.bands, -1)
                .sum(axis=2)
            )
            bags = _encode_bags(shingles).to_numpy(zero_copy_only=False)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "digest": pa.array(map(xxhash.xxh3_128_digest, bags), pa.binary()),
                    "bands": matrix_to_column(bands.view(np.int64)),
                }
            )

    return texts.mapInArrow(hash_texts, "doc_id long, digest binary, bands array<long>")


def _find_shared_buckets(signatures: DataFrame, work: str) -> DataFrame:
    """Return the members of each multi-document ``bucket``, with its smallest id as ``pivot``."""
    members = signatures.select("doc_id", explode("bands").alias("bucket"))
    pivots = settle(_min_id_per_duplicate_key(members, "bucket", "pivot"), work)
    return join_lookup(members, pivots, ["bucket"])


def _min_id_per_duplicate_key(rows: DataFrame, key: str, output_col: str) -> DataFrame:
    """Return the smallest ``doc_id`` for each key that occurs more than once."""
    groups = rows.groupBy(key).agg(
        F.min("doc_id").alias(output_col), count("*").alias("n")
    )
    return groups.filter("n > 1").drop("n")


def _build_shingle_bags(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each text's shingle multiset (``bag``) and shingle count (``size``)."""

    def build_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            bags = _encode_bags(
                shingle_counts(split_words(block["text"]), similarity.shingle_words)
            )
            yield pa.record_batch(
                {"doc_id": block["doc_id"], "bag": bags, "size": _decode_bags(bags)[1]}
            )

    return texts.mapInArrow(build_bags, "doc_id long, bag binary, size long")


def _encode_bags(shingles: WeightedSets) -> pa.Array:
    """Encode each occurrence as a distinct element, reducing weighted Jaccard to set Jaccard."""
    occurrences = concat_ranges(
        splitmix64(shingles.elements).view(np.int64), shingles.weights
    )
    return binary_column(
        occurrences, 8 * offsets(shingles.weights)[offsets(shingles.sizes)]
    )


def _decode_bags(bags: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = byte_view(bags)
    return data.view(np.int64), np.diff(bounds) // 8


def _find_pivot_links(
    members: DataFrame, bags: DataFrame, threshold: float
) -> DataFrame:
    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_linked = np.zeros(len(batch), bool)
            for index, pair in enumerate(zip(batch["bag"], batch["partner_bag"])):
                left, right = (np.frombuffer(bag.as_buffer(), np.int64) for bag in pair)
                overlap = len(np.intersect1d(left, right, assume_unique=True))
                is_linked[index] = (
                    overlap / (len(left) + len(right) - overlap) >= threshold
                )
            yield batch.select(["doc_id", "partner"]).filter(is_linked)

    pairs = members.filter("doc_id != pivot").select(
        "doc_id", col("pivot").alias("partner")
    )
    partner_bags = bags.select(
        col("doc_id").alias("partner"), col("bag").alias("partner_bag")
    )
    candidates = join_lookup(pairs.distinct(), partner_bags, ["partner"]).join(
        bags, "doc_id"
    )
    return candidates.mapInArrow(verify_pairs, _LINKS)


def _find_remaining_links(
    members: DataFrame, bags: DataFrame, similarity: SimilarityConfig, work: str
) -> DataFrame:
    """Find enough links to merge all classes (``root``) that have a linked pair in any bucket."""
    members = _filter_multi_class_buckets(members, work)
    bags = settle(bags.join(_distinct_doc_ids(members), "doc_id", "left_semi"), work)
    candidates = _filter_by_overlap_bound(bags, similarity.threshold)
    members = _filter_multi_class_buckets(
        members.drop("main_root").join(candidates, "doc_id"), work
    )
    load = greatest(col("size") / _SHINGLES_PER_CHUNK, lit(1 / _TEXTS_PER_CHUNK))
    tiles = replicate_to_tiles(
        members, ["bucket"], "doc_id", load, work, col("root") == col("main_root")
    )
    tiles = tiles.join(bags.drop("size"), "doc_id").groupBy("bucket", *TILE_COLUMNS)
    return settle(
        tiles.applyInArrow(lambda t: _link_tile(t, similarity.threshold), _LINKS), work
    )


def _filter_multi_class_buckets(members: DataFrame, work: str) -> DataFrame:
    """Keep members of multi-class buckets, adding each bucket's largest class as ``main_root``."""
    members = settle(members, work)
    buckets = (
        members.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "root"))["root"].alias("main_root"),
            count("*").alias("n"),
        )
    )
    return settle(
        join_lookup(members, buckets.filter("n > 1").drop("n"), ["bucket"]), work
    )


def _filter_by_overlap_bound(bags: DataFrame, threshold: float) -> DataFrame:
    """Return ``doc_id`` and ``size`` of texts with enough shared shingles to reach ``threshold``.

    This upper bound never drops a match, and prunes large buckets that only share boilerplate.
    """
    n_shards = shard_count(bags.sparkSession, total(bags, "size"), _SHINGLES_PER_SHARD)

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            elements, sizes = _decode_bags(block["text"])
            distinct, first_index, counts = np.unique(
                elements, return_index=True, return_counts=True
            )
            owner_ids = np.repeat(block["doc_id"].to_numpy(), sizes)[first_index]
            yield partition_into_packets(
                assign_shards(splitmix64(distinct), n_shards),
                np.column_stack([distinct, counts, owner_ids]),
            )

    def count_unshared(shard: pa.Table) -> pa.Table:
        elements, counts, owner_ids = unpack(shard["payload"], 3).T
        _, inverse, n_blocks = np.unique(
            elements, return_inverse=True, return_counts=True
        )
        doc_ids, unshared = np.unique(
            owner_ids[n_blocks[inverse] * counts == 1], return_counts=True
        )
        return pa.table({"doc_id": doc_ids, "own": unshared})

    packets = bags.select("doc_id", col("bag").alias("text")).mapInArrow(
        partition_shingles, PACKET_SCHEMA
    )
    unshared = packets.groupBy("shard").applyInArrow(
        count_unshared, "doc_id long, own long"
    )
    unshared = unshared.groupBy("doc_id").agg(F.sum("own").alias("own"))
    upper_bound = (col("size") - coalesce("own", lit(0))) / col("size")
    return (
        bags.join(unshared, "doc_id", "left")
        .filter(upper_bound >= threshold)
        .select("doc_id", "size")
    )


def _link_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Compute pairwise similarities in a tile by matrix product and link the connected classes."""
    elements, sizes = _decode_bags(tile["bag"])
    sort_order = np.argsort(elements)
    _, counts = runs(elements[sort_order])
    text_indices = segment_ids(sizes)[sort_order][np.repeat(counts > 1, counts)]
    shingle_indices = segment_ids(counts[counts > 1])
    overlap = np.zeros((len(tile), len(tile)))
    for start, size in zip(*runs(shingle_indices // _SHINGLES_PER_PRODUCT)):
        columns = shingle_indices[start : start + size] % _SHINGLES_PER_PRODUCT
        incidence = np.zeros((len(tile), columns[-1] + 1), np.float32)
        incidence[text_indices[start : start + size], columns] = 1
        overlap += incidence @ incidence.T
    roots, labels = np.unique(tile["root"].to_numpy(), return_inverse=True)
    is_linked = (overlap / (sizes + sizes[:, None] - overlap) >= threshold) & (
        labels < labels[:, None]
    )
    left, right = np.nonzero(is_linked)
    partners = roots[
        merge_components(np.arange(len(roots)), labels[left], labels[right])
    ]
    return pa.table({"doc_id": roots, "partner": partners}).filter(roots != partners)


def _with_roots(rows: DataFrame, id_col: str, roots: DataFrame) -> DataFrame:
    joined = join_lookup(
        rows, roots.withColumnRenamed("node", id_col), [id_col], "left"
    )
    return joined.withColumn("root", coalesce("root", id_col))


def _distinct_doc_ids(members: DataFrame) -> DataFrame:
    return never_broadcast(members.select("doc_id").distinct())
