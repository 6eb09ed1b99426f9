"""Test helpers for building small synthetic corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

# Names that the operators use for their own intermediate and result columns.
CONFLICTING_COLUMNS = (
    "shard block size count copies spans kept score rank key row root node bucket length n id"
    " class_id target weight payload chunk cell"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "\x00\x00 \x00",
    "É é ß 😀\x0bA\x1cb",
    "<|endoftext|>",
]


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    """Generate random text with skewed word frequencies and occasional punctuation."""
    word_ids = (int(vocab_size ** rng.random()) for _ in range(num_words))
    words = (
        "".join("aeioubdklm"[int(digit)] for digit in str(7 * n)) for n in word_ids
    )
    return " ".join(word + rng.choice([""] * 14 + [",", "."]) for word in words)


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a (doc_id, text) DataFrame with extra columns to expose name collisions."""
    schema = "doc_id long, text string"
    return with_conflicting_columns(
        make_df(spark, list(rows), schema).repartition(partitions)
    )


def embeddings(
    spark: SparkSession, rows: Iterable[tuple], dtype: str = "float"
) -> DataFrame:
    schema = f"vec_id long, embedding array<{dtype}>, label int"
    return with_conflicting_columns(make_df(spark, list(rows), schema).repartition(3))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def sql_rows(sql: str, **tables: pa.Table) -> list[tuple]:
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(sql).fetchall()


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
