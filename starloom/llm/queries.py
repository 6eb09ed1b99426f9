"""Run each operator with production parameters on a directory of ``<table>.parquet`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    crc32,
    floor,
    length,
    lit,
    sha2,
    size,
    transform,
)

from starloom.llm.embedding_dedup import find_duplicate_vectors
from starloom.llm.knn_join import top_inner_products
from starloom.llm.language_model import train_and_score
from starloom.llm.main_text import main_text, train_block_classifier
from starloom.llm.mixing import cycling_weights, plan_mix
from starloom.llm.near_dedup import find_duplicate_classes
from starloom.llm.packing import pack_documents
from starloom.llm.quality import train_quality_model
from starloom.llm.substring_dedup import remaining_bytes
from starloom.llm.token_files import read_sequences, write_token_files
from starloom.llm.tokenizer import Tokenizer
from starloom.llm.vectors import is_finite
from starloom.sources.scratch import new_folder, work_folder

QUALITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (1, 2, 3)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def held_out(num_folds: int) -> Column:
    """Return whether ``doc_id`` is in the fold excluded from training; false for a null id."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == 0, lit(False))


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents labelled as good, excluding the 20% holdout."""
    labels = read(spark, data_dir, "labels")
    return labels.filter((col("quality") == 1) & ~held_out(5)).select("doc_id")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on 90% of the documents."""
    docs = read(spark, data_dir, "documents")
    with work_folder(spark) as work_dir:
        model, scores = train_and_score(docs, ~held_out(10), work_dir)
    return scores.select(
        "doc_id",
        held_out(10).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def variable_length_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document into sequences of 512 to 8,192 tokens."""
    return pack_documents(
        read(spark, data_dir, "documents"), Tokenizer.from_file().token_count()
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality model trained on positive labels only."""
    docs = read(spark, data_dir, "documents")
    model = train_quality_model(docs, trusted_documents(spark, data_dir))
    scored = docs.select(
        "doc_id", held_out(5).alias("held_out"), model.score().alias("score")
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.withColumns({"predicted": predicted, "class_prior": lit(model.prior)})


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings that share a label and have a cosine similarity of at least 0.93."""
    return find_duplicate_vectors(read(spark, data_dir, "embeddings"), 0.93)


def packed_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as packed sequences of 2,048 token ids, then read the files back."""
    output_dir = new_folder(spark, "tokens")
    write_token_files(
        read(spark, data_dir, "documents"), output_dir, Tokenizer.from_file()
    )
    return read_sequences(spark, output_dir)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix the same size as the corpus."""
    plan = plan_mix(read(spark, data_dir, "documents"), cycling_weights(SOURCE_WEIGHTS))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read(spark, data_dir, "pages")
    text = main_text("html", train_block_classifier(pages)).alias("text")
    return pages.select("page_id", "url", text).withColumn(
        "n_chars", length("text").cast("long")
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for removing 100-byte substrings that also occur earlier."""
    lengths = transform("spans", lambda span: span["end"] - span["start"])
    return remaining_bytes(read(spark, data_dir, "documents"), 100).select(
        "doc_id",
        "n_bytes",
        aggregate(lengths, lit(0).cast("long"), lambda acc, x: acc + x).alias(
            "n_removed"
        ),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 matches for every 50th embedding, with components quantized to 1/256."""
    quantized = transform("embedding", lambda x: floor(x.cast("double") * 256))
    vectors = read(spark, data_dir, "embeddings").filter(is_finite())
    vectors = vectors.select("vec_id", quantized.alias("embedding"))
    queries = vectors.filter(col("vec_id") % 50 == 0)
    return top_inner_products(queries, vectors, 5, skip_same_id=True)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a similarity of at least 0.8."""
    return find_duplicate_classes(read(spark, data_dir, "documents"))
