"""Pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
All stages but the last return the ``documents`` schema. See each stage's underlying operator for
how it handles null or duplicate ids, null text and extra columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from starloom.llm.frames import settle
from starloom.llm.mixing import apply_mix, cycling_weights, plan_mix
from starloom.llm.near_dedup import drop_near_duplicates
from starloom.llm.packing import pack_documents
from starloom.llm.quality import filter_by_score, train_quality_model
from starloom.llm.queries import (
    QUALITY_THRESHOLD,
    SOURCE_WEIGHTS,
    read,
    trusted_documents,
)
from starloom.llm.substring_dedup import remove_repeats
from starloom.llm.tokenizer import Tokenizer
from starloom.sources.scratch import work_folder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on trusted documents and filter out low-scoring documents."""
    model = train_quality_model(docs, trusted_documents(spark, sf_dir))
    return filter_by_score(docs, model, QUALITY_THRESHOLD)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the first document in each cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate substrings of 100+ bytes, keeping the first, and recompute ``n_chars``."""
    return remove_repeats(docs).withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Upsampled documents keep their original id."""
    return apply_mix(docs, plan_mix(docs, cycling_weights(SOURCE_WEIGHTS)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents, including upsampled copies, into sequences, with one row per chunk."""
    return pack_documents(docs, Tokenizer.from_file().token_count())


STAGES = [
    ("quality_filter", filter_by_quality),
    ("near_dedup", drop_copies),
    ("substring_dedup", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with work_folder(spark) as work_dir:
        for stage in intermediate_stages:
            docs = settle(stage(spark, docs, sf_dir), work_dir)
        return settle(final_stage(spark, docs, sf_dir))
