"""Tests for the corpus pipeline, per stage on synthetic cases and end to end."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from starloom.llm.frames import settle
from starloom.llm.tokenizer import Tokenizer
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import make_df, collect_rows

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def run_stages(spark, data_dir, rows, trusted_ids) -> list:
    labels = make_df(
        spark, [(i, 1, 0) for i in trusted_ids], "doc_id long, quality int, toxic int"
    )
    labels.write.parquet(f"{data_dir}/labels.parquet")
    results = [with_conflicting_columns(make_df(spark, rows, DOCUMENTS))]
    for _, stage in corpus_pipeline.STAGES:
        results.append(settle(stage(spark, results[-1], str(data_dir))))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    return results[1:]


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(0)
    texts = {i: generate_text(rng, rng.randrange(150, 300)) for i in range(400)}
    passage = generate_text(rng, 60)
    texts |= {
        400: texts[0],
        401: f"{texts[1]} more",
        2: texts[2] + passage,
        3: passage + texts[3],
    }
    # Deliberately corrupted documents that the quality filter should drop.
    texts |= {
        i: generate_text(rng, 100).upper().replace(" ", "!! ") for i in range(500, 560)
    }
    rows = [(i, text, "en", "ab"[i % 5 == 0], len(text)) for i, text in texts.items()]
    filtered, near_deduped, substring_deduped, mixed, packed = run_stages(
        spark, tmp_path, rows, range(0, 400, 2)
    )

    assert sorted(collect_rows(filtered, "doc_id")) == [(i,) for i in range(402)]
    assert sorted(collect_rows(near_deduped, "doc_id")) == [(i,) for i in range(400)]
    deduped_texts = dict(collect_rows(substring_deduped, "doc_id", "text"))
    assert deduped_texts == {i: texts[i] for i in range(400)} | {
        3: texts[3].removeprefix(passage)
    }
    assert substring_deduped.filter("n_chars != length(text)").isEmpty()
    copies = Counter(doc_id for (doc_id,) in collect_rows(mixed, "doc_id"))
    assert {copies[i] for i in range(0, 400, 5)} == {3}
    assert {copies[i] for i in range(1, 400, 5)} == {0, 1}
    encode = Tokenizer.from_file().encoder()
    token_counts = {
        i: count * len(encode(deduped_texts[i].encode())) for i, count in copies.items()
    }
    assert dict(collect_rows(packed.groupBy("doc_id").sum("n_tokens"))) == token_counts


@pytest.mark.parametrize(
    "name, rows_out",
    [
        ("quality_filter", 10),
        ("near_dedup", 6),
        ("substring_dedup", 8),
        ("source_mix", 8),
        ("packing", 65),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, sample_dir, name, rows_out):
    texts = enumerate([*EDGE_CASE_TEXTS, "long " * 200_000], 1)
    rows = [(-i, text, None, None, None) for i, text in texts]
    docs = with_conflicting_columns(
        make_df(spark, [*rows, *rows, (None, None, None, None, None)], DOCUMENTS)
    )
    assert (
        len(dict(corpus_pipeline.STAGES)[name](spark, docs, sample_dir).collect())
        == rows_out
    )


def test_handles_empty_input(spark, tmp_path):
    assert all(result.isEmpty() for result in run_stages(spark, tmp_path, [], []))


def test_end_to_end_pipeline_packs_sequences_near_capacity(spark, sample_dir):
    packed = corpus_pipeline.run(spark, sample_dir)
    sequences = collect_rows(packed.groupBy("sequence_id", "capacity").sum("n_tokens"))
    assert all(used <= capacity for _, capacity, used in sequences)
    assert sum(used for *_, used in sequences) > 0.97 * sum(
        size for _, size, _ in sequences
    )
