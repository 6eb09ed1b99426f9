"""Train an n-gram language model on a full corpus and score texts with it.

Probabilities are interpolated down to the unigram estimate ``(c + 0.1) / (N + 0.1 * (V + 1))``:

    P(w | h) = discounted_prob(h w) + backoff(h) * P(w | h without its first word)
    discounted_prob(h w) = max(count(h w) - discount, 0) / (count(h) + strength)

where ``backoff(h)`` is the remaining probability mass of context ``h``. The initial context of
each text is the end-of-text token.

The model grows with the corpus, so it is sharded by the first two words of each n-gram. Each shard
is a single file holding an Elias-Fano trie (``ngram_trie``) that tasks memory-map. A token's
*window* is the ``order`` consecutive tokens starting at the previous token. A single traversal of
one shard finds every n-gram that is a prefix of the window. Windows are shuffled to their shards;
the tries are never shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from starloom.llm import ngram_trie
from starloom.llm.arrays import (
    binary_column,
    byte_view,
    run_start_mask,
    distinct_rows,
    splitmix64,
    offsets,
    runs,
    assign_shards,
    sort_key,
    stable_argsort,
)
from starloom.llm.blobs import map_array, write_array
from starloom.llm.frames import settle, shard_count
from starloom.llm.ngram_trie import NO_WORD, PROBABILITIES, TrieLevel, Trie
from starloom.llm.packets import (
    PACKET_SCHEMA,
    partition_into_packets,
    row_counts,
    unpack,
)
from starloom.llm.vocabulary import (
    LOOKUP_RESULT_SCHEMA,
    TokenBlock,
    count_words,
    restore_word_order,
    look_up_backoffs,
    unpack_blocks,
    build_token_blocks,
    with_lexicons,
)
from starloom.llm.words import block_slices
from starloom.sources.files import Files
from starloom.sources.scratch import work_folder

_ADDED_COUNT = 0.1
_ENTRIES_PER_SHARD = 1_000_000
_COMMON_COUNT = _ENTRIES_PER_SHARD // 10
_LOOKUP_BYTES = 8 << 20
_SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class LanguageModel:
    """Model hyperparameters and sizes. The vocabulary and tries are stored in ``folder``."""

    folder: str
    order: int
    discount: float
    strength: float
    tokens: int
    distinct_tokens: int
    word_shards: int
    trie_shards: int

    def trie_file(self, shard: int) -> str:
        """Return the path of a shard's trie file."""
        return f"{self.folder}/trie-{shard:07d}.npy"

    @property
    def vocabulary_folder(self) -> str:
        """Path of the vocabulary table."""
        return f"{self.folder}/vocabulary"


def train_language_model(
    docs: DataFrame,
    folder: str,
    order: int = 3,
    discount: float = 1.0,
    strength: float = 100.0,
) -> LanguageModel:
    """Count all n-grams of ``text`` up to ``order`` and save the model to a new ``folder``.

    N-grams that occur at most ``discount`` times have zero discounted probability and are pruned.
    ``strength`` is the count at which a context gets the same weight as its lower-order context.

    All rows are counted, including duplicates and rows with a null ``doc_id``. A null text is
    treated as empty, i.e. a single end-of-text token. A model trained on no rows assigns
    probability 1 to every text.
    """
    with work_folder(docs.sparkSession) as work:
        return _train(docs, lit(True), folder, order, discount, strength, work)[0]


def train_and_score(
    docs: DataFrame,
    learnt: Column,
    folder: str,
    order: int = 3,
    discount: float = 1.0,
    strength: float = 100.0,
) -> tuple[LanguageModel, DataFrame]:
    """Train a model on the rows where ``learnt`` is true, then score all rows.

    Equivalent to ``train_language_model`` followed by ``score_texts``, but the corpus is read,
    tokenized and joined with the vocabulary only once.
    """
    with work_folder(docs.sparkSession) as work:
        model, blocks = _train(docs, learnt, folder, order, discount, strength, work)
        return model, _score_blocks(blocks, model, work)


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load a model saved by ``train_language_model``, even if its folder has been moved."""
    fs = Files(spark)
    metadata = json.loads(fs.read_text(fs.require(f"{folder}/model.json")))
    return LanguageModel(**metadata | {"folder": fs.qualify(folder)})


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the log10 probability of the full ``text``, and ``base_score`` is the same under
    the unigram model. ``n_known`` counts in-vocabulary tokens. A null text is treated as empty.
    Every row is scored, even if its id is null or duplicated. Other columns are ignored.
    """
    spark = docs.sparkSession
    vocabulary = spark.read.parquet(model.vocabulary_folder).drop("backoff")
    with work_folder(spark) as work:
        with work_folder(spark) as staging_dir:
            blocks = settle(build_token_blocks(docs, lit(True)), staging_dir)
            blocks = settle(with_lexicons(blocks, vocabulary, model.word_shards), work)
        return _score_blocks(blocks, model, work)


def _train(
    docs: DataFrame,
    learnt: Column,
    folder: str,
    order: int,
    discount: float,
    strength: float,
    work: str,
) -> tuple[LanguageModel, DataFrame]:
    """Train and save a model. Return it with all ``docs`` as token blocks stored in ``work``."""
    if order < 2 or discount <= 0 or strength < 0:
        raise ValueError(
            "order must be 2 or more, discount positive and strength not negative"
        )
    spark = docs.sparkSession
    fs = Files(spark)
    folder = fs.create_folder(folder)
    with work_folder(spark) as training_dir:
        with work_folder(spark) as staging_dir:
            blocks = settle(build_token_blocks(docs, learnt), staging_dir)
            n_tokens, n_words = (
                blocks.agg(F.sum("n_learnt"), F.sum("n_words")).fillna(0).first()
            )
            word_shards = shard_count(spark, n_words, _ENTRIES_PER_SHARD)
            words = settle(count_words(blocks, word_shards), training_dir)
            blocks = settle(with_lexicons(blocks, words, word_shards), work)
        trie_shards = shard_count(spark, n_tokens, _ENTRIES_PER_SHARD)
        model = LanguageModel(
            folder,
            order,
            discount,
            strength,
            n_tokens,
            words.count(),
            word_shards,
            trie_shards,
        )
        discounted_sums = settle(
            _write_tries(_count_windows(blocks, model), model), training_dir
        )
        backoff = 1 - coalesce("shared", lit(0.0)) / (F.col("count") + strength)
        vocabulary = words.join(discounted_sums, "word_id", "left").withColumn(
            "backoff", backoff
        )
        vocabulary.drop("shared").write.parquet(model.vocabulary_folder)
    fs.create_text(f"{folder}/model.json", json.dumps(asdict(model)))
    return model, blocks


def _score_blocks(blocks: DataFrame, model: LanguageModel, work: str) -> DataFrame:
    """Score each block from its lookup results. Vocabulary results use negative shard ids."""
    vocabulary = blocks.sparkSession.read.parquet(model.vocabulary_folder)
    backoffs = look_up_backoffs(blocks, vocabulary, model.word_shards)
    backoffs = backoffs.withColumn("shard", F.col("shard") - model.word_shards)
    lookup_results = settle(backoffs.union(_look_up_windows(blocks, model)), work)
    cogrouped = blocks.groupBy("block").cogroup(lookup_results.groupBy("block"))
    return settle(
        cogrouped.applyInArrow(
            lambda row, results: _sum_text_scores(row, results, model), _SCORES
        )
    )


def _count_windows(blocks: DataFrame, model: LanguageModel) -> DataFrame:
    """Return packets of (window, first word count, window count) rows, keyed by trie shard.

    A bigram is no more frequent than its rarer word, so most windows can be sent directly to the
    shard of their leading bigram. Windows that start with two common words could cause skew, so
    they are pre-aggregated by a hash of all their words, and rare ones have their last word pruned.
    """
    width = model.order + 2

    def count_per_block(
        batches: Iterator[pa.RecordBatch], common: bool
    ) -> Iterator[pa.RecordBatch]:
        for block in unpack_blocks(batches):
            is_common = (block.counts > _COMMON_COUNT)[block.tokens]
            is_training = np.repeat(block.learnt, block.sizes)
            selected = np.flatnonzero(
                is_training & ((is_common & np.roll(is_common, 1)) == common)
            )
            windows, counts = distinct_rows(
                [col[selected] for col in _build_windows(block, model.order)]
            )
            word_ids = [block.word_ids[words] for words in windows]
            rows = np.column_stack([*word_ids, block.counts[windows[0]], counts])
            yield partition_into_packets(
                _assign_trie_shards(word_ids if common else word_ids[:2], model), rows
            )

    def merge_and_prune(shard: pa.Table) -> pa.Table:
        rows = _merge_window_counts(unpack(shard["payload"], width))
        rows[rows[:, -1] <= model.discount, model.order - 1] = NO_WORD
        rows = _merge_window_counts(rows)
        return pa.table(
            partition_into_packets(_assign_trie_shards(rows.T[:2], model), rows)
        )

    direct = blocks.mapInArrow(
        lambda batches: count_per_block(batches, False), PACKET_SCHEMA
    )
    common = blocks.mapInArrow(
        lambda batches: count_per_block(batches, True), PACKET_SCHEMA
    )
    return direct.union(
        common.groupBy("shard").applyInArrow(merge_and_prune, PACKET_SCHEMA)
    )


def _merge_window_counts(rows: np.ndarray) -> np.ndarray:
    """Sum the counts of duplicate windows and return the distinct windows in sorted order."""
    key = sort_key(rows.T[:-2])
    sort_order = stable_argsort(key)
    starts, _ = runs(key[sort_order])
    distinct = rows.take(sort_order[starts], axis=0)
    distinct[:, -1] = np.add.reduceat(rows[:, -1].take(sort_order), starts)
    return distinct


def _write_tries(window_counts: DataFrame, model: LanguageModel) -> DataFrame:
    """Write each shard's trie. Return total discounted bigram counts (``shared``) by first word."""

    def write_trie(shard: pa.Table) -> pa.Table:
        levels, discounted_sums = _build_trie_levels(
            unpack(shard["payload"], model.order + 2), model
        )
        write_array(
            model.trie_file(shard["shard"][0].as_py()), ngram_trie.encode(levels)
        )
        return pa.table({"word_id": levels[0].words, "shared": discounted_sums})

    empty_packets = window_counts.sparkSession.range(model.trie_shards).select(
        "id", lit(b"")
    )
    shards = window_counts.union(empty_packets).groupBy("shard")
    discounted_sums = shards.applyInArrow(write_trie, "word_id long, shared double")
    return discounted_sums.groupBy("word_id").agg(F.sum("shared").alias("shared"))


def _build_trie_levels(
    rows: np.ndarray, model: LanguageModel
) -> tuple[list[TrieLevel], np.ndarray]:
    """Return a shard's smoothed trie levels and its total discounted count per first word."""
    rows = rows.take(stable_argsort(sort_key(rows.T[:2])), axis=0)
    rows = _merge_window_counts(_stored(rows, rows[:, 0], 1, model.discount)[0])
    starts, sizes = runs(rows[:, 0])
    totals = rows[starts, -2] + model.strength
    empty = np.zeros(0)
    levels = [TrieLevel(np.array([len(starts)]), rows[starts, 0], empty, empty)]
    discounted_sums = []
    for depth in range(1, model.order):
        context = np.repeat(np.arange(len(sizes)), sizes)
        rows, context, sizes = _stored(rows, context, depth, model.discount)
        starts = offsets(sizes)[:-1]
        counts = np.add.reduceat(rows[:, -1], starts)
        discounted_sums.append(
            np.bincount(context, counts - model.discount, len(totals)).astype(float)
        )
        if depth > 1:
            levels[-1] = levels[-1]._replace(backoffs=1 - discounted_sums[-1] / totals)
        child_counts = np.bincount(context, minlength=len(totals))
        discounted_probs = (counts - model.discount) / totals[context]
        levels.append(
            TrieLevel(child_counts, rows[starts, depth], discounted_probs, empty)
        )
        totals = counts + model.strength
    return levels, discounted_sums[0]


def _stored(
    rows: np.ndarray, context: np.ndarray, depth: int, discount: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Filter sorted rows to those whose n-gram at ``depth`` occurs more than ``discount`` times.

    Also return the context and row count of each retained n-gram.
    """
    starts, sizes = runs(sort_key([context, rows[:, depth]]))
    keep = (np.add.reduceat(rows[:, -1], starts) > discount) & (
        rows[starts, depth] != NO_WORD
    )
    return (
        rows.compress(np.repeat(keep, sizes), axis=0),
        context[starts[keep]],
        sizes[keep],
    )


def _look_up_windows(blocks: DataFrame, model: LanguageModel) -> DataFrame:
    """Look up the trie ``codes`` of the distinct windows for each ``block`` and ``shard``."""

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in unpack_blocks(batches):
            windows, _ = distinct_rows(_build_windows(block, model.order))
            word_ids = [block.word_ids[words] for words in windows]
            requests = partition_into_packets(
                _assign_trie_shards(word_ids[:2], model), np.column_stack(word_ids)
            )
            payload_sizes = np.diff(byte_view(requests["payload"])[1])
            block_ids = np.full(len(requests), block.number)
            # Any task can memory-map any trie, so salt hot shards to spread their lookups.
            n_salts = 1 + payload_sizes // (
                2 * payload_sizes.sum() // model.trie_shards + 1
            )
            requests = requests.append_column(
                "lane", pa.array(splitmix64(block_ids).view(np.int64) % n_salts)
            )
            yield requests.append_column("block", pa.array(block_ids))

    def query_trie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = None
        for batch in batches:
            trie = trie or Trie(map_array(model.trie_file(batch["shard"][0].as_py())))
            for chunk in block_slices(batch["payload"], _LOOKUP_BYTES):
                requests = batch[chunk]
                codes = trie.look_up(unpack(requests["payload"], model.order))
                bounds = (
                    offsets(row_counts(requests["payload"], model.order))
                    * codes.shape[1]
                )
                packed_codes = binary_column(codes.ravel(), bounds)
                yield requests.select(["block", "shard"]).append_column(
                    "codes", packed_codes
                )

    requests = blocks.mapInArrow(
        build_requests, f"{PACKET_SCHEMA}, lane long, block long"
    ).groupBy("shard", "lane")
    return requests.applyInArrow(query_trie, LOOKUP_RESULT_SCHEMA)


def _sum_text_scores(
    row: pa.Table, lookup_results: pa.Table, model: LanguageModel
) -> pa.Table:
    """Interpolate the token probabilities of one block and sum their log10 values per text."""
    (block,) = unpack_blocks(row.to_batches())
    indices = _window_lookup_indices(block, model)
    code_bytes, _ = byte_view(lookup_results.sort_by("shard")["codes"])
    word_codes, trie_codes = np.split(code_bytes, [len(block.word_ids)])
    codes = [column[indices] for column in trie_codes.reshape(indices.max() + 1, -1).T]
    codes.insert(
        0,
        restore_word_order(word_codes, block, model.word_shards)[
            np.roll(block.tokens, 1)
        ],
    )
    counts = block.counts[block.tokens]
    unigram_probs = (counts + _ADDED_COUNT) / (
        model.tokens + _ADDED_COUNT * (model.distinct_tokens + 1)
    )
    probs = unigram_probs.copy()
    for lag, (backoff_codes, prob_codes) in enumerate(zip(codes[::2], codes[1::2])):
        probs_view = probs[lag:]
        probs_view *= PROBABILITIES.take(backoff_codes[: len(probs_view)])
        probs_view += PROBABILITIES.take(prob_codes[: len(probs_view)])
    starts = offsets(block.sizes)[:-1]
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_tokens": block.sizes,
            "n_known": np.add.reduceat(counts > 0, starts, dtype=np.int64),
            "base_score": np.add.reduceat(np.log10(unigram_probs), starts),
            "score": np.add.reduceat(np.log10(np.minimum(probs, 1.0)), starts),
        }
    )


def _build_windows(block: TokenBlock, order: int) -> list[np.ndarray]:
    """Return every token's window as ``order`` columns of block-local word ids."""
    windows = [np.roll(block.tokens, 1), block.tokens]
    for _ in range(2, order):
        windows.append(np.roll(windows[-1], -1))
        windows[-1][offsets(block.sizes)[1:] - 1] = block.past_end
    return windows


def _window_lookup_indices(block: TokenBlock, model: LanguageModel) -> np.ndarray:
    """Return each token's index into the distinct windows, sorted by shard and then by words."""
    windows = _build_windows(block, model.order)
    key = sort_key(
        [
            _assign_trie_shards(
                [block.word_ids[words] for words in windows[:2]], model
            ),
            *windows,
        ]
    )
    sort_order = stable_argsort(key)
    indices = np.empty_like(sort_order)
    indices[sort_order] = np.cumsum(run_start_mask(key[sort_order])) - 1
    return indices


def _assign_trie_shards(
    word_ids: Iterable[np.ndarray], model: LanguageModel
) -> np.ndarray:
    combined = reduce(lambda acc, ids: acc * 0x100000001B3 + ids, word_ids)
    return assign_shards(splitmix64(combined), model.trie_shards)
