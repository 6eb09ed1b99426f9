"""Encode a corpus as token blocks and assign global word ids from a sharded vocabulary.

A text's *tokens* are its words plus an end-of-text marker. A *block* is a row holding the tokens of
a few megabytes of text, dictionary-encoded against a block-local word list. Only these lists are
joined with the vocabulary, so even the most frequent word costs one entry per block, and the
vocabulary is never broadcast or collected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    listagg,
    lit,
    monotonically_increasing_id,
)

from starloom.llm.arrays import (
    binary_column,
    list_column,
    offsets,
    runs,
    assign_shards,
    stable_argsort,
    whole,
)
from starloom.llm.ngram_trie import CERTAIN, NO_WORD, quantize
from starloom.llm.packets import (
    PACKET_SCHEMA,
    partition_into_packets,
    pack,
    build_packets,
    row_counts,
    unpack,
)
from starloom.llm.words import split_words, text_blocks, text_bytes, word_hashes

# Words are never empty, so the end-of-text marker cannot collide with one.
END = b""
_BLOCK_BYTES = 6 << 20
_BLOCK_SCHEMA = (
    "doc_ids array<long>, learnt array<boolean>, sizes binary, tokens binary, n_learnt long,"
    " words binary, counts binary, n_words long"
)
# Lookup results per block and shard: quantized probabilities in request order.
LOOKUP_RESULT_SCHEMA = "block long, shard long, codes binary"


class TokenBlock(NamedTuple):
    """An unpacked block.

    ``tokens`` indexes into ``word_ids`` and ``counts``; ``learnt`` flags the training texts.
    """

    number: int
    doc_ids: pa.Array
    learnt: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    word_ids: np.ndarray
    counts: np.ndarray

    @property
    def past_end(self) -> int:
        """The sentinel index after the block's last word, which maps to ``NO_WORD``."""
        return len(self.word_ids) - 1


def build_token_blocks(docs: DataFrame, is_training: Column) -> DataFrame:
    """Tokenize texts into blocks. The result must be materialized to keep block ids stable.

    Word counts include only rows where ``is_training`` is true.
    """
    is_training = coalesce(is_training, lit(False)).alias("learnt")
    texts = docs.select(col("doc_id").cast("long"), text_bytes(), is_training)
    return texts.mapInArrow(_tokenize, _BLOCK_SCHEMA).withColumn(
        "block", monotonically_increasing_id()
    )


def count_words(blocks: DataFrame, num_shards: int) -> DataFrame:
    """Return each training ``word`` with its ``shard``, ``count`` and ``word_id``.

    Frequent words get small ids.
    """

    def assign_word_ids(lists: pa.Table) -> pa.Table:
        entries = {
            "word": _split_word_lists(lists).flatten(),
            "count": unpack(lists["payload"], 2)[:, 1],
        }
        words = (
            pa.table(entries)
            .group_by("word", use_threads=False)
            .aggregate([("count", "sum")])
        )
        words = words.filter(pc.greater(words["count_sum"], 0))
        words = words.sort_by([("count_sum", "descending"), ("word", "ascending")])
        shard = np.full(len(words), lists["shard"][0].as_py())
        ids = NO_WORD + 1 + np.arange(len(words)) * num_shards + shard
        return pa.table(
            {
                "shard": shard,
                "word": words["word"],
                "word_id": ids,
                "count": words["count_sum"],
            }
        )

    schema = "shard long, word binary, word_id long, count long"
    return (
        _partition_words(blocks, num_shards)
        .groupBy("shard")
        .applyInArrow(assign_word_ids, schema)
    )


def with_lexicons(
    blocks: DataFrame, vocabulary: DataFrame, num_shards: int
) -> DataFrame:
    """Replace each block's words with their ``word_id`` and ``count`` from the vocabulary."""
    requests = _partition_words(blocks, num_shards).groupBy("shard")
    results = requests.cogroup(vocabulary.groupBy("shard")).applyInArrow(
        _look_up_words, "block long, payload binary"
    )
    lexicons = results.groupBy("block").agg(listagg("payload").alias("lexicon"))
    block_tokens = blocks.select("block", "doc_ids", "learnt", "sizes", "tokens")
    return block_tokens.join(lexicons.hint("merge"), "block")


def look_up_backoffs(
    blocks: DataFrame, vocabulary: DataFrame, num_shards: int
) -> DataFrame:
    """Look up the ``backoff`` of each block's words by id, as ``LOOKUP_RESULT_SCHEMA`` rows."""

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            word_ids, _ = _unpack_lexicon(row)
            requests = partition_into_packets(
                _decode_word_ids(word_ids, num_shards)[1], word_ids
            )
            yield requests.append_column(
                "block", pa.repeat(row["block"][0], len(requests))
            )

    def look_up_codes(requests: pa.Table, words: pa.Table) -> pa.Table:
        codes = np.full(len(words) + 1, CERTAIN, np.uint8)
        ranks, _ = _decode_word_ids(words["word_id"].to_numpy(), num_shards)
        codes[ranks] = quantize(words["backoff"].to_numpy())
        ranks, _ = _decode_word_ids(unpack(requests["payload"]), num_shards)
        results = binary_column(
            codes[ranks], offsets(row_counts(requests["payload"], 1))
        )
        return requests.select(["block", "shard"]).append_column("codes", [results])

    requests = blocks.select("block", "lexicon").mapInArrow(
        build_requests, f"{PACKET_SCHEMA}, block long"
    )
    words = vocabulary.select("shard", "word_id", "backoff")
    return (
        requests.groupBy("shard")
        .cogroup(words.groupBy("shard"))
        .applyInArrow(look_up_codes, LOOKUP_RESULT_SCHEMA)
    )


def restore_word_order(
    codes: np.ndarray, block: TokenBlock, num_shards: int
) -> np.ndarray:
    """Reorder ``look_up_backoffs`` codes from shard order to the block's word order."""
    ordered = np.empty_like(codes)
    ordered[stable_argsort(_decode_word_ids(block.word_ids, num_shards)[1])] = codes
    return ordered


def unpack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[TokenBlock]:
    """Yield a ``TokenBlock`` for each row produced by ``with_lexicons``."""
    for row in _iter_rows(batches):
        yield TokenBlock(
            row["block"][0].as_py(),
            row["doc_ids"].flatten(),
            row["learnt"].flatten().to_numpy(zero_copy_only=False),
            unpack(row["sizes"]),
            unpack(row["tokens"]),
            *_unpack_lexicon(row),
        )


def _unpack_lexicon(row: pa.RecordBatch) -> np.ndarray:
    """Return a block's word ids and counts, each with a trailing ``NO_WORD`` sentinel."""
    entries = unpack(row["lexicon"], 3).T
    lexicon = np.full((2, entries.shape[1] + 1), NO_WORD)
    lexicon[:, entries[0]] = entries[1:]
    return lexicon


def _decode_word_ids(
    word_ids: np.ndarray, num_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode word ids into (rank within shard, shard). ``NO_WORD`` has rank -1."""
    return np.divmod(word_ids - NO_WORD - 1, num_shards)


def _tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in text_blocks(batches, _BLOCK_BYTES):
        words = split_words(texts["text"])
        tokens = np.insert(words.ids, offsets(words.sizes)[1:], len(words.vocabulary))
        is_training = np.repeat(
            texts["learnt"].to_numpy(zero_copy_only=False), words.sizes + 1
        )
        counts = np.bincount(tokens[is_training], minlength=len(words.vocabulary) + 1)
        count_order = stable_argsort(counts.max() - counts)
        local_vocab = pa.concat_arrays([words.vocabulary, pa.array([END])]).take(
            count_order
        )
        yield pa.record_batch(
            {
                "doc_ids": list_column(texts["doc_id"], [len(texts)]),
                "learnt": list_column(texts["learnt"], [len(texts)]),
                "sizes": pack(words.sizes + 1),
                "tokens": pack(stable_argsort(count_order)[tokens]),
                "n_learnt": [counts.sum()],
                "words": _join_words(local_vocab, [len(local_vocab)]),
                "counts": pack(counts[count_order]),
                "n_words": [len(local_vocab)],
            }
        )


def _partition_words(blocks: DataFrame, num_shards: int) -> DataFrame:
    """Hash-partition each block's ``words`` by shard, with a packet of local indices and counts."""

    def shard_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            words = _split_word_lists(row).flatten()
            shard = assign_shards(word_hashes(words), num_shards)
            order = stable_argsort(shard)
            packets = build_packets(
                shard[order], np.column_stack([order, unpack(row["counts"])[order]])
            )
            packets = packets.append_column(
                "words", _join_words(words.take(order), runs(shard[order])[1])
            )
            yield packets.append_column(
                "block", pa.repeat(row["block"][0], len(packets))
            )

    word_lists = blocks.select("block", "words", "counts")
    return word_lists.mapInArrow(
        shard_words, f"{PACKET_SCHEMA}, words binary, block long"
    )


def _look_up_words(lists: pa.Table, vocabulary: pa.Table) -> pa.Table:
    words = _split_word_lists(lists)
    vocab_indices = (
        pc.index_in(words.flatten(), whole(vocabulary["word"])).fill_null(-1).to_numpy()
    )
    entries = np.column_stack(
        [
            unpack(lists["payload"], 2)[:, 0],
            np.append(vocabulary["word_id"].to_numpy(), NO_WORD)[vocab_indices],
            np.append(vocabulary["count"].to_numpy(), 0)[vocab_indices],
        ]
    )
    payloads = pack(entries, words.value_lengths().to_numpy())
    return pa.table({"block": lists["block"], "payload": payloads})


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(index, 1) for batch in batches for index in range(len(batch)))


def _join_words(words: pa.Array, sizes: np.ndarray) -> pa.Array:
    return pc.binary_join(list_column(words, sizes), b" ")


def _split_word_lists(lists: pa.Table | pa.RecordBatch) -> pa.ListArray:
    return pc.split_pattern(whole(lists["words"]), b" ")
