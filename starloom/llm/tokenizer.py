"""Byte-level BPE tokenizer loaded from a file of merge ranks."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from starloom.llm.words import text_bytes

# GPT-2 pre-tokenization pattern. The non-capturing group does not affect matches, but lets the
# regex engine evaluate its alternatives as one automaton instead of backtracking through them.
SPLIT_PATTERN = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)
DEFAULT_FILE = "byte_bpe_50k.tiktoken"
# The regex engine fails on runs of about a million characters.
_CHARACTERS_PER_CALL = 200_000


@dataclass(frozen=True)
class Tokenizer:
    """A BPE vocabulary that is serialized with tasks, so executors need no access to its file."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_file(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> Tokenizer:
        """Load a ``.tiktoken`` file, defaulting to ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("name a tokenizer file, or set TOKENIZER_DIR")
        data = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        ).read_bytes()
        pairs = map(bytes.split, data.splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in pairs}, pattern
        )

    @property
    def end_id(self) -> int:
        """The end-of-text (EOT) id appended to each document: the first id after the vocabulary."""
        return len(self.ranks)

    @property
    def dtype(self) -> np.dtype:
        """The token id dtype: uint16 if every id fits, otherwise uint32."""
        return np.dtype("<u2" if self.end_id < 1 << 16 else "<u4")

    def encoder(self) -> Encoder:
        """Build an encoder for this vocabulary. This is expensive, so call it once per task."""
        return Encoder(self)

    def token_count(self, column: str = "text") -> Column:
        """Count the tokens in each text, including the EOT token. Null is treated as empty."""

        @arrow_udf("long")
        def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode = self.encoder()
            for texts in batches:
                yield pa.array(
                    (len(encode(text.as_py())) for text in texts), pa.int64()
                )

        return count_tokens(text_bytes(column))


class Encoder:
    """Encodes UTF-8 bytes as token ids with a trailing EOT id, and decodes them back."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._end = np.array([tokenizer.end_id], tokenizer.dtype)
        self._merges = tiktoken.Encoding(
            "ranks",
            pat_str=tokenizer.pattern,
            mergeable_ranks=tokenizer.ranks,
            special_tokens={},
        )

    def __call__(self, content: bytes) -> np.ndarray:
        chunks = _split_before_spaces(content.decode(errors="replace"))
        ids = [
            self._merges.encode_to_numpy(chunk, disallowed_special=())
            for chunk in chunks
        ]
        return np.concatenate([*ids, self._end]).astype(self._end.dtype)

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode token ids to bytes, skipping EOT ids."""
        return self._merges.decode_bytes(ids[ids != self._end].tolist())


def _split_before_spaces(text: str) -> Iterator[str]:
    """Yield bounded-length chunks, splitting before a space (a token boundary) where possible."""
    start = 0
    while len(text) - start > _CHARACTERS_PER_CALL:
        last_space = text.rfind(" ", start + 1, start + _CHARACTERS_PER_CALL)
        end = last_space if last_space > 0 else start + _CHARACTERS_PER_CALL
        yield text[start:end]
        start = end
    yield text[start:]
