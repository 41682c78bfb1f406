"""Exact token counts using a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame

from trendspark.errors import MissingInputError
from trendspark.llm.arrays import to_binary_array, lengths_to_offsets
from trendspark.llm.tasks import annotate

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# GPT-2 style pre-tokenization pattern, applied before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BATCH_BYTES = 5 << 20

_RESULT_SCHEMA = pa.schema({"n_tokens": pa.int64()})


def count_tokens(docs: DataFrame, vocabulary_file: str | None = None) -> DataFrame:
    """Add or replace the ``n_tokens`` column. Null and empty texts have zero tokens.

    ``vocabulary_file`` is a tiktoken rank file. It defaults to ``DEFAULT_VOCABULARY`` in the directory given by the
    ``TOKENIZER_DIR`` environment variable. It is read on the driver and broadcast, so executors need no local copy.
    """
    path = Path(
        vocabulary_file or Path(os.environ.get("TOKENIZER_DIR", ""), DEFAULT_VOCABULARY)
    )
    if not path.is_file():
        raise MissingInputError(
            f"There is no vocabulary at {path}; pass its path or set TOKENIZER_DIR"
        )
    counter = docs.sparkSession.sparkContext.broadcast(TokenCounter(path.read_bytes()))
    return annotate(
        docs,
        lambda texts: {"n_tokens": counter.value.count(texts)},
        _RESULT_SCHEMA,
        portion_bytes=BATCH_BYTES,
    )


class TokenCounter:
    """Counts tokens in a batch of texts, encoding each distinct word only once."""

    def __init__(self, rank_file: bytes):
        self._rank_file = rank_file

    def __reduce__(self) -> tuple:
        return type(self), (self._rank_file,)

    def count(self, texts: list[bytes]) -> np.ndarray:
        """Return the token count of each text.

        Texts are split before each space that follows a visible ASCII character, since no token crosses that boundary.
        Interior words keep these boundaries when concatenated, so one call encodes them all. Only the first and last
        word of each text are encoded individually.
        """
        data = b"".join(texts)
        byte_values = np.frombuffer(data, np.uint8)
        text_bounds = lengths_to_offsets(
            np.fromiter(map(len, texts), np.int64, len(texts))
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (
            (byte_values[1:] == ord(" "))
            & (byte_values[:-1] > ord(" "))
            & (byte_values[:-1] < 127)
        )
        is_boundary[text_bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_bounds)
        text_word_bounds = word_bounds.searchsorted(text_bounds)
        is_interior = np.ones(len(words) + 1, bool)
        is_interior[text_word_bounds], is_interior[text_word_bounds - 1] = False, False
        is_interior = is_interior[:-1]

        token_counts = np.zeros(len(words), np.int64)
        token_counts[~is_interior] = [
            len(self._encode(word)) for word in words.filter(~is_interior).to_pylist()
        ]
        dict_encoded = pc.dictionary_encode(words.filter(is_interior))
        token_counts[is_interior] = self._count_each(dict_encoded.dictionary)[
            dict_encoded.indices.to_numpy()
        ]
        return np.diff(lengths_to_offsets(token_counts)[text_word_bounds])

    def _count_each(self, words: pa.Array) -> np.ndarray:
        word_bounds = lengths_to_offsets(pc.binary_length(words).to_numpy())
        token_bounds = lengths_to_offsets(
            self._token_bytes[
                self._encode(b"".join(words.to_numpy(zero_copy_only=False)))
            ]
        )
        if token_bounds[-1] != word_bounds[-1]:
            # Replacing invalid UTF-8 shifted the byte offsets, so fall back to encoding each word separately.
            return np.array([len(self._encode(word)) for word in words.to_pylist()])
        return np.diff(token_bounds.searchsorted(word_bounds))

    def _encode(self, text: bytes) -> list[int]:
        return self._encoding.encode_ordinary(text.decode(errors="replace"))

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self._rank_file.splitlines())
        }

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "counter",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        return np.bincount(
            list(self._ranks.values()), list(map(len, self._ranks))
        ).astype(np.int64)
