"""Vectorized word tokenization for batches of UTF-8 texts."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trendspark.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)


def build_byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


NON_WHITESPACE = build_byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = build_byte_class(rb"[0-9A-Za-z\x80-\xFF]")
ALPHABETIC = build_byte_class(rb"[A-Za-z\x80-\xFF]")

_MIN_BYTES_PER_SLICE = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words in a batch of texts, indexed consecutively across the batch."""

    data: bytes
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: Sequence[bytes], byte_class: bytes, lower: bool = False
    ) -> TokenizedTexts:
        """Tokenize texts into maximal runs of bytes in ``byte_class``. ``lower`` lowercases ASCII letters only.

        ``data`` holds the newline-delimited texts, and ``inside`` is a mask of the bytes that belong to a word. Word
        ``w`` is ``data[starts[w]:ends[w]]``. Text ``t`` begins at byte ``text_starts[t]`` and at word ``bounds[t]``.
        """
        data = b"\n".join([b"", *texts, b"\n" * 8])
        word_mask = np.frombuffer(data.translate(byte_class), bool)
        boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1])
        starts = boundaries[0::2] + 1
        ends = boundaries[1::2] + 1
        text_starts = (
            lengths_to_offsets(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
            + 1
        )
        return cls(
            data.lower() if lower else data,
            word_mask,
            starts,
            ends,
            text_starts,
            starts.searchsorted(text_starts),
        )

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return self.bounds.searchsorted(word_indices, "right") - 1

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        return to_binary_array(
            np.frombuffer(self.data, np.uint8)[self.inside],
            lengths_to_offsets(self.ends - self.starts),
        )

    def ids(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's index in ``vocabulary``, or ``len(vocabulary)`` for out-of-vocabulary words."""
        return (
            pc.index_in(self.strings(), vocabulary)
            .fill_null(len(vocabulary))
            .to_numpy()
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading eight bytes at a time."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            (blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * GOLDEN_GAMMA
        )
        long_words = np.flatnonzero(lengths > 8)
        tail_block_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, tail_block_counts)
        byte_offsets = 8 * concat_ranges(1, tail_block_counts)
        tail_blocks = (
            blocks[self.starts[word_indices] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - byte_offsets, 8)]
        )
        np.add.at(hashes, word_indices, mix64(tail_blocks ^ mix64(byte_offsets)))
        hashes[long_words] = mix64(hashes[long_words])
        return hashes

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Return all words concatenated, each followed by one space, and their offsets in the result."""
        output_mask = self.inside.copy()
        output_mask[self.ends] = True
        output = np.frombuffer(self.data, np.uint8)[output_mask]
        offsets = lengths_to_offsets(self.ends - self.starts + 1)
        output[offsets[1:] - 1] = ord(" ")
        return output.tobytes(), offsets


def slice_to_binary_array(
    data: bytes, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return slices of ``data``, which may overlap, as an Arrow binary array."""
    lengths = ends - starts
    if lengths.sum() > _MIN_BYTES_PER_SLICE * len(starts):
        return pa.array(
            [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
            pa.large_binary(),
        )
    return to_binary_array(
        np.frombuffer(data, np.uint8)[concat_ranges(starts, lengths)],
        lengths_to_offsets(lengths),
    )
