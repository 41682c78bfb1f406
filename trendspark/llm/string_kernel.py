"""The gap-weighted subsequence kernel (Lodhi et al., 2002) for sentence spans, and its Nystroem approximation.

Similarity is based on shared four-letter subsequences, each of which may skip up to ``MAX_SKIPPED`` letters. Every
skipped letter multiplies the weight by ``DECAY``, so an insertion weakens a match without eliminating it. Spaces and
punctuation carry no gap penalty. Contiguous character n-grams whose word boundaries also match add to the score, which
lets a classifier distinguish ``loser`` from ``los eros``.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import combinations

import numpy as np

from trendspark.llm.arrays import (
    GOLDEN_GAMMA,
    find_matching_indices,
    mix64,
    lengths_to_offsets,
    get_segment_ids,
    find_run_bounds,
)

SUBSEQUENCE_LENGTH = 4
MAX_SKIPPED = 2
DECAY = 0.7
RUN_LENGTHS, RUN_WEIGHT = (3, 4, 6), 1.0

# Pad each string enough that no subsequence can extend into the next one.
_PADDING = MAX_SKIPPED + 1
_SLOT_BITS = 19
_HASH_MULTIPLIERS = mix64(np.arange(SUBSEQUENCE_LENGTH)) | np.uint64(1)


@dataclass(frozen=True)
class LetterSequences:
    """The lowercased letters of a batch of strings, as code points. String ``s`` starts at ``bounds[s]``; 0 is padding.

    ``breaks`` marks word boundaries: positions preceded by a non-letter in the original text.
    """

    codes: np.ndarray
    breaks: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lines(cls, lines: str) -> LetterSequences:
        """Build one sequence per line. Every line must end with a newline."""
        code_points = np.frombuffer(
            lines.replace("\n", "\n" * _PADDING).lower().encode("utf-32-le"), "<u4"
        )
        valid_idx = np.flatnonzero(_build_letter_or_newline_mask()[code_points])
        codes = code_points[valid_idx]
        padding_idx = np.flatnonzero(codes == ord("\n"))
        codes[padding_idx] = 0
        return cls(
            codes,
            np.diff(valid_idx, prepend=-1) > 1,
            np.append(0, padding_idx[::_PADDING] + _PADDING),
        )

    @property
    def ends(self) -> np.ndarray:
        return self.bounds[1:] - _PADDING

    def spell(self, start: int, end: int) -> str:
        """Decode a span to text, with a space at each word boundary, including any at its edges."""
        letters = zip(self.breaks[start:end].tolist(), self.codes[start:end].tolist())
        return "".join(
            " " * is_boundary + chr(code) for is_boundary, code in letters
        ) + " " * bool(self.breaks[end])

    def runs(self, lengths: Sequence[int]) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each length with the rolling hashes of its n-grams, covering both letters and word boundaries."""
        flagged_codes = 2 * self.codes + self.breaks
        hashes = np.ones(len(self.codes) + 1, np.uint64)
        for length in range(1, max(lengths) + 1):
            hashes = hashes[:-1] * GOLDEN_GAMMA + flagged_codes[length - 1 :]
            if length in lengths:
                yield length, hashes[:-1] * GOLDEN_GAMMA + self.breaks[length:]

    def features(self) -> Iterator[tuple[int, float, np.ndarray]]:
        """Yield the span length, weight and per-position hashes of each n-gram or gapped subsequence pattern."""
        for length, hashes in self.runs(RUN_LENGTHS):
            yield length, RUN_WEIGHT, hashes
        hash_terms = self.codes * _HASH_MULTIPLIERS[:, None]
        for offsets in combinations(
            range(1, SUBSEQUENCE_LENGTH + MAX_SKIPPED), SUBSEQUENCE_LENGTH - 1
        ):
            count = max(len(self.codes) - offsets[-1], 0)
            hashes = hash_terms[0, :count].copy()
            for terms, offset in zip(hash_terms[1:], offsets):
                hashes += terms[offset : offset + count]
            yield offsets[-1] + 1, DECAY ** (
                offsets[-1] + 1 - SUBSEQUENCE_LENGTH
            ), hashes


@cache
def _build_letter_or_newline_mask() -> np.ndarray:
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (unicodedata.category(char)[0] in "LM" or char == "\n" for char in characters),
        bool,
    )


@dataclass(frozen=True)
class KernelSum:
    """A weighted sum of landmark kernels, stored as sorted subsequence hashes with one weight each."""

    subsequences: np.ndarray
    weights: np.ndarray

    def slide(self, letters: LetterSequences, width: int) -> np.ndarray:
        """Score a sliding window of ``width`` letters at each position, truncated at the end of each string.

        Uses prefix sums instead of scoring each window: features ending by its end minus those starting before it.
        """
        size = len(letters.codes)
        start_weights = np.zeros(size)
        end_weights = np.zeros(size)
        for span_length, weight, hashes in letters.features():
            positions, entry_idx = self._find(hashes)
            values = weight * self.weights.take(entry_idx)
            start_weights[positions] += values
            end_weights[positions + span_length - 1] += values
        window_ends = np.minimum(
            np.arange(size) + width, letters.bounds[1:].repeat(np.diff(letters.bounds))
        )
        return end_weights.cumsum()[window_ends - 1] - (
            start_weights.cumsum() - start_weights
        )

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of matches in ``hashes`` and ``subsequences``, using a lookup table on the high bits."""
        is_occupied, first_entries = self._slots
        slots = (hashes >> (64 - _SLOT_BITS)).view(np.int64)
        positions = np.flatnonzero(is_occupied.take(slots))
        entry_idx = first_entries.take(slots.take(positions)).astype(np.int64)
        query_hashes = hashes.take(positions)
        collision_idx = np.flatnonzero(self.subsequences.take(entry_idx) < query_hashes)
        entry_idx[collision_idx] = self.subsequences[:-1].searchsorted(
            query_hashes[collision_idx]
        )
        match_idx = np.flatnonzero(self.subsequences.take(entry_idx) == query_hashes)
        return positions.take(match_idx), entry_idx.take(match_idx)

    @cached_property
    def _slots(self) -> tuple[np.ndarray, np.ndarray]:
        slots, first_idx = np.unique(
            self.subsequences >> (64 - _SLOT_BITS), return_index=True
        )
        is_occupied = np.zeros(1 << _SLOT_BITS, bool)
        first_entries = np.zeros(
            len(is_occupied), np.min_scalar_type(len(self.subsequences))
        )
        is_occupied[slots], first_entries[slots] = True, first_idx
        return is_occupied, first_entries

    def __reduce__(self) -> tuple:
        return type(self), (self.subsequences, self.weights)


class Landmarks:
    """The reference spans that form the basis of the Nystroem approximation."""

    def __init__(self, spans: Sequence[str]):
        self._count = len(spans)
        span_ids, hashes, weights = _features(spans)
        order = np.argsort(hashes, kind="stable")
        self._span = span_ids[order]
        self._subsequence = hashes[order]
        self._weight = weights[order]
        eigenvalues, eigenvectors = np.linalg.eigh(self.kernel(spans))
        self._whitening = eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
            eigenvalues[eigenvalues > 1e-6]
        )

    def kernel(self, spans: Sequence[str]) -> np.ndarray:
        """Return the kernel matrix, with one row per span and one column per landmark."""
        blocks = []
        for start in range(0, len(spans), 64):
            batch = spans[start : start + 64]
            span_ids, hashes, weights = _features(batch)
            query_idx, entry_idx = find_matching_indices(hashes, self._subsequence)
            flat_idx = span_ids[query_idx] * self._count + self._span[entry_idx]
            products = weights[query_idx] * self._weight[entry_idx]
            blocks.append(
                np.bincount(flat_idx, products, len(batch) * self._count).reshape(
                    len(batch), self._count
                )
            )
        return np.concatenate(blocks)

    def embed(self, spans: Sequence[str]) -> np.ndarray:
        """Return Nystroem features. Their dot product approximates the kernel and is exact if either span is a landmark."""
        return self.kernel(spans) @ self._whitening

    def fold(self, coefficients: np.ndarray) -> KernelSum:
        """Build a scorer for ``embed(spans) @ coefficients`` whose cost is independent of the number of landmarks."""
        starts = find_run_bounds(self._subsequence)[:-1]
        weights = (self._whitening @ coefficients)[self._span] * self._weight
        return KernelSum(self._subsequence[starts], np.add.reduceat(weights, starts))


def _features(spans: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the span index, hash and weight of every subsequence occurrence."""
    letters = LetterSequences.of_lines("\n".join([*spans, ""]))
    occurrences = []
    span_ids = get_segment_ids(np.diff(letters.bounds))
    cum_padding = lengths_to_offsets(letters.codes == 0)
    for span_length, weight, hashes in letters.features():
        positions = np.flatnonzero(
            (cum_padding[span_length:] == cum_padding[:-span_length])[: len(hashes)]
        )
        occurrences.append(
            (span_ids[positions], hashes[positions], np.full(len(positions), weight))
        )
    return tuple(map(np.concatenate, zip(*occurrences)))
