"""Anchor window selection and calibration of the number of :mod:`walks` used to hash benchmark items.

Items of similar length form a size class with a fixed window width. Overlapping windows (*anchors*) cover each item
from its first word to its last, so if edits change one window, others can still produce a hash collision. The walks
for a size class depend only on its index and the settings, so they are independent of the other items.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from trendspark.errors import TrendsparkError
from trendspark.llm.arrays import (
    mix64,
    lengths_to_offsets,
    get_segment_ids,
    concat_ranges,
)
from trendspark.llm.walks import RandomWalks

SIZE_CLASS_RATIO = 1.5
# Window width is half the size class's minimum item length, clamped to these bounds and capped at that length.
MIN_WIDTH, MAX_WIDTH = 8, 64
RECALL_TRIALS = 400
MAX_WALKS = 1024

# Each value is the number of words an edit outputs: none, a replacement, or an inserted word plus the original.
_DELETED, _REPLACED, _INSERTED = range(3)


def get_size_class(lengths: np.ndarray) -> np.ndarray:
    return np.floor(np.log(lengths) / np.log(SIZE_CLASS_RATIO)).astype(np.int64)


@dataclass(frozen=True)
class Hasher:
    """Computes hash keys for one size class."""

    walks: RandomWalks

    def item_keys(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple]:
        """Yield batches of (item indices, hash keys) for all anchors of the items at these slices of ``symbols``."""
        item_ids, offsets = _get_anchor_windows(lengths, self.walks.width)
        return self._keys(
            symbols, item_ids, starts[item_ids] + offsets, (starts + lengths)[item_ids]
        )

    def stretch_keys(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple]:
        """Yield batches of (span indices, hash keys) for sliding windows starting at every word of these spans."""
        span_ids = get_segment_ids(lengths)
        return self._keys(
            symbols,
            span_ids,
            concat_ranges(starts, lengths),
            (starts + lengths)[span_ids],
        )

    def _keys(
        self,
        symbols: np.ndarray,
        ids: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> Iterator[tuple]:
        for rows, keys in self.walks.keys(symbols, starts, stops):
            yield ids[rows].repeat(keys.shape[1]), mix64(keys.ravel()).view(np.int64)


@lru_cache(maxsize=256)
def design_hasher(number: int, edit_percent: int, recall: float, seed: int) -> Hasher:
    """Build a hasher for size class ``number`` that meets the target ``recall``.

    Walks are added until the simulated miss rate is at most ``(1 - recall) / 2`` for every edit pattern at the
    ``edit_percent`` limit.
    """
    rng = np.random.default_rng([seed, number])
    min_length = math.ceil(SIZE_CLASS_RATIO**number)
    width = min(min_length, MAX_WIDTH, max(MIN_WIDTH, min_length // 2))
    # Worst-case items have the highest edit ratio and the fewest anchors.
    lengths = range(
        min(min_length, 2 * MAX_WIDTH), math.ceil(SIZE_CLASS_RATIO ** (number + 1))
    )
    length = max(
        lengths[:100], key=lambda length: length * edit_percent // 100 / length
    )
    patterns = _generate_edit_patterns(length, length * edit_percent // 100, rng)
    trials = [
        _generate_trials(positions, edit_types, length, width, rng)
        for positions, edit_types in patterns
    ]
    num_walks = 2
    while num_walks <= MAX_WALKS:
        walks = RandomWalks.random(width, num_walks, rng)
        if all(
            _estimate_miss_rate(walks, *pattern) <= (1 - recall) / 2
            for pattern in trials
        ):
            return Hasher(walks)
        num_walks += (num_walks + 2) // 3
    raise TrendsparkError(
        f"{MAX_WALKS} walks do not reach the recall for items of {length} words"
    )


def _get_anchor_windows(
    lengths: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the item indices and start offsets of evenly spaced windows that overlap by at least half."""
    steps = -((width - lengths) // max(1, width // 2))
    item_ids = get_segment_ids(steps + 1)
    return (
        item_ids,
        concat_ranges(0, steps + 1)
        * (lengths - width)[item_ids]
        // np.maximum(steps, 1)[item_ids],
    )


def _generate_edit_patterns(
    length: int, num_edits: int, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray | int]]:
    """Yield (positions, edit types) for random, evenly spaced, prefix, suffix and randomly placed block edits."""
    shape = (RECALL_TRIALS, num_edits)
    consecutive = np.arange(num_edits)[None]
    yield rng.random((RECALL_TRIALS, length)).argsort()[:, :num_edits], rng.integers(
        3, size=shape
    )
    evenly_spaced = (
        consecutive * length + rng.integers(length, size=(RECALL_TRIALS, 1))
    ) // max(num_edits, 1)
    block = consecutive + rng.integers(length - num_edits + 1, size=(RECALL_TRIALS, 1))
    for positions in (
        evenly_spaced,
        consecutive,
        consecutive + length - num_edits,
        block,
    ):
        for edit_type in (_DELETED, _REPLACED, _INSERTED):
            yield positions, edit_type


def _generate_trials(
    positions: np.ndarray,
    edit_types: np.ndarray | int,
    length: int,
    width: int,
    rng: np.random.Generator,
) -> tuple:
    """Generate random items with their anchors, and edited copies with one window aligned to each anchor's start."""
    items = rng.integers(1 << 62, size=(RECALL_TRIALS, length))
    rows = np.arange(RECALL_TRIALS)[:, None]
    repeats = np.ones(items.shape, np.int64)
    is_edited = np.zeros(items.shape, bool)
    repeats[rows, positions], is_edited[rows, positions] = edit_types, True
    copies = items.repeat(repeats.ravel())
    copy_offsets = lengths_to_offsets(repeats.ravel())
    copies[copy_offsets[:-1][(is_edited & (repeats > 0)).ravel()]] ^= 1
    item_ids, offsets = _get_anchor_windows(np.full(RECALL_TRIALS, length), width)
    starts = item_ids * length + offsets
    stops = (item_ids + 1) * length
    return (items.ravel(), starts, stops), (
        copies,
        copy_offsets[starts],
        copy_offsets[stops],
    )


def _estimate_miss_rate(walks: RandomWalks, *windows: tuple) -> float:
    original_keys, copy_keys = (
        np.concatenate([keys for _, keys in walks.keys(*args)]) for args in windows
    )
    return (
        1 - (original_keys == copy_keys).reshape(RECALL_TRIALS, -1).any(axis=1).mean()
    )
