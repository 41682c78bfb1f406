"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction, and a unit vector passes it if their inner product exceeds the cap threshold. Similar vectors
are far more likely to share a filter than dissimilar ones. Each direction concatenates one random codeword per block of
coordinates, so a few small matrices represent millions of directions, and the filters a vector passes can be
list-decoded without an exhaustive search. Each repetition applies a different random rotation to the same code.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np

from trendspark.llm.arrays import mix64, get_segment_ids, concat_ranges

MIN_WIDTH = 64
# Up to this width, multiplying by the rotation matrix is faster than applying the Hartley transforms.
MAX_MATRIX_WIDTH = 160
MAX_WORDS_PER_BLOCK = 1024
FILTERS_PER_REPETITION = 3
CALIBRATION_PAIRS = 2000
CALIBRATED_COSINES = 7


@dataclass(frozen=True)
class CapFilters:
    """A family of spherical-cap filters defined by a product code.

    ``words`` is the codebook for the unit directions, indexed by block, coordinate and codeword. ``repetitions`` holds
    the number of repetitions required at each similarity in ``cosines``, which is sorted in ascending order.
    """

    words: np.ndarray
    cap: float
    seed: int
    cosines: tuple[float, ...] = ()
    repetitions: tuple[int, ...] = ()

    def passed(
        self, vectors: np.ndarray, cosines: np.ndarray | float = 1.0
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per repetition, the row index and filter hash for every filter that each unit vector passes.

        Vectors whose neighbours may have lower ``cosines`` than the design threshold get more repetitions.
        """
        required_repetitions = np.broadcast_to(
            np.interp(cosines, self.cosines, self.repetitions).round(), len(vectors)
        )
        for repetition in range(int(required_repetitions.max())):
            active_rows = np.flatnonzero(required_repetitions > repetition)
            row, direction, _ = self.decode(
                self._rotate(vectors[active_rows], repetition)
            )
            yield active_rows[row], mix64(mix64(direction) + np.uint64(repetition))

    def decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, direction and inner product of every vector-direction pair that exceeds the cap.

        A codeword's deficit is the gap between its inner product and the maximum in its block. A direction exceeds the
        cap if its total deficit is within the slack of the best direction, so prefixes beyond that slack are pruned.
        """
        products = self._products(vectors)
        max_products = products.max(axis=2)
        slack = max_products.sum(axis=0) - self.cap
        row = np.flatnonzero(slack >= 0)
        direction = np.zeros(len(row), np.int64)
        remaining_slack = slack[row]
        for block, block_max in zip(products, max_products):
            codeword_row, codeword = np.divmod(
                np.flatnonzero(block >= (block_max - slack)[:, None]), block.shape[1]
            )
            deficit = block_max[codeword_row] - block[codeword_row, codeword]
            # Deficits and slack are below 4, so this sorts by row, then deficit. Eligible codewords lead each row.
            sort_keys = 4.0 * codeword_row + deficit
            order = sort_keys.argsort()
            row_starts = codeword_row.searchsorted(row)
            eligible_counts = (
                sort_keys[order].searchsorted(4.0 * row + remaining_slack, "right")
                - row_starts
            )
            prefix_idx = get_segment_ids(eligible_counts)
            choice_idx = order[concat_ranges(row_starts, eligible_counts)]
            direction = direction[prefix_idx] * block.shape[1] + codeword[choice_idx]
            row = row[prefix_idx]
            remaining_slack = remaining_slack[prefix_idx] - deficit[choice_idx]
        return row, direction, remaining_slack + self.cap

    def _products(self, vectors: np.ndarray) -> np.ndarray:
        num_blocks, width, _ = self.words.shape
        return (
            vectors.astype(np.float32)
            .reshape(len(vectors), num_blocks, width)
            .swapaxes(0, 1)
            @ self.words
        )

    def _rotate(self, vectors: np.ndarray, repetition: int) -> np.ndarray:
        """Zero-pad the vectors to the code width and apply the rotation for this repetition."""
        width = self.words.shape[0] * self.words.shape[1]
        vectors = vectors.astype(np.float32)
        if width <= MAX_MATRIX_WIDTH:
            return (
                vectors
                @ _build_rotation_matrix(width, self.seed, repetition)[
                    : vectors.shape[1]
                ]
            )
        return _rotated(
            np.pad(vectors, ((0, 0), (0, width - vectors.shape[1]))),
            self.seed,
            repetition,
        )


def _rotated(vectors: np.ndarray, *seed: int) -> np.ndarray:
    """Apply three rounds of random sign flips and the Hartley transform. Angles are preserved."""
    for signs in np.random.default_rng(seed).choice(
        np.float32([-1, 1]), (3, vectors.shape[1])
    ):
        spectrum = np.fft.fft(vectors * signs, norm="ortho")
        vectors = spectrum.real - spectrum.imag
    return vectors


@lru_cache(maxsize=512)
def _build_rotation_matrix(width: int, *seed: int) -> np.ndarray:
    return _rotated(np.eye(width, dtype=np.float32), *seed)


@lru_cache(maxsize=8)
def design_filters(
    width: int,
    directions: int,
    cosine: float,
    recall: float,
    seed: int,
    down_to: float = 1.0,
) -> CapFilters:
    """Build a code with at least ``directions`` filters, calibrated on random pairs with similarity exactly ``cosine``.

    The cap is set so that a vector passes a few filters per repetition, and the repetition count so that such a pair
    shares a filter with probability ``recall``. Random rotations make this hold for any pair at that angle, regardless
    of the data distribution. Repetition counts are also calibrated for similarities as low as ``down_to``.
    """
    rng = np.random.default_rng(seed)
    num_blocks = max(2, math.ceil(math.log(directions, MAX_WORDS_PER_BLOCK)))
    codebook = rng.normal(
        size=(
            num_blocks,
            -(-max(width, MIN_WIDTH) // num_blocks),
            math.ceil(directions ** (1 / num_blocks)),
        )
    )
    codebook /= np.linalg.norm(codebook, axis=1, keepdims=True) * math.sqrt(num_blocks)
    filters = CapFilters(codebook.astype(np.float32), 0.0, seed)

    samples, orthogonal = rng.standard_normal(
        (2, CALIBRATION_PAIRS, num_blocks * codebook.shape[1]), np.float32
    )
    samples /= np.linalg.norm(samples, axis=1, keepdims=True)
    orthogonal -= samples * (orthogonal * samples).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)

    initial_cap = float(
        np.quantile(filters._products(samples).max(axis=2).sum(axis=0), 0.3)
    )
    top_products = np.sort(replace(filters, cap=initial_cap).decode(samples)[2])[
        -FILTERS_PER_REPETITION * CALIBRATION_PAIRS :
    ]
    filters = replace(filters, cap=round(float(top_products[0]), 3))

    def get_filter_keys(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        row, direction, _ = filters.decode(vectors)
        return row, mix64(direction) + row.astype(np.uint64)

    def estimate_repetitions(similarity: float) -> int:
        row, keys = get_filter_keys(
            similarity * samples + math.sqrt(1 - similarity**2) * orthogonal
        )
        collision_prob = max(len(np.unique(row[np.isin(keys, sample_keys)])), 1) / (
            CALIBRATION_PAIRS + 1
        )
        return math.ceil(math.log(1 - recall) / math.log(1 - collision_prob))

    _, sample_keys = get_filter_keys(samples)
    cosines = tuple(
        np.unique(
            np.linspace(min(down_to, cosine), cosine, CALIBRATED_COSINES)
        ).tolist()
    )
    return replace(
        filters, cosines=cosines, repetitions=tuple(map(estimate_repetitions, cosines))
    )
