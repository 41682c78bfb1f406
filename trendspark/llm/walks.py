"""Locality-sensitive hashing of word sequences under edit distance.

The CGK embedding (Chakraborty, Goldenberg and Koucky, 2016) is a random walk over a sequence: each step emits the
current word, then advances or stays according to a random bit that depends on the step and the word. Two walks
misaligned by an edit drift until they realign and then stay aligned, which maps edit distance to Hamming distance. Each
hash key combines a few sampled positions of the embedding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from trendspark.llm.arrays import mix64

STEPS_PER_WORD = 2
PLACES_PER_KEY = 3
# Each key samples its positions from a band of this many steps, because long walks are only aligned locally.
STEPS_PER_BAND = 24
CELLS_PER_BLOCK = 1 << 20


@dataclass(frozen=True)
class RandomWalks:
    """Independent random walks over ``width`` words.

    ``salts`` has shape (steps, walks) and ``places`` has shape (samples, keys, walks).
    """

    width: int
    salts: np.ndarray
    places: np.ndarray

    @classmethod
    def random(
        cls, width: int, num_walks: int, rng: np.random.Generator
    ) -> RandomWalks:
        num_steps = STEPS_PER_WORD * width
        band_size = min(num_steps, STEPS_PER_BAND)
        num_keys = 2 + num_steps // STEPS_PER_BAND
        stratified_offsets = np.arange(PLACES_PER_KEY)[:, None, None] + rng.random(
            (PLACES_PER_KEY, num_keys, num_walks)
        )
        positions = rng.integers(
            0, num_steps - band_size + 1, (num_keys, num_walks)
        ) + (stratified_offsets * band_size / PLACES_PER_KEY).astype(np.int64)
        return cls(
            width,
            rng.integers(0, 1 << 32, (num_steps, num_walks), np.uint32) | np.uint32(1),
            positions,
        )

    def keys(
        self, symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each block's row slice and hash keys, one row per window. Windows are truncated at ``stops``."""
        num_steps, num_walks = self.salts.shape
        block_size = max(1, CELLS_PER_BLOCK // (num_steps * num_walks))
        for block_start in range(0, len(starts), block_size):
            rows = slice(block_start, block_start + block_size)
            sampled = self.embed(symbols, starts[rows], stops[rows])[
                self.places, np.arange(num_walks)
            ]
            multipliers = mix64(np.arange(self.places.size)).reshape(
                self.places.shape
            ) | np.uint64(1)
            yield rows, (sampled * multipliers[..., None]).sum(axis=0).reshape(
                -1, sampled.shape[-1]
            ).T

    def embed(
        self, symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Return 32-bit codes with shape (steps, walks, windows). Walks read padding past the end of a window."""
        num_steps, num_walks = self.salts.shape
        positions = starts[:, None] + np.arange(num_steps)
        in_window = positions < np.minimum(starts + self.width, stops)[:, None]
        windows = (
            mix64(np.where(in_window, symbols.take(positions, mode="clip"), -1))
            .astype(np.uint32)
            .ravel()
        )
        pointers = np.tile(np.arange(len(starts)) * num_steps, (num_walks, 1))
        embeddings = np.empty((num_steps, num_walks, len(starts)), np.uint32)
        for step in range(num_steps):
            embeddings[step] = windows[pointers]
            pointers += (embeddings[step] * self.salts[step, :, None]) >> np.uint32(31)
        return embeddings
