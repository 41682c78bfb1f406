"""Encoder protocols and their default implementations.

The default encoders need no trained weights, so every job can be run and tested anywhere, but their embeddings
carry no semantic information. See :mod:`trendspark.encoders.pretrained` for pretrained models.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np

MAX_TOKENS = 512
_GRID_SIZE = 4


class TitleEncoder(Protocol):
    """Title encoder, pickled to the executors. Models save ``name`` to reject embeddings from other encoders."""

    name: str
    width: int

    def encode(self, titles: Sequence[str]) -> np.ndarray:
        """Return one embedding of length ``width`` per cleaned, non-empty title."""


class ImageEncoder(Protocol):
    """Image encoder, pickled to the executors. Models save ``name`` to reject embeddings from other encoders."""

    name: str
    width: int

    def encode(self, images: Sequence[np.ndarray]) -> np.ndarray:
        """Return one embedding of length ``width`` per image, given as an H x W x 3 array of RGB bytes."""


class HashedWordEncoder:
    """Encode a title as the mean of the SHA-256 digests of its first 512 words, with bytes scaled to [0, 1]."""

    name = "hashed-words"
    width = 32

    def encode(self, titles: Sequence[str]) -> np.ndarray:
        tokens = [title.encode().split(b" ")[:MAX_TOKENS] for title in titles]
        counts = np.array([len(words) for words in tokens])
        digests = b"".join(
            [hashlib.sha256(word).digest() for words in tokens for word in words]
        )
        token_vectors = np.frombuffer(digests, np.uint8).reshape(-1, self.width)
        sums = np.add.reduceat(token_vectors, counts.cumsum() - counts, dtype=np.int32)
        return sums / (255.0 * counts[:, None])


class ColourGridEncoder:
    """Encode an image as the mean RGB values of each cell in a 4 x 4 grid, scaled to [0, 1]. Empty cells are 0."""

    name = "colour-grid"
    width = _GRID_SIZE * _GRID_SIZE * 3

    def encode(self, images: Sequence[np.ndarray]) -> np.ndarray:
        embeddings = np.empty((len(images), self.width))
        indices_by_shape = defaultdict(list)
        for index, image in enumerate(images):
            indices_by_shape[image.shape].append(index)
        for indices in indices_by_shape.values():
            row_sums, heights = self._band_sums(
                np.stack([images[index] for index in indices]), axis=1
            )
            cell_sums, widths = self._band_sums(row_sums, axis=2)
            pixel_counts = np.maximum(np.outer(heights, widths), 1)[..., None]
            embeddings[indices] = (cell_sums / (255.0 * pixel_counts)).reshape(
                len(indices), -1
            )
        return embeddings

    @staticmethod
    def _band_sums(values: np.ndarray, axis: int) -> tuple[np.ndarray, np.ndarray]:
        length = values.shape[axis]
        sizes = np.bincount(
            np.arange(length) * _GRID_SIZE // length, minlength=_GRID_SIZE
        )
        bands = np.split(values, sizes.cumsum()[:-1], axis=axis)
        return (
            np.stack(
                [band.sum(axis=axis, dtype=np.int64) for band in bands], axis=axis
            ),
            sizes,
        )


@dataclass(frozen=True)
class Encoders:
    """The title and image encoders for a job. Training and scoring must use the same pair."""

    title: TitleEncoder = HashedWordEncoder()
    image: ImageEncoder = ColourGridEncoder()


SIMPLE_ENCODERS = Encoders()
