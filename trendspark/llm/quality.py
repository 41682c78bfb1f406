"""A byte-level convolutional network for text quality classification.

Each text is split into overlapping chunks so that every byte sequence of the filter width falls within a chunk. Learned
filters are convolved over each chunk's byte embeddings and max-pooled. A dense layer encodes the pooled activations,
which also lets it detect repetitive text, where few filters activate. The chunk features are averaged over the whole
text, weighted by byte count, to produce a single probability.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from trendspark.llm.arrays import lengths_to_offsets, get_segment_ids, concat_ranges
from trendspark.llm.labelled import LabelledTexts, sigmoid
from trendspark.llm.tasks import Columns, annotate

CHUNK_BYTES, FILTER_WIDTH = 96, 6
EMBEDDING_WIDTH, FILTERS, HIDDEN_UNITS = 8, 32, 16
CHUNKS_PER_PRODUCT = 64

_STRIDE = CHUNK_BYTES - FILTER_WIDTH + 1
_PADDING = b"\xff"
_RESULT_SCHEMA = pa.schema({"quality": pa.float64()})


@dataclass(frozen=True)
class Training:
    """Hyperparameters for Adam training on class-balanced batches, with a few random chunks sampled per text."""

    steps: int = 600
    texts_per_class: int = 16
    chunks_per_text: int = 4
    rate: float = 0.02
    seed: int = 42


class QualityNetwork(NamedTuple):
    """Model weights, about 17 kB in total."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def random(cls, rng: np.random.Generator) -> QualityNetwork:
        def init_layer(fan_in: int, *output_dims: int) -> np.ndarray:
            return rng.normal(0, fan_in**-0.5, (fan_in, *output_dims))

        embedding = rng.normal(0, 0.5, (256, EMBEDDING_WIDTH))
        filters = init_layer(FILTER_WIDTH * EMBEDDING_WIDTH, FILTERS)
        hidden = init_layer(FILTERS, HIDDEN_UNITS)
        weights = (
            embedding,
            filters,
            hidden,
            np.zeros(HIDDEN_UNITS),
            np.zeros(HIDDEN_UNITS),
            np.zeros(1),
        )
        return cls(*(weight.astype(np.float32) for weight in weights))

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        chunks, chunk_weights, bounds = _chunk_texts(texts)
        logits = np.empty(len(chunks))
        for start in range(0, len(chunks), CHUNKS_PER_PRODUCT):
            block = slice(start, start + CHUNKS_PER_PRODUCT)
            logits[block] = (
                self._describe(self._convolve(chunks[block]).max(axis=0)) @ self.output
            )
        return sigmoid(
            np.add.reduceat(logits * chunk_weights, bounds[:-1]) + self.output_bias
        )

    def gradient(self, chunks: np.ndarray, labels: np.ndarray) -> QualityNetwork:
        """Compute the gradient of the mean log loss for ``chunks`` of shape (texts, chunks per text, bytes)."""
        num_texts, chunks_per_text, _ = chunks.shape
        chunks = chunks.reshape(-1, CHUNK_BYTES)
        activations = self._convolve(chunks)
        pooled = activations.max(axis=0)
        chunk_features = self._describe(pooled)
        text_features = chunk_features.reshape(num_texts, chunks_per_text, -1).mean(
            axis=1
        )
        grad_logits = (
            (sigmoid(text_features @ self.output + self.output_bias) - labels)
            / num_texts
        ).astype(text_features.dtype)

        grad_hidden = np.outer(
            np.repeat(grad_logits / chunks_per_text, chunks_per_text), self.output
        ) * (1 - chunk_features**2)
        grad_pooled = grad_hidden @ self.hidden.T
        argmax_windows = activations.argmax(axis=0)[..., None] + np.arange(FILTER_WIDTH)
        window_bytes = chunks[np.arange(len(chunks))[:, None, None], argmax_windows]
        grad_filters = np.einsum(
            "cf,cfk->kf",
            grad_pooled,
            self.embedding[window_bytes].reshape(len(chunks), FILTERS, -1),
        )
        grad_bytes = (grad_pooled[..., None] * self.filters.T).reshape(
            -1, EMBEDDING_WIDTH
        )
        grad_embedding = np.stack(
            [np.bincount(window_bytes.ravel(), column, 256) for column in grad_bytes.T],
            axis=1,
        )
        return QualityNetwork(
            grad_embedding,
            grad_filters,
            pooled.T @ grad_hidden,
            grad_hidden.sum(0),
            grad_logits @ text_features,
            grad_logits.sum(keepdims=True),
        )

    def _convolve(self, chunks: np.ndarray) -> np.ndarray:
        """Return filter activations with shape (positions, chunks, filters)."""
        embedded = self.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
        windows = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, ::EMBEDDING_WIDTH
        ].swapaxes(0, 1)
        return (windows.reshape(-1, len(self.filters)) @ self.filters).reshape(
            _STRIDE, len(chunks), FILTERS
        )

    def _describe(self, pooled: np.ndarray) -> np.ndarray:
        return np.tanh(pooled @ self.hidden + self.hidden_bias)


def fit_quality(sample: LabelledTexts, config: Training = Training()) -> QualityNetwork:
    """Train a network to predict the probability of label 1. If either class is missing, it predicts the prior."""
    rng = np.random.default_rng(config.seed)
    network = QualityNetwork.random(rng)
    if sample.has_both_classes:
        _train(network, sample, config, rng)
    return network._replace(output_bias=network.output_bias + sample.prior_logit)


def score_quality(docs: DataFrame, network: QualityNetwork) -> DataFrame:
    """Add a ``quality`` column with the probability of label 1, computed from the full text alone.

    Null and empty texts are both scored as one chunk of padding. Memory use is at most linear in text length. Duplicate
    rows get equal scores, an existing ``quality`` column is replaced, and empty input produces empty output.
    """

    def score_batch(texts: list[bytes]) -> Columns:
        return {"quality": network.probabilities(texts)}

    return annotate(docs, score_batch, _RESULT_SCHEMA)


def _chunk_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the chunks of all texts, the fraction of its text each chunk covers, and the chunk offsets per text."""
    sizes = np.maximum(np.fromiter(map(len, texts), np.int64, len(texts)), 1)
    counts = -(-sizes // _STRIDE)
    padded_sizes = counts * _STRIDE + FILTER_WIDTH - 1
    data = b"".join(
        text.ljust(size, _PADDING) for text, size in zip(texts, padded_sizes.tolist())
    )
    text_ids = get_segment_ids(counts)
    offsets = concat_ranges(0, counts) * _STRIDE
    chunks = sliding_window_view(np.frombuffer(data, np.uint8), CHUNK_BYTES)[
        lengths_to_offsets(padded_sizes)[text_ids] + offsets
    ]
    return (
        chunks,
        np.minimum(sizes[text_ids] - offsets, _STRIDE) / sizes[text_ids],
        lengths_to_offsets(counts),
    )


def _train(
    network: QualityNetwork,
    sample: LabelledTexts,
    config: Training,
    rng: np.random.Generator,
) -> None:
    chunks, chunk_weights, bounds = _chunk_texts(sample.texts)
    cumulative_weights = np.cumsum(chunk_weights)
    class_indices = [np.flatnonzero(sample.labels == label) for label in (0, 1)]
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in network] for _ in range(2)
    )
    for step in range(1, config.steps + 1):
        text_ids = np.concatenate(
            [rng.choice(indices, config.texts_per_class) for indices in class_indices]
        )[:, None]
        chunk_ids = cumulative_weights.searchsorted(
            text_ids + rng.random((len(text_ids), config.chunks_per_text))
        )
        chunk_ids = chunk_ids.clip(bounds[text_ids], bounds[text_ids + 1] - 1)
        grads = network.gradient(chunks[chunk_ids], sample.labels[text_ids[:, 0]])
        learning_rate = (
            config.rate
            * (1 - (step - 1) / config.steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for weight, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            weight -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
