"""Encoders that run a user-supplied pretrained transformer, exported to ONNX, inside Spark tasks.

Model files are read from shared storage. Each Python worker loads them once and caches them across tasks, so only
their URIs are serialized with a query. Requires ``onnxruntime`` and, for titles, ``tokenizers`` on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from trendspark.encoders.base import MAX_TOKENS
from trendspark.functions.vectors import validate_pooling_strategy
from trendspark.sources.locations import read_in_task


@lru_cache(maxsize=4)
def _network(uri: str, providers: tuple[str, ...]):
    import onnxruntime

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1  # Spark already runs one task per core.
    return onnxruntime.InferenceSession(
        read_in_task(uri), options, providers=list(providers)
    )


@lru_cache(maxsize=4)
def _tokenizer(uri: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(read_in_task(uri).decode())
    tokenizer.no_padding()
    tokenizer.enable_truncation(MAX_TOKENS)
    return tokenizer


@dataclass(frozen=True)
class PretrainedTitleEncoder:
    """Encode titles with a BERT-style model and its ``tokenizer.json``.

    The model's first output must hold one hidden state per token. Each inference batch is limited to
    ``batch_size`` titles and ``batch_tokens`` tokens, including padding.
    """

    model_uri: str
    tokenizer_uri: str
    name: str = "pretrained-text"
    width: int = 768
    strategy: str = "mean"
    batch_size: int = 64
    providers: tuple[str, ...] = ("CPUExecutionProvider",)
    batch_tokens: int = 4096

    def __post_init__(self) -> None:
        validate_pooling_strategy(self.strategy)

    def encode(self, titles: Sequence[str]) -> np.ndarray:
        tokenizer = _tokenizer(self.tokenizer_uri)
        token_ids = [tokenizer.encode(title).ids for title in titles]
        embeddings = np.empty((len(titles), self.width))
        for batch in self._batches([len(ids) for ids in token_ids]):
            embeddings[batch] = self._encode_batch(
                [token_ids[index] for index in batch]
            )
        return embeddings

    def _batches(self, lengths: list[int]) -> Iterator[list[int]]:
        """Yield batches of title indices, grouping titles of similar length to reduce padding."""
        batch = []
        for index in sorted(range(len(lengths)), key=lengths.__getitem__):
            if batch and (
                len(batch) == self.batch_size
                or (len(batch) + 1) * lengths[index] > self.batch_tokens
            ):
                yield batch
                batch = []
            batch.append(index)
        if batch:
            yield batch

    def _encode_batch(self, token_ids: list[list[int]]) -> np.ndarray:
        lengths = np.array([len(ids) for ids in token_ids])
        mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
        padded_ids = np.zeros(mask.shape, np.int64)
        padded_ids[mask] = np.concatenate(token_ids)
        inputs = {
            "input_ids": padded_ids,
            "attention_mask": mask.astype(np.int64),
            "token_type_ids": padded_ids * 0,
        }
        session = _network(self.model_uri, self.providers)
        hidden_states = session.run(
            None,
            {
                input_spec.name: inputs[input_spec.name]
                for input_spec in session.get_inputs()
            },
        )[0]
        if self.strategy == "cls":
            return hidden_states[:, 0]
        return (
            hidden_states.sum(axis=1, where=mask[..., None], dtype=np.float64)
            / np.maximum(lengths, 1)[:, None]
        )


@dataclass(frozen=True)
class PretrainedImageEncoder:
    """Encode images with a ViT-style model.

    Images are resized to a square and scaled to [-1, 1]. The embedding is the first (CLS) token's hidden state.
    """

    model_uri: str
    name: str = "pretrained-vision"
    width: int = 768
    side: int = 224
    batch_size: int = 32
    providers: tuple[str, ...] = ("CPUExecutionProvider",)

    def encode(self, images: Sequence[np.ndarray]) -> np.ndarray:
        session = _network(self.model_uri, self.providers)
        embeddings = np.empty((len(images), self.width))
        for start in range(0, len(images), self.batch_size):
            batch = slice(start, start + self.batch_size)
            pixel_values = np.stack([self._prepare(image) for image in images[batch]])
            embeddings[batch] = session.run(
                None, {session.get_inputs()[0].name: pixel_values}
            )[0][:, 0]
        return embeddings

    def _prepare(self, image: np.ndarray) -> np.ndarray:
        height, width, _ = image.shape
        planes = (
            np.ascontiguousarray(np.moveaxis(image, -1, 0), dtype=np.float32) / 127.5
            - 1
        )
        return _compute_resampling_weights(height, self.side) @ (
            planes @ _compute_resampling_weights(width, self.side).T
        )


@lru_cache(maxsize=64)
def _compute_resampling_weights(source: int, target: int) -> np.ndarray:
    """Compute bilinear weights for one axis, widening the kernel when downsampling so all source pixels contribute."""
    scale = source / target
    offsets = (np.arange(source) + 0.5) - (np.arange(target)[:, None] + 0.5) * scale
    weights = np.clip(1 - abs(offsets) / max(scale, 1), 0, None)
    return (weights / weights.sum(axis=1, keepdims=True)).astype(np.float32)
