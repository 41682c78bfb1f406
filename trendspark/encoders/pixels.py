"""Decode image bytes to RGB pixels inside a Spark task.

Spark's image source reads files rather than a binary column, and skips names that start with ``_``, as many video
ids do. Non-interlaced 8-bit PNGs are decoded here in vectorized batches. All other images require Pillow or fall
back to :mod:`trendspark.operators.decoding`.
"""

from __future__ import annotations

import io
import re
import zlib
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from types import ModuleType
from typing import NamedTuple

import numpy as np

from trendspark.encoders.validity import (
    JPEG_SIGNATURE,
    PALETTE_TYPE,
    PNG_SIGNATURE,
    ImageFault,
    Png,
    read_jpeg_size,
)

# Valid images above the RGB byte limit (Pillow's) or the side length limit (JPEG's) are rejected as too large.
MAX_PICTURE_BYTES = 2**28
MAX_SIDE = 2**16 - 1
# Decoded bytes that a task buffers before yielding a batch.
BATCH_BYTES = 16 * 2**20

# Magic bytes of GIF, WebP, BMP and TIFF files.
_OTHER_SIGNATURES = re.compile(
    rb"GIF8[79]a|RIFF....WEBP|BM....\0{4}|II\*\0|MM\0\*", re.DOTALL
)


class _Scanlines(NamedTuple):
    """Decompressed PNG scanlines, each prefixed with its filter type byte."""

    rows: np.ndarray
    channels: int
    palette: np.ndarray | None


def decode_batches(
    contents: Iterable[bytes | None],
) -> Iterator[list[np.ndarray | ImageFault]]:
    """Decode each image to an H x W x 3 array or an ``ImageFault``, yielding memory-bounded batches in input order.

    Malformed input never raises. Validity is checked before size limits and decoder availability, so corrupt data
    is reported as damaged regardless of what its header declares.
    """
    batch, batch_bytes = [], 0
    for content in contents:
        image = _open_image(content or b"")
        batch.append(image)
        if not isinstance(image, ImageFault):
            batch_bytes += (
                image.rows.nbytes if isinstance(image, _Scanlines) else image.nbytes
            )
        if batch_bytes >= BATCH_BYTES:
            yield _finish_decoding(batch)
            batch, batch_bytes = [], 0
    if batch:
        yield _finish_decoding(batch)


def load_pillow() -> ModuleType | None:
    """Return Pillow's ``Image`` module, or ``None`` if Pillow is not installed."""
    try:
        from PIL import Image
    except ImportError:
        return None
    return Image


def _open_image(content: bytes) -> _Scanlines | np.ndarray | ImageFault:
    try:
        if content.startswith(PNG_SIGNATURE):
            return _open_png(content)
        if content.startswith(JPEG_SIGNATURE):
            return (
                _open_with_pillow(content)
                if _is_within_size_limits(*read_jpeg_size(content))
                else ImageFault.TOO_LARGE
            )
    except (ValueError, zlib.error):
        return ImageFault.DAMAGED
    return (
        _open_with_pillow(content)
        if _OTHER_SIGNATURES.match(content)
        else ImageFault.DAMAGED
    )


def _open_png(content: bytes) -> _Scanlines | np.ndarray | ImageFault:
    png = Png.parse(content)
    within_limits = _is_within_size_limits(png.width, png.height)
    if not within_limits or png.depth != 8 or png.interlaced:
        deque(png.inflate(), maxlen=0)
        return _open_with_pillow(content) if within_limits else ImageFault.TOO_LARGE
    rows = np.frombuffer(b"".join(png.inflate()), np.uint8).reshape(png.height, -1)
    palette = (
        np.frombuffer(png.palette, np.uint8).reshape(-1, 3)
        if png.colour_type == PALETTE_TYPE
        else None
    )
    return _Scanlines(rows, png.channels, palette)


def _open_with_pillow(content: bytes) -> np.ndarray | ImageFault:
    if (pillow := load_pillow()) is None:
        return ImageFault.NO_DECODER
    try:
        with pillow.open(io.BytesIO(content)) as image:
            return (
                np.asarray(image.convert("RGB"))
                if _is_within_size_limits(image.width, image.height)
                else ImageFault.TOO_LARGE
            )
    except (pillow.DecompressionBombError, MemoryError):
        return ImageFault.TOO_LARGE
    except Exception:
        # Pillow's decoders raise many different exception types on malformed input.
        return ImageFault.DAMAGED


def _is_within_size_limits(width: int, height: int) -> bool:
    return 3 * width * height <= MAX_PICTURE_BYTES and max(width, height) <= MAX_SIDE


def _finish_decoding(
    batch: list[_Scanlines | np.ndarray | ImageFault],
) -> list[np.ndarray | ImageFault]:
    images = list(batch)
    indices_by_shape = defaultdict(list)
    for index, image in enumerate(batch):
        if isinstance(image, _Scanlines):
            indices_by_shape[image.rows.shape, image.channels].append(index)
    for (_, channels), indices in indices_by_shape.items():
        unfiltered = _unfilter(
            np.stack([batch[index].rows for index in indices]), channels
        )
        for index, samples in zip(indices, unfiltered):
            images[index] = _to_rgb(samples, batch[index].palette)
    return images


def _unfilter(rows: np.ndarray, channels: int) -> np.ndarray:
    """Reverse the PNG scanline filters for a batch of equally sized images.

    Each pixel depends on its left and upper neighbours, so each step reconstructs one anti-diagonal of all images.
    """
    num_images, height, _ = rows.shape
    filters = rows[:, :, 0].T[:, None, :]
    deltas = rows[:, :, 1:].reshape(num_images, height, -1, channels)
    if not filters.any():
        return deltas
    width = deltas.shape[2]
    pixels = np.zeros((height + 1, width + 1, channels, num_images), np.uint8)
    pixels[1:, 1:] = np.moveaxis(deltas, 0, -1)
    flat_pixels = pixels.reshape(-1, channels, num_images)
    filter_masks = [
        np.ascontiguousarray(filters == filter_type, dtype=np.uint8)
        for filter_type in range(1, 5)
    ]
    for diagonal in range(height + width - 1):
        top, bottom = max(0, diagonal - width + 1), min(height, diagonal + 1)
        # Pixels on a diagonal have a constant stride, so slicing avoids a copy. Bytes wrap modulo 256, as in PNG.
        upper_left, up, left, current = (
            flat_pixels[diagonal + offset :: width][top:bottom]
            for offset in (0, 1, width + 1, width + 2)
        )
        mean = (left & up) + ((left ^ up) >> 1)
        for mask, predictor in zip(
            filter_masks, (left, up, mean, _paeth_predictor(left, up, upper_left))
        ):
            current += mask[top:bottom] * predictor
    return np.ascontiguousarray(np.moveaxis(pixels[1:, 1:], -1, 0), dtype=np.uint8)


def _paeth_predictor(
    left: np.ndarray, up: np.ndarray, upper_left: np.ndarray
) -> np.ndarray:
    """Select the neighbour closest to ``left + up - upper_left`` without branching, breaking ties in argument order."""
    horizontal_diff = up.astype(np.int16) - upper_left
    vertical_diff = left.astype(np.int16) - upper_left
    dist_left = abs(horizontal_diff)
    dist_up = abs(vertical_diff)
    dist_upper_left = abs(horizontal_diff + vertical_diff)
    closest_above = upper_left + (dist_up <= dist_upper_left) * (up - upper_left)
    return closest_above + (dist_left <= np.minimum(dist_up, dist_upper_left)) * (
        left - closest_above
    )


def _to_rgb(samples: np.ndarray, palette: np.ndarray | None) -> np.ndarray | ImageFault:
    if palette is not None:
        return (
            palette[samples[..., 0]]
            if samples.max() < len(palette)
            else ImageFault.DAMAGED
        )
    return (
        samples[..., :3]
        if samples.shape[-1] >= 3
        else samples[..., :1].repeat(3, axis=-1)
    )
