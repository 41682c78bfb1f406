"""Image integrity checks. Memory use is bounded regardless of the dimensions declared in the header."""

from __future__ import annotations

import re
import struct
import zlib
from collections import defaultdict
from collections.abc import Iterator
from enum import StrEnum
from typing import NamedTuple

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
JPEG_SIGNATURE = b"\xff\xd8\xff"
PALETTE_TYPE = 3

_INFLATE_CHUNK_BYTES = 2**20
# Samples per pixel and allowed bit depths for each PNG colour type: grey, RGB, palette, grey with alpha, RGBA.
_COLOUR_TYPES = {
    0: (1, (1, 2, 4, 8, 16)),
    2: (3, (8, 16)),
    3: (1, (1, 2, 4, 8)),
    4: (2, (8, 16)),
    6: (4, (8, 16)),
}
# First column, first row, column step and row step of the seven passes of an interlaced PNG.
_ADAM7_PASSES = (
    (0, 0, 8, 8),
    (4, 0, 8, 8),
    (0, 4, 4, 8),
    (2, 0, 4, 4),
    (0, 2, 2, 4),
    (1, 0, 2, 2),
    (0, 1, 1, 2),
)
# JPEG marker codes: start of frame (SOF), start of scan (SOS) and end of image (EOI).
_FRAMES = set(range(0xC0, 0xD0)) - {0xC4, 0xC8, 0xCC}
_SCAN = 0xDA
_END = b"\xff\xd9"
# A marker without a length field, such as a second start of image (SOI), ends header parsing.
_JPEG_SEGMENT_PATTERN = re.compile(rb"\xff++([^\x00\x01\xd0-\xd9])(..)", re.DOTALL)


class ImageFault(StrEnum):
    """Reason an image was rejected. Only ``DAMAGED`` means that the image itself is invalid."""

    DAMAGED = "damaged"
    NO_DECODER = "no_decoder"
    TOO_LARGE = "too_large"
    ENCODER_FAILED = "encoder_failed"


class Png(NamedTuple):
    width: int
    height: int
    depth: int
    colour_type: int
    interlaced: bool
    palette: bytes
    compressed: bytes

    @classmethod
    def parse(cls, content: bytes) -> Png:
        """Parse PNG bytes, raising ``ValueError`` if a chunk is corrupt or the header or palette is invalid."""
        chunks = defaultdict(bytearray)
        offset = len(PNG_SIGNATURE)
        while b"IEND" not in chunks:
            end = offset + 8 + int.from_bytes(content[offset : offset + 4])
            if content[end : end + 4] != zlib.crc32(content[offset + 4 : end]).to_bytes(
                4
            ):
                raise ValueError("damaged chunk")
            chunks[content[offset + 4 : offset + 8]] += content[offset + 8 : end]
            offset = end + 4
        if len(chunks[b"IHDR"]) != 13:
            raise ValueError("no header")
        width, height, depth, colour_type, methods, interlaced = struct.unpack(
            ">IIBBHB", chunks[b"IHDR"]
        )
        _, allowed_depths = _COLOUR_TYPES.get(colour_type, (0, ()))
        if (
            not width * height
            or depth not in allowed_depths
            or methods
            or interlaced > 1
        ):
            raise ValueError("illegal header")
        if colour_type == PALETTE_TYPE and len(chunks[b"PLTE"]) not in range(3, 769, 3):
            raise ValueError("illegal palette")
        return cls(
            width,
            height,
            depth,
            colour_type,
            bool(interlaced),
            chunks[b"PLTE"],
            chunks[b"IDAT"],
        )

    @property
    def channels(self) -> int:
        return _COLOUR_TYPES[self.colour_type][0]

    def inflate(self) -> Iterator[bytes]:
        """Yield filtered scanlines in chunks. Raise ``ValueError`` or ``zlib.error`` unless they match the header."""
        decompressor = zlib.decompressobj()
        remaining = self.compressed
        for left, top, column_step, row_step in (
            _ADAM7_PASSES if self.interlaced else [(0, 0, 1, 1)]
        ):
            columns = len(range(left, self.width, column_step))
            rows = len(range(top, self.height, row_step))
            row_bytes = 1 + (columns * self.channels * self.depth + 7) // 8
            pass_size = rows * row_bytes if columns else 0
            for offset in range(0, pass_size, _INFLATE_CHUNK_BYTES):
                chunk_size = min(_INFLATE_CHUNK_BYTES, pass_size - offset)
                chunk = decompressor.decompress(remaining, chunk_size)
                if (
                    len(chunk) < chunk_size
                    or max(chunk[-offset % row_bytes :: row_bytes], default=0) > 4
                ):
                    raise ValueError("damaged rows")
                remaining = decompressor.unconsumed_tail
                yield chunk
        if decompressor.decompress(remaining, 1) or not decompressor.eof:
            raise ValueError("the rows do not end with the picture")


def read_jpeg_size(content: bytes) -> tuple[int, int]:
    """Return ``(width, height)``. Raise ``ValueError`` for corrupt segments or a missing frame, scan or end marker."""
    offset, height, width = 2, 0, 0
    while (segment := _JPEG_SEGMENT_PATTERN.match(content, offset)) and (
        length := int.from_bytes(segment[2])
    ) >= 2:
        body_start, offset = segment.end(), segment.start(2) + length
        if ord(segment[1]) in _FRAMES:
            height, width = (
                int.from_bytes(content[body_start + pos : body_start + pos + 2])
                for pos in (1, 3)
            )
        elif (
            ord(segment[1]) == _SCAN and width * height and content.rfind(_END) > offset
        ):
            return width, height
    raise ValueError("damaged segments")
