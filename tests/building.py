"""Helpers for building small test inputs."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from trendspark.schemas import TABLES, Schema

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_timestamp(day: float, hour: float = 0, micros: int = 0) -> datetime:
    """Return a UTC timestamp for the given day of February 2025."""
    return datetime(2025, 1, 31, tzinfo=UTC) + timedelta(
        days=day, hours=hour, microseconds=micros
    )


def _to_arrow_type(type_name: str) -> pa.DataType:
    return (
        pa.list_(_to_arrow_type(type_name[6:-1]))
        if type_name.startswith("array<")
        else _ARROW_TYPES[type_name]
    )


def make_arrow_table(schema: Schema | str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows.

    ``schema`` is a mapping, the name of a declared table, or a DDL string like ``"a int, b string"``.
    """
    if isinstance(schema, str):
        schema = TABLES.get(schema) or dict(
            field.split() for field in schema.split(",")
        )
    arrow_schema = pa.schema(
        {name: _to_arrow_type(type_name) for name, type_name in schema.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(
    spark: SparkSession, schema: Schema | str, rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def records(rows: DataFrame) -> list[dict]:
    return rows.toArrow().to_pylist()


def collect_sorted_tuples(rows: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, sorted by ``repr``."""
    return sorted((tuple(row.values()) for row in records(rows)), key=repr)


def read_table_records(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def make_data_dir_variant(
    data_dir: str, folder: Path, **overrides: pa.Table | None
) -> str:
    """Copy the tables in ``data_dir`` to ``folder``, applying ``overrides``. An override of None omits the table."""
    folder.mkdir()
    for name in (*TABLES, "serving_model"):
        table = (
            overrides[name]
            if name in overrides
            else pq.read_table(f"{data_dir}/{name}.parquet")
        )
        if table is not None:
            pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def predict_png_byte(filter_type: int, left: int, up: int, upper_left: int) -> int:
    """Return the byte value predicted by a PNG scanline filter."""
    paeth = min(
        (left, up, upper_left),
        key=lambda neighbour: abs(left + up - upper_left - neighbour),
    )
    return (0, left, up, (left + up) // 2, paeth)[filter_type]


def make_png_chunk(chunk_type: bytes, data: bytes) -> bytes:
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )


def make_png_file(
    width: int,
    height: int,
    colour_type: int,
    scanlines: bytes,
    palette: bytes = b"",
    bits: int = 8,
    interlaced: bool = False,
) -> bytes:
    data = zlib.compress(scanlines)
    chunks = [
        (
            b"IHDR",
            struct.pack(">IIBBBBB", width, height, bits, colour_type, 0, 0, interlaced),
        )
    ]
    chunks += [(b"PLTE", palette)] if palette else []
    chunks += [(b"IDAT", data[:5]), (b"IDAT", data[5:]), (b"IEND", b"")]
    return b"\x89PNG\r\n\x1a\n" + b"".join(make_png_chunk(*chunk) for chunk in chunks)


def png(
    samples: np.ndarray,
    filters: Sequence[int] = (0,),
    palette: np.ndarray | None = None,
) -> bytes:
    """Encode a height x width x channels byte array as a PNG, cycling through the scanline filters."""
    height, width, channels = samples.shape
    padded = np.pad(samples.astype(int), ((1, 0), (1, 0), (0, 0))).tolist()
    scanlines = bytearray()
    for y in range(height):
        filter_type = filters[y % len(filters)]
        scanlines.append(filter_type)
        for x in range(width):
            windows = zip(
                padded[y + 1][x + 1], padded[y + 1][x], padded[y][x + 1], padded[y][x]
            )
            scanlines.extend(
                (value - predict_png_byte(filter_type, *neighbours)) % 256
                for value, *neighbours in windows
            )
    if palette is not None:
        return make_png_file(width, height, 3, scanlines, palette.tobytes())
    return make_png_file(width, height, {1: 0, 2: 4, 3: 2, 4: 6}[channels], scanlines)


def random_uint8_array(*shape: int, seed: int = 0, below: int = 256) -> np.ndarray:
    return np.random.default_rng(seed).integers(below, size=shape, dtype=np.uint8)
