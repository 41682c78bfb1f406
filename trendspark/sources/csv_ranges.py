"""Split multiline CSV files at record boundaries for parallel reads.

Spark reads a multiline file in a single task, because a task starting mid-file cannot tell whether a line break ends
a record. This module first counts the quotes in each byte range. A prefix sum of the counts then identifies the ranges
that start inside a quoted field, which locates the first record of each range.
"""

from __future__ import annotations

import codecs
import csv
import io
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lag,
    last,
    lead,
    lit,
    sequence,
    when,
)

from trendspark.sources.locations import task_filesystem

BLOCK_BYTES = 8 * 2**20
# A record larger than this is assumed to be an unterminated quoted field running to the end of the file.
MAX_RECORD_BYTES = 2**28

_PEEK_BYTES = 2**16
_COMPRESSED_SUFFIX_PATTERN = r"\.(gz|bz2|lz4|zst)\z"
_LINE_BREAK = re.compile(rb"[\r\n]")
_RANGE_SCAN_SCHEMA = "path string, offset long, if_outside long, if_inside long, quotes long, closes boolean"
_RANGE_SCAN_ARROW_SCHEMA = pa.schema(
    {"path": pa.string()}
    | dict.fromkeys(("offset", "if_outside", "if_inside", "quotes"), pa.int64())
    | {"closes": pa.bool_()}
)


class QuoteIndex(NamedTuple):
    """Index of the quotes that affect quoting state in a block of complete lines.

    Doubled quotes cancel out, so only odd-length runs are indexed. At the start of a field, such a run opens or closes
    a quoted field. Anywhere else it closes one or is a literal character, as in ``5" nail``. In both of those cases
    the text that follows is unquoted, so the count resets.
    """

    places: np.ndarray
    counts: np.ndarray
    restarted: np.ndarray
    line_ends: np.ndarray

    @classmethod
    def of(cls, lines: bytes) -> QuoteIndex:
        """Build the index for ``lines``.

        ``counts`` and ``restarted`` hold the initial state, followed by the state after each offset in ``places``.
        """
        content = np.frombuffer(lines, np.uint8)
        quote_offsets = np.flatnonzero(content == ord('"'))
        run_starts = np.flatnonzero(np.diff(quote_offsets, prepend=-2) > 1)
        odd_run_offsets = quote_offsets[
            run_starts[np.diff(run_starts, append=len(quote_offsets)) % 2 == 1]
        ]
        inside_field = (odd_run_offsets > 0) & ~np.isin(
            content[odd_run_offsets - 1], list(b",\r\n")
        )
        run_numbers = np.arange(len(odd_run_offsets) + 1)
        last_reset = np.maximum.accumulate(run_numbers * np.append(False, inside_field))
        line_ends = np.flatnonzero((content == ord("\n")) | (content == ord("\r"))) + 1
        return cls(odd_run_offsets, run_numbers - last_reset, last_reset > 0, line_ends)

    def record_ends(self, begins_quoted: bool = False) -> np.ndarray:
        """Return the offset just after each unquoted line break."""
        in_quotes = (self.counts + (begins_quoted & ~self.restarted)) % 2
        return self.line_ends[in_quotes[self.places.searchsorted(self.line_ends)] == 0]


def iter_record_blocks(
    uri: str, start: int, stop: int | None, block_bytes: int = BLOCK_BYTES
) -> Iterator[bytes]:
    """Yield blocks of complete records from the record boundary ``start`` up to ``stop`` or EOF."""
    filesystem, path = task_filesystem(uri)
    with (
        filesystem.open_input_stream(path)
        if stop is None
        else filesystem.open_input_file(path)
    ) as file:
        stream, buffer = (
            file if stop is None else file.get_stream(start, stop - start)
        ), b""
        stream.read(start if stop is None else 0)
        while chunk := stream.read(max(block_bytes, len(buffer))):
            if len(buffer) > MAX_RECORD_BYTES:
                raise ValueError(f"A quote is never closed in {uri}")
            buffer += chunk
            if end := QuoteIndex.of(buffer).record_ends().max(initial=0):
                yield buffer[:end]
                buffer = buffer[end:]
        if buffer:
            yield buffer


def read_header(uri: str) -> tuple[list[str], int]:
    """Return a file's column names and the offset of its first data row, skipping any byte-order mark."""
    filesystem, path = task_filesystem(uri)
    with filesystem.open_input_stream(path) as stream:
        start = len(codecs.BOM_UTF8) * (
            stream.read(len(codecs.BOM_UTF8)) == codecs.BOM_UTF8
        )
    block = next(iter_record_blocks(uri, start, None, _PEEK_BYTES), b"")
    length = int(QuoteIndex.of(block).record_ends().min(initial=len(block)))
    return (
        next(
            csv.reader(
                io.StringIO(block[:length].decode(errors="replace"), newline="")
            ),
            [],
        ),
        start + length,
    )


def plan_record_spans(
    files_df: DataFrame, range_bytes: int, num_partitions: int
) -> DataFrame:
    """Split ``(path, length, first_row)`` files into record-aligned ``(path, start, stop)`` spans.

    Each span is about ``range_bytes`` long. A small or compressed file is not scanned and becomes a single span with a
    null ``stop``.
    """
    skip_split = (col("length") - col("first_row") <= range_bytes) | col("path").rlike(
        _COMPRESSED_SUFFIX_PATTERN
    )
    offsets = sequence("first_row", col("length") - 1, lit(range_bytes))
    ranges_df = files_df.filter(~skip_split).select(
        "path", "length", explode(offsets).alias("offset")
    )

    def scan_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                _scan_range(row["path"], row["offset"], range_bytes)
                for row in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(
                results, _RANGE_SCAN_ARROW_SCHEMA
            ).append_column("length", batch["length"])

    file_window = Window.partitionBy("path").orderBy("offset")
    total_at_reset = last(
        when(col("closes"), col("total") - col("quotes")), ignorenulls=True
    ).over(file_window)
    begins_quoted = lag("counted", default=0).over(file_window) % 2 == 1
    spans_df = (
        ranges_df.repartition(num_partitions)
        .mapInArrow(scan_ranges, f"{_RANGE_SCAN_SCHEMA}, length long")
        .withColumn("total", F.sum("quotes").over(file_window))
        .withColumn("counted", col("total") - coalesce(total_at_reset, lit(0)))
        .withColumn(
            "start", when(begins_quoted, col("if_inside")).otherwise(col("if_outside"))
        )
        .dropna(subset="start")
        .select(
            "path",
            "start",
            coalesce(lead("start").over(file_window), "length").alias("stop"),
        )
    )
    return spans_df.unionByName(
        files_df.filter(skip_split).selectExpr("path", "first_row AS start"),
        allowMissingColumns=True,
    )


def _scan_range(uri: str, offset: int, range_bytes: int) -> dict:
    """Count quotes in the lines that start within a byte range and locate their first record.

    The record offset is returned for both possible initial states: outside and inside a quoted field.
    """
    filesystem, path = task_filesystem(uri)
    with filesystem.open_input_file(path) as file:
        start = _find_line_start(file, offset)
        stop = _find_line_start(file, offset + range_bytes)
        quotes = QuoteIndex.of(file.read_at(stop - start, start))
    record_ends = quotes.record_ends(begins_quoted=True)
    record_starts = {
        "if_outside": start,
        "if_inside": start + record_ends[0] if len(record_ends) else None,
    }
    return {
        "path": uri,
        "offset": offset,
        **record_starts,
        "quotes": quotes.counts[-1],
        "closes": quotes.restarted[-1],
    }


def _find_line_start(file: pa.NativeFile, offset: int) -> int:
    for position in range(offset - 1, file.size(), _PEEK_BYTES):
        if match := _LINE_BREAK.search(file.read_at(_PEEK_BYTES, position)):
            return position + match.end()
    return file.size()
