"""Side-input tables that every task scans in full, such as a set of search queries."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame

from trendspark.session import scratch_path
from trendspark.sources.locations import Location, task_filesystem


@dataclass(frozen=True)
class SharedTable:
    """A Parquet table in the shared checkpoint directory that tasks read in batches.

    Unlike a broadcast, the table may be of any size and never passes through the driver.
    """

    uri: str

    def blocks(self, rows: int) -> Iterator[pa.RecordBatch]:
        filesystem, path = task_filesystem(self.uri)
        for entry in filesystem.get_file_info(fs.FileSelector(path)):
            if entry.extension == "parquet":
                with pq.ParquetFile(
                    entry.path,
                    filesystem=filesystem,
                    buffer_size=1 << 20,
                    pre_buffer=False,
                ) as parquet_file:
                    yield from parquet_file.iter_batches(rows, use_threads=False)


@contextmanager
def shared(rows: DataFrame) -> Iterator[SharedTable]:
    """Write ``rows`` to a temporary table that all tasks can read until the context exits."""
    temp_dir = Location(rows.sparkSession, scratch_path(rows.sparkSession, "shared"))
    with temp_dir.temporary():
        rows.write.parquet((temp_dir / "rows").uri)
        yield SharedTable((temp_dir / "rows").uri)
