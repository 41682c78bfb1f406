"""Copy files of any size to a mounted directory, using buffered copies of byte ranges in parallel tasks."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, greatest, least, lit, sequence

from trendspark.errors import InputModifiedError
from trendspark.session import ship_package, temporary_tables
from trendspark.sources.locations import open_in_task, task_filesystem

BYTES_PER_TASK = 256 * 2**20
_BUFFER_BYTES = 8 * 2**20
_FILE_METADATA_SCHEMA = "source string, target string, size bigint, modified bigint"


def fetch_files(files: DataFrame, bytes_per_task: int = BYTES_PER_TASK) -> int:
    """Copy each row's ``source``, if it exists, to its new ``target`` and return the total bytes copied.

    Targets must be in a directory mounted on all executors. Task retries are idempotent. The copies must form a
    consistent snapshot: if any source is created, modified or deleted during the copy, this raises
    :class:`~trendspark.errors.InputModifiedError`.
    """
    spark = files.sparkSession
    files = files.select("source", "target")
    ship_package(spark)
    with temporary_tables(spark) as materialize:
        snapshot_df = materialize(
            files.mapInArrow(_stat_source_files, _FILE_METADATA_SCHEMA)
        )
        start_offsets = sequence(
            lit(0), greatest(col("size") - 1, lit(0)), lit(bytes_per_task)
        )
        ranges_df = snapshot_df.dropna(subset="size").withColumn(
            "start", explode(start_offsets)
        )
        ranges_df = ranges_df.withColumn(
            "end", least("size", col("start") + bytes_per_task)
        ).drop("size", "modified")
        num_ranges, total_bytes = ranges_df.agg(
            count("*"), F.sum(col("end") - col("start"))
        ).first()
        if num_ranges:
            num_partitions = min(
                num_ranges,
                spark.sparkContext.defaultParallelism + total_bytes // bytes_per_task,
            )
            ranges_df.repartition(num_partitions).mapInArrow(
                _copy_ranges, "ranges long"
            ).count()
        if (
            modified_path := files.mapInArrow(_stat_source_files, _FILE_METADATA_SCHEMA)
            .subtract(snapshot_df)
            .agg(F.min("source"))
            .first()[0]
        ):
            raise InputModifiedError(
                f"{modified_path} changed while it was being fetched"
            )
    return total_bytes or 0


def _stat_source_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        file_infos = [
            filesystem.get_file_info(path)
            for filesystem, path in map(task_filesystem, batch["source"].to_pylist())
        ]
        with_size = batch.append_column(
            "size", pa.array([info.size for info in file_infos], pa.int64())
        )
        yield with_size.append_column(
            "modified", pa.array([info.mtime_ns for info in file_infos], pa.int64())
        )


def _copy_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for byte_range in batch.to_pylist():
            _copy_range(**byte_range)
        yield pa.record_batch({"ranges": [batch.num_rows]})


def _copy_range(source: str, target: str, start: int, end: int) -> None:
    path = Path(task_filesystem(target)[1])
    path.parent.mkdir(parents=True, exist_ok=True)
    path.touch()
    with open_in_task(source) as source_file, path.open("r+b") as target_file:
        target_file.seek(start)
        for offset in range(start, end, _BUFFER_BYTES):
            target_file.write(
                source_file.read_at(min(_BUFFER_BYTES, end - offset), offset)
            )
        # The data must reach shared storage before the task reports success.
        target_file.flush()
        os.fsync(target_file)
