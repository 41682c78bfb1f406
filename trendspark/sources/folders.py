"""List, read and write directories of plain files, such as thumbnails and text reports.

Spark's built-in file sources skip empty files and names that start with ``_`` or ``.``. Video IDs can have such
prefixes, so these directories are handled by Python tasks instead.
"""

from __future__ import annotations

import logging
import math
import os
import uuid
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    substring_index,
    xxhash64,
)

from trendspark.functions.literals import create_literal_df
from trendspark.schemas import require_columns
from trendspark.session import checkpoint_columns, ship_package
from trendspark.sources.listing import PagedFolder, list_in_pages, resolve_paged_folder
from trendspark.sources.locations import (
    TEMP_SUFFIX,
    Location,
    is_mounted,
    replacing_in_task,
    task_filesystem,
)

log = logging.getLogger(__name__)

SUBFOLDERS = 256
BYTES_PER_TASK = 128 * 2**20
FILES_PER_TASK = 20_000
_MAX_NAME_BYTES = 255
_NAMES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 8 * 2**20
_LISTING_SCHEMA = "relative_path string, file_name string, byte_count bigint"
# A null byte_count marks a subdirectory.
_ENTRY_SCHEMA = "relative_path string, byte_count bigint"
_ENTRY_ARROW_SCHEMA = pa.schema(
    {"relative_path": pa.string(), "byte_count": pa.int64()}
)


def list_files(
    spark: SparkSession, folder: str, pages: PagedFolder | None = None
) -> DataFrame:
    """Recursively list file names and sizes. If ``folder`` is missing, log a warning and return an empty DataFrame.

    On S3, or any store for which ``pages`` is given, the listing is parallelized by key range. Temporary files left
    by failed tasks are excluded. The listing is materialized once, so retried tasks see the same files.
    """
    location = Location(spark, folder)
    if not location.exists():
        log.warning("Folder %s does not exist", folder)
        return create_literal_df(spark, [], _LISTING_SCHEMA)
    pages = pages or resolve_paged_folder(location.uri)
    files_df = list_in_pages(spark, pages) if pages else _walk(spark, location.uri)
    return files_df.filter(~col("file_name").endswith(TEMP_SUFFIX))


def _walk(spark: SparkSession, uri: str) -> DataFrame:
    """List a directory tree breadth-first, distributing each level's directories across tasks.

    A filesystem cannot list a single directory in parallel. On a mounted filesystem, only the names are streamed; they
    are then repartitioned to parallelize the expensive per-entry stat calls.
    """
    ship_package(spark)
    cores = spark.sparkContext.defaultParallelism
    pending_df = create_literal_df(spark, [{"prefix": ""}], "prefix string")
    num_dirs = 1
    level_dfs = []
    while num_dirs:
        entries_df = pending_df.repartition(min(num_dirs, cores)).mapInArrow(
            partial(_list_folders, uri), _ENTRY_SCHEMA
        )
        if is_mounted(uri):
            entries_df = entries_df.repartition(cores, "relative_path").mapInArrow(
                partial(_stat_paths, uri), _ENTRY_SCHEMA
            )
        level_dfs.append(checkpoint_columns(entries_df))
        pending_df = (
            level_dfs[-1]
            .filter(isnull("byte_count"))
            .selectExpr("relative_path || '/' AS prefix")
        )
        num_dirs = pending_df.count()
    file_name = substring_index("relative_path", "/", -1).alias("file_name")
    return (
        reduce(DataFrame.union, level_dfs)
        .dropna()
        .select("relative_path", file_name, "byte_count")
    )


def _iter_folder_entries(
    files: fs.FileSystem, folder: str
) -> Iterator[tuple[str, int | None]]:
    """Iterate over the ``(name, size)`` entries of a directory.

    Mounted directories are streamed without sizes. Elsewhere, Arrow only returns the full listing, including sizes.
    """
    if isinstance(files, fs.LocalFileSystem):
        return ((entry.name, None) for entry in os.scandir(folder))
    return (
        (entry.base_name, _file_size(entry))
        for entry in files.get_file_info(fs.FileSelector(folder))
    )


def _file_size(entry: fs.FileInfo) -> int | None:
    return entry.size if entry.is_file else None


def _entry_batches(
    entries: Iterator[tuple[str, int | None]],
) -> Iterator[pa.RecordBatch]:
    while batch := list(islice(entries, _NAMES_PER_BATCH)):
        yield pa.record_batch(
            [list(column) for column in zip(*batch)], schema=_ENTRY_ARROW_SCHEMA
        )


def _list_folders(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = task_filesystem(uri)
    return _entry_batches(
        (prefix + name, size)
        for batch in batches
        for prefix in batch["prefix"].to_pylist()
        for name, size in _iter_folder_entries(
            filesystem, f"{root}/{prefix}".removesuffix("/")
        )
    )


def _stat_paths(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = task_filesystem(uri)
    for batch in batches:
        paths = batch["relative_path"].to_pylist()
        entries = zip(
            paths, filesystem.get_file_info([f"{root}/{path}" for path in paths])
        )
        valid_types = (fs.FileType.File, fs.FileType.Directory)
        yield from _entry_batches(
            (path, _file_size(entry))
            for path, entry in entries
            if entry.type in valid_types
        )


def read_files(
    spark: SparkSession,
    folder: str,
    suffix: str = "",
    bytes_per_task: int = BYTES_PER_TASK,
) -> DataFrame:
    """Read files whose names end in ``suffix`` into ``file_name`` and ``content`` columns.

    The partition count scales with the number and total size of the files, regardless of directory layout.
    """
    uri = Location(spark, folder).uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _read_content_batches(
            *task_filesystem(uri),
            (path for batch in batches for path in batch[0].to_pylist()),
        )

    ship_package(spark)
    files_df = list_files(spark, folder).filter(col("file_name").endswith(suffix))
    num_files, total_bytes = files_df.agg(count("*"), F.sum("byte_count")).first()
    target_partitions = max(
        spark.sparkContext.defaultParallelism,
        num_files / FILES_PER_TASK,
        (total_bytes or 0) / bytes_per_task,
    )
    paths_df = files_df.select("relative_path").repartition(
        max(1, min(num_files, math.ceil(target_partitions))), "relative_path"
    )
    return paths_df.mapInArrow(read_partition, "file_name string, content binary")


def _read_content_batches(
    files: fs.FileSystem, root: str, paths: Iterable[str]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path in paths:
        with files.open_input_file(f"{root}/{path}") as source:
            rows.append(
                {"file_name": path.rpartition("/")[2], "content": source.read()}
            )
        buffered_bytes += len(rows[-1]["content"])
        if buffered_bytes >= _BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(rows)
            rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def read_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory of UTF-8 text files into ``file_name`` and ``content`` columns."""
    return read_files(spark, folder).withColumn(
        "content", make_valid_utf8(col("content").cast("string"))
    )


def is_valid_file_name(name: str) -> Column:
    """Check whether column ``name`` holds a valid file name with no directory component."""
    return ~col(name).rlike(r"[/\x00]|\A\.{0,2}\z") & (
        octet_length(name) <= _MAX_NAME_BYTES
    )


def write_files(rows: DataFrame, folder: str, subfolders: int = SUBFOLDERS) -> int:
    """Write each row's ``content`` as a file named ``file_name`` and return the number of files.

    Files are hash-partitioned by name into numbered subdirectories so the output can be listed in parallel;
    ``subfolders=0`` gives a flat layout. Each file is replaced atomically, and task retries are idempotent.

    Filesystems serialize file creation within a directory, and waiting writers consume CPU. To avoid this contention,
    each task stages its files in its own hidden subdirectory, which is removed when this call ends.
    """
    require_columns(rows.columns, ["file_name", "content"], "The table of files")
    location = Location(rows.sparkSession, folder)
    location.make_folder()
    uri = location.uri
    staging_dir = f".{uuid.uuid4().hex}{TEMP_SUFFIX}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = task_filesystem(uri)
        task_staging_dir = f"{root}/{staging_dir}/{uuid.uuid4().hex}"
        created_dirs = set()
        filesystem.create_dir(task_staging_dir, recursive=False)
        for batch in batches:
            for name, content, subfolder in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                if "/" in name or name in ("", ".", ".."):
                    raise ValueError(f"{name!r} is not a plain file name")
                parent = root if subfolder is None else f"{root}/{subfolder}"
                if parent not in created_dirs:
                    filesystem.create_dir(parent)
                    created_dirs.add(parent)
                with replacing_in_task(
                    filesystem, f"{parent}/{name}", task_staging_dir
                ) as target:
                    target.write(content)
            yield pa.record_batch({"files": [batch.num_rows]})

    ship_package(rows.sparkSession)
    subfolder = (
        pmod(xxhash64("file_name"), lit(subfolders))
        if subfolders
        else lit(None).cast("long")
    )
    counts_df = rows.select(
        "file_name", "content", subfolder.alias("subfolder")
    ).mapInArrow(write_partition, "files long")
    with (location / staging_dir).temporary():
        return counts_df.agg(F.sum("files")).first()[0] or 0
