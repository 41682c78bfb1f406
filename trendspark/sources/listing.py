"""Parallel listing of very large flat folders on object stores with sorted, paginated listings."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from importlib.util import find_spec
from os.path import commonprefix
from typing import Any, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index

from trendspark.functions.literals import create_literal_df
from trendspark.session import checkpoint_columns, ship_package

NAMES_PER_PAGE = 1000
PAGES_PER_RANGE = 100

# Each row is either a file or a key range that has not been listed yet.
_LISTING_SCHEMA = "relative_path string, byte_count bigint, after string, up_to string"
_LISTING_ARROW_SCHEMA = pa.schema(
    {
        "relative_path": pa.string(),
        "byte_count": pa.int64(),
        "after": pa.string(),
        "up_to": pa.string(),
    }
)


class PagedFolder(Protocol):
    """A folder with paginated listing. Implementations are pickled and sent to the executors."""

    def page(self, after: str, limit: int) -> list[tuple[str, int]]:
        """Return up to ``limit`` more ``(relative path, size)`` pairs in code point order. Empty only at the end."""


def _default_s3_client() -> Any:
    import boto3

    return boto3.client("s3")


@dataclass(frozen=True)
class S3Folder:
    """The S3 objects under ``prefix``. Each task calls ``connect`` once to create a boto3-style client."""

    bucket: str
    prefix: str
    connect: Callable[[], Any] = _default_s3_client

    @cached_property
    def _client(self) -> Any:
        return self.connect()

    def page(self, after: str, limit: int) -> list[tuple[str, int]]:
        request = {
            "Bucket": self.bucket,
            "Prefix": self.prefix,
            "StartAfter": self.prefix + after,
            "MaxKeys": limit,
        }
        while True:
            response = self._client.list_objects_v2(**request)
            objects = [
                entry
                for entry in response.get("Contents", [])
                if not entry["Key"].endswith("/")
            ]
            if objects or not response["IsTruncated"]:
                return [
                    (entry["Key"].removeprefix(self.prefix), entry["Size"])
                    for entry in objects
                ]
            request["ContinuationToken"] = response["NextContinuationToken"]


def resolve_paged_folder(uri: str) -> PagedFolder | None:
    """Return the folder at ``uri`` if its store supports pagination and the client is installed, else ``None``."""
    scheme, _, bucket_path = uri.partition("://")
    if scheme not in ("s3", "s3a", "s3n") or find_spec("boto3") is None:
        return None
    bucket, _, prefix = f"{bucket_path.rstrip('/')}/".partition("/")
    return S3Folder(bucket, prefix)


def list_in_pages(
    spark: SparkSession,
    folder: PagedFolder,
    page_size: int = NAMES_PER_PAGE,
    pages_per_range: int = PAGES_PER_RANGE,
) -> DataFrame:
    """Return the ``relative_path``, ``file_name`` and ``byte_count`` of every file.

    Each task lists a few pages of a key range, holding one page in memory at a time, then splits the remainder by
    prefix into ranges for the next pass. Each pass multiplies the number of ranges by the size of the key alphabet.
    """
    ship_package(spark)
    list_ranges = partial(_list_ranges, folder, page_size, pages_per_range)
    ranges_df = create_literal_df(spark, [{"after": ""}], "after string, up_to string")
    range_count = 1
    file_dfs = []
    while range_count:
        partitioned_df = ranges_df.repartition(
            min(range_count, 4 * spark.sparkContext.defaultParallelism)
        )
        listing_df = checkpoint_columns(
            partitioned_df.mapInArrow(list_ranges, _LISTING_SCHEMA)
        )
        file_dfs.append(listing_df.dropna(subset="relative_path"))
        ranges_df = listing_df.select("after", "up_to").dropna(subset="after")
        range_count = ranges_df.count()
    file_name = substring_index("relative_path", "/", -1).alias("file_name")
    return reduce(DataFrame.union, file_dfs).select(
        "relative_path", file_name, "byte_count"
    )


def _list_ranges(
    folder: PagedFolder, page_size: int, pages: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for key_range in (row for batch in batches for row in batch.to_pylist()):
        last_key, up_to, first_key, alphabet = (
            key_range["after"],
            key_range["up_to"],
            None,
            set(),
        )
        for _ in range(pages):
            page = folder.page(last_key, page_size)
            in_range = [
                (key, size) for key, size in page if up_to is None or key <= up_to
            ]
            yield pa.RecordBatch.from_pylist(
                [dict(zip(_LISTING_ARROW_SCHEMA.names, file)) for file in in_range],
                _LISTING_ARROW_SCHEMA,
            )
            if not page or in_range != page:
                break
            first_key, last_key = first_key or page[0][0], page[-1][0]
            alphabet.update(*(key for key, _ in page))
        else:
            splits = _prefix_split_points(
                last_key, up_to, len(commonprefix([first_key, last_key])), alphabet
            )
            pending_ranges = [
                {"after": low, "up_to": high}
                for low, high in zip([last_key, *splits], [*splits, up_to])
            ]
            yield pa.RecordBatch.from_pylist(pending_ranges, _LISTING_ARROW_SCHEMA)


def _prefix_split_points(
    last_key: str, up_to: str | None, common_prefix_len: int, alphabet: set[str]
) -> list[str]:
    """Return the in-range prefixes that diverge from ``last_key`` at or before index ``common_prefix_len``."""
    prefixes = {
        last_key[:length] + char
        for length in range(common_prefix_len + 1)
        for char in alphabet
    }
    return sorted(
        prefix
        for prefix in prefixes
        if last_key < prefix and (up_to is None or prefix < up_to)
    )
