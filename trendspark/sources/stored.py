"""Versioned outputs with atomic commits.

Every write goes to a new subfolder and then publishes a small commit file that lists the live subfolders. A
failed job therefore leaves the previous version readable, and existing data is never deleted. Assumes a
single writer per location.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, log2
from pyspark.sql.types import StructType

from trendspark.errors import ConcurrentWriteError, MissingInputError
from trendspark.functions.literals import any_of
from trendspark.sources.locations import Location

MAX_PARTS = 24
_PART_PREFIX = "data-"
VERSION, DELETED = "_version", "_deleted"


@dataclass(frozen=True)
class Commit:
    """A committed version: its subfolders and their sizes, oldest first, plus writer metadata in ``notes``."""

    version: int = 0
    parts: dict[str, int] = field(default_factory=dict)
    schema: dict = field(default_factory=dict)
    key: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)


class VersionedFolder:
    """Manages the subfolders and commit log of an output location, independent of the data format."""

    def __init__(self, spark: SparkSession, path: str):
        self.root = Location(spark, path)

    def _commit_file(self, version: int) -> Location:
        return self.root / f"_commits/{version:010d}.json"

    def latest(self) -> Commit:
        """Return the latest commit, or version 0. Versions are contiguous, so a binary search avoids a listing."""
        low, high = 0, 1
        while self._commit_file(high).exists():
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._commit_file(mid).exists() else (low, mid)
        return self.commit(low)

    def commit(self, version: int) -> Commit:
        """Load the commit for ``version``, or return an empty commit for version 0."""
        return (
            Commit(**json.loads(self._commit_file(version).read()))
            if version > 0
            else Commit()
        )

    def write_part(
        self, rows: DataFrame, file_format: str = "parquet", **options
    ) -> dict[str, int]:
        """Write rows to a new, uncommitted subfolder and return ``{name: size in bytes}``."""
        part_name = _PART_PREFIX + uuid.uuid4().hex[:16]
        rows.write.save(self.path_of(part_name), file_format, **options)
        return {part_name: (self.root / part_name).size()}

    def publish(self, commit: Commit) -> None:
        if not self._commit_file(commit.version).create(
            json.dumps(asdict(commit)).encode()
        ):
            raise ConcurrentWriteError(
                f"Version {commit.version} of {self.root.uri} exists already"
            )

    def path_of(self, part: str) -> str:
        return f"{self.root.uri}/{part}"

    def live_folders(self) -> list[str]:
        """Return the subfolders referenced by the latest commit."""
        return [self.path_of(part) for part in self.latest().parts]

    def unused_folders(self) -> list[str]:
        """Return superseded or uncommitted subfolders, for a retention policy to delete while no job is running."""
        parts = {name for name in self.root.names() if name.startswith(_PART_PREFIX)}
        return [
            self.path_of(part) for part in sorted(parts.difference(self.latest().parts))
        ]


class StoredTable:
    """A Parquet table that supports overwrite, append and, given a ``key``, upsert.

    Appends and upserts write only the incoming rows. With a key, the latest write containing a key value
    supersedes all older rows with that value, so the key may identify one row or a group of rows. A filter on a
    key column also prunes the scan for superseded rows. ``options`` are passed to the Parquet writer.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: str | Sequence[str] = (), **options
    ):
        self._spark, self._options = spark, options
        self._folder = VersionedFolder(spark, path)
        self._key = [key] if isinstance(key, str) else list(key)

    def latest(self) -> Commit:
        return self._folder.latest()

    def exists(self) -> bool:
        return self.latest().version > 0

    def read(self, since: int = 0) -> DataFrame:
        """Return the current rows, optionally only those written after version ``since``.

        The result is a snapshot: later writes do not change it.
        """
        commit = self.latest()
        if not commit.schema:
            raise MissingInputError(
                f"No Parquet table is stored at {self._folder.root.uri}"
            )
        older_parts = self._folder.commit(since).parts if since < commit.version else {}
        current_df = self._current(
            commit, [part for part in commit.parts if part not in older_parts]
        )
        return current_df.filter(~col(DELETED) & (col(VERSION) > since)).drop(
            VERSION, DELETED
        )

    def unseen(self, rows: DataFrame, column: str) -> DataFrame:
        """Return the rows whose value in the integer ``column`` is not yet in the table.

        Only id ranges spanned by the input are scanned, so with increasing ids predicate pushdown skips most data.
        Ids are bucketed by log2 of their distance from the max id, so a very old id gets its own range.
        """
        if not self.exists():
            return rows
        (max_id,) = rows.agg(F.max(column)).first()
        bucket = floor(log2(lit(max_id).cast("double") - col(column) + 1))
        id_ranges = rows.groupBy(bucket).agg(F.min(column), F.max(column)).collect()
        range_filter = any_of(
            [col(column).between(low, high) for _, low, high in id_ranges]
        )
        return rows.join(
            self.read().select(column).filter(range_filter), column, "anti"
        )

    def replace(
        self, rows: DataFrame, *, unless_empty: bool = False, notes: dict | None = None
    ) -> None:
        """Overwrite the table with ``rows``."""
        version = self.latest().version + 1
        commit = self._commit(
            version, self._write_part(_with_version_columns(rows, version)), rows, notes
        )
        if not (unless_empty and self._scan(commit, commit.parts).isEmpty()):
            self._folder.publish(commit)

    @contextmanager
    def replacing(
        self, template_df: DataFrame, hidden: Column
    ) -> Iterator[Callable[[DataFrame], DataFrame]]:
        """Run :meth:`replace` in stages: yield a function that writes a DataFrame and reads all its rows back.

        On exit, the writes are committed together with the schema of ``template_df``. Rows matching ``hidden`` are
        marked as deleted.
        """
        version, parts = self.latest().version + 1, {}

        def stage_part(rows: DataFrame) -> DataFrame:
            part = self._write_part(_with_version_columns(rows, version, hidden))
            parts.update(part)
            return (
                self._reader()
                .schema(rows.schema)
                .parquet(*map(self._folder.path_of, part))
            )

        yield stage_part
        self._folder.publish(self._commit(version, parts, template_df, None))

    def append(self, rows: DataFrame, notes: dict | None = None) -> None:
        """Append ``rows``. An existing table keeps its version if there are no rows and no ``notes``."""
        self._extend(rows, None, notes)

    def upsert(
        self,
        rows: DataFrame,
        deleted: DataFrame | None = None,
        notes: dict | None = None,
    ) -> None:
        """Upsert ``rows`` by key, and delete the existing rows for the keys in ``deleted``."""
        if not self._key:
            raise ValueError("An upsert needs a table with a key")
        self._extend(rows, deleted, notes)

    def _extend(
        self, rows: DataFrame, deleted: DataFrame | None, notes: dict | None
    ) -> None:
        last_commit = self.latest()
        version = last_commit.version + 1
        versioned_df = _with_version_columns(rows, version)
        if deleted is not None:
            tombstones_df = _with_version_columns(
                deleted.select(self._key), version, deleted=True
            )
            versioned_df = versioned_df.unionByName(
                tombstones_df, allowMissingColumns=True
            )
        part = self._write_part(versioned_df)
        commit = self._commit(version, last_commit.parts | part, rows, notes)
        if notes or not last_commit.version or not self._scan(commit, part).isEmpty():
            self._folder.publish(
                self._compacted(commit) if len(commit.parts) > MAX_PARTS else commit
            )

    def _write_part(self, rows: DataFrame) -> dict[str, int]:
        return self._folder.write_part(rows, **self._options)

    def _commit(
        self, version: int, parts: dict[str, int], rows: DataFrame, notes: dict | None
    ) -> Commit:
        return Commit(version, parts, rows.schema.jsonValue(), self._key, notes or {})

    def _compacted(self, commit: Commit) -> Commit:
        """Compact the newer parts into one. An older part is included only if it is no larger than their total size."""
        parts = list(commit.parts)
        sizes = list(commit.parts.values())
        num_retained = MAX_PARTS // 2
        while num_retained and sizes[num_retained - 1] <= sum(sizes[num_retained:]):
            num_retained -= 1
        merged_df = self._current(commit, parts[num_retained:])
        compacted_part = self._write_part(
            merged_df if num_retained else merged_df.filter(~col(DELETED))
        )
        return replace(
            commit, parts=dict(zip(parts[:num_retained], sizes)) | compacted_part
        )

    def _current(self, commit: Commit, parts: list[str]) -> DataFrame:
        """Return the rows of ``parts``, excluding those superseded by a later write with the same key."""
        df = self._scan(commit, parts)
        if not commit.key or len(parts) == 1:
            return df
        by_key = self._scan(commit, parts[1:]).groupBy(
            [col(name).alias(f"_{name}") for name in commit.key]
        )
        is_superseded = [
            *(col(name) == col(f"_{name}") for name in commit.key),
            col(VERSION) < col("_newest"),
        ]
        return df.join(
            by_key.agg(F.max(VERSION).alias("_newest")), is_superseded, "anti"
        )

    def _scan(self, commit: Commit, parts: Iterable[str]) -> DataFrame:
        schema = (
            StructType.fromJson(commit.schema)
            .add(VERSION, "integer")
            .add(DELETED, "boolean")
        )
        return self._reader().schema(schema).parquet(*map(self._folder.path_of, parts))

    def _reader(self) -> DataFrameReader:
        return self._spark.read


def _with_version_columns(
    rows: DataFrame, version: int, deleted: Column | bool = False
) -> DataFrame:
    return rows.withColumns({VERSION: lit(version), DELETED: lit(deleted)})


def overwrite_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    table = StoredTable(rows.sparkSession, path)
    table.replace(rows)
    return table.read()
