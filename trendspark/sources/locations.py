"""Shared storage operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import copy
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote, unquote

from pyarrow import NativeFile, fs
from pyspark.sql import DataFrame, SparkSession

TEMP_SUFFIX = ".trendspark-draft"

_URI = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*):(?://(?P<authority>[^/]*))?(?P<path>.*)", re.DOTALL
)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class Location:
    """A path on the cluster's Hadoop file system, resolved exactly as ``spark.read`` would resolve it."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._files.makeQualified(self._path).toString()

    def __truediv__(self, name: str) -> Location:
        return self._extended(f"/{name}")

    def _extended(self, suffix: str) -> Location:
        location = copy.copy(self)
        location._path, location.uri = self._path.suffix(suffix), self.uri + suffix
        return location

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self.exists() and self._files.getFileStatus(self._path).isDirectory()

    def names(self) -> list[str]:
        """The names of the entries of this folder; none if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files in this folder."""
        return self._files.getContentSummary(self._path).getLength()

    def read(self) -> bytes:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, content: bytes) -> bool:
        """Atomically create a small file. Return False if it already exists."""
        temp_file = self._extended(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return temp_file.move_to(self)

    def make_folder(self) -> bool:
        """Create this folder and its parents if they are missing. Return False on failure."""
        return self._files.mkdirs(self._path)

    def move_to(self, target: Location) -> bool:
        """Rename this file or folder. Return False if the target already exists."""
        return not target.exists() and self._files.rename(self._path, target._path)

    @contextmanager
    def temporary(self, keep_on_error: bool = False) -> Iterator[None]:
        """Create this folder and delete it on exit. Raise ``FileExistsError`` if the path already exists."""
        if self.exists() or not self.make_folder():
            raise FileExistsError(self.uri)
        succeeded = False
        try:
            yield
            succeeded = True
        finally:
            if succeeded or not keep_on_error:
                self._files.delete(self._path, True)


def get_input_files_under_limit(df: DataFrame, limit: int) -> list[Location]:
    """Return the input files of ``df`` if there are fewer than ``limit``, else ``[]``. Long lists stay in the JVM."""
    uris = df._jdf.inputFiles()
    count = len(uris)
    return [
        Location(df.sparkSession, unquote(uris[index]))
        for index in range(count if count < limit else 0)
    ]


def is_mounted(uri: str) -> bool:
    """Return whether tasks access a :attr:`Location.uri` through the local file system."""
    uri_match = _URI.fullmatch(uri)
    return uri_match is None or uri_match["scheme"] == "file"


def task_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a :attr:`Location.uri` to an Arrow file system and path for Python tasks, which have no JVM."""
    uri_match = _URI.fullmatch(uri)
    if is_mounted(uri):
        return fs.LocalFileSystem(), uri_match["path"] if uri_match else uri
    scheme = _ARROW_SCHEMES.get(uri_match["scheme"], uri_match["scheme"])
    return fs.FileSystem.from_uri(
        f"{scheme}://{uri_match['authority'] or ''}{quote(uri_match['path'])}"
    )


def open_in_task(uri: str) -> NativeFile:
    """Open a file on shared storage for random-access reads."""
    filesystem, path = task_filesystem(uri)
    return filesystem.open_input_file(path)


def read_in_task(uri: str) -> bytes:
    """Read the contents of a file on shared storage."""
    with open_in_task(uri) as source:
        return source.read()


@contextmanager
def replacing_in_task(
    files: fs.FileSystem, path: str, drafts: str | None = None
) -> Iterator[NativeFile]:
    """Yield an output stream to a hidden temp file that replaces ``path`` when the block succeeds.

    A task that fails mid-write leaves the existing file intact and at worst an orphaned temp file. The temp file is
    created next to the target, or in the ``drafts`` folder on the same file system.
    """
    temp_path = f"{drafts or path.rpartition('/')[0]}/.{uuid.uuid4().hex}{TEMP_SUFFIX}"
    with files.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    try:
        files.move(temp_path, path)
    except OSError:
        # HDFS cannot rename over an existing file. The temp file retains the full content until the copy completes.
        files.copy_file(temp_path, path)
        files.delete_file(temp_path)
