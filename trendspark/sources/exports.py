"""Export data for external tools as plain files directly under the target directory.

An export is staged in the hidden sibling directory ``_<name>.history`` and then moved into place, so a job that fails
mid-write leaves the previous export intact. The replaced export is archived in the same sibling directory.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from trendspark.errors import ConcurrentWriteError, OutputPathConflictError
from trendspark.sources.locations import Location

_MARKER_FILE = "_EXPORT"


def export_files(
    rows: DataFrame,
    path: str,
    file_format: str,
    should_commit: Callable[[str], bool] | None = None,
    **options,
) -> bool:
    """Overwrite ``path`` with ``rows``. The path must be new, empty or a previous export.

    If given, ``should_commit`` is called with the staging directory once it is fully written. If it returns False,
    leave ``path`` unchanged and return False.
    """
    target = Location(rows.sparkSession, path)
    history_dir = _history_location(rows.sparkSession, path)
    if not (target / _MARKER_FILE).exists() and target.names():
        raise OutputPathConflictError(
            f"{path} holds something that is not an export; choose another folder"
        )
    write_id = uuid.uuid4().hex[:16]
    staging_dir = history_dir / f"draft-{write_id}"
    rows.write.save(staging_dir.uri, file_format, **options)
    if should_commit and not should_commit(staging_dir.uri):
        return False
    (staging_dir / _MARKER_FILE).create(b"")
    target_available = not target.exists() or target.move_to(
        history_dir / f"replaced-{write_id}"
    )
    if not (target_available and staging_dir.move_to(target)):
        raise ConcurrentWriteError(
            f"{staging_dir.uri} could not take the place of {target.uri}"
        )
    return True


def export(rows: DataFrame, path: str) -> DataFrame:
    """Export ``rows`` as Parquet with :func:`export_files` and return the data read back from ``path``."""
    export_files(rows, path, "parquet")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def list_stale_exports(spark: SparkSession, path: str) -> list[str]:
    """List replaced and uncommitted exports of ``path`` for a retention policy to delete while no job is running."""
    history_dir = _history_location(spark, path)
    return [(history_dir / name).uri for name in sorted(history_dir.names())]


def _history_location(spark: SparkSession, path: str) -> Location:
    parent, _, name = Location(spark, path).uri.rpartition("/")
    return Location(spark, f"{parent}/_{name}.history")
