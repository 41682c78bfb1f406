"""Spark session setup, the shared scratch directory and checkpoint helpers for truncating lineage."""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar
from weakref import WeakSet

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from trendspark.errors import TrendsparkError
from trendspark.sources.locations import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    ARROW_BATCH_SETTING: str(8 * 2**20),
}

_ship_lock = threading.Lock()
_shipped_contexts: WeakSet[SparkContext] = WeakSet()

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Omit ``master`` when using spark-submit."""
    builder = SparkSession.builder.appName("trendspark").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def checkpoint_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out: on a cluster, data in a machine's own temporary folder
    would be lost with that machine.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_dir and sc.master.partition("[")[0] != "local":
            raise TrendsparkError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="trendspark-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{checkpoint_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared checkpoint directory, preserving partitioning and order."""
    checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_columns(rows: DataFrame) -> DataFrame:
    """Truncate lineage like :func:`checkpoint`, but use Parquet to allow column pruning on wide DataFrames."""
    return _materialize_as_parquet(rows, scratch_path(rows.sparkSession, "rows"))


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like :func:`checkpoint_columns` whose tables are deleted when the context exits.

    The tables are written to a new, uniquely named directory, and only that directory is removed.
    """
    temp_dir = Location(spark, scratch_path(spark, "tables"))
    with temp_dir.temporary():
        yield lambda rows: _materialize_as_parquet(
            rows, (temp_dir / uuid.uuid4().hex).uri
        )


def _materialize_as_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, whether or not the executors have it installed."""
    package_dir = Path(__file__).parent
    with _ship_lock:
        # If the package is not a directory, it was imported from an archive that --py-files already distributes.
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        target = Location(spark, scratch_path(spark, package_dir.name) + ".zip")
        target.create(zip_buffer.getvalue())
        spark.sparkContext.addPyFile(target.uri)
        _shipped_contexts.add(spark.sparkContext)


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Run an independent Spark action for each item in a thread pool and return the results in input order."""
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_together(spark: SparkSession, *actions: Callable[[], Result]) -> list[Result]:
    """Run several zero-argument callables using :func:`run_concurrently`."""
    return run_concurrently(spark, lambda action: action(), actions)
