"""Incremental queries that load a table as of a cutoff, merge in later log rows, and diff the two versions."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from trendspark.jobs.incremental import ChangeLog, TrainingTable
from trendspark.operators.trends import ENDPOINT_COLUMNS
from trendspark.operators.versions import compare_versions
from trendspark.schemas import CHANNEL_COUNTERS
from trendspark.session import scratch_path
from trendspark.sources.tables import read_table, read_tables

# Default start time of the incremental batch.
CUTOFF = datetime(2025, 2, 1, tzinfo=UTC)


def _split_into_batches(
    df: DataFrame, is_initial: Column
) -> tuple[DataFrame, DataFrame]:
    return df.filter(is_initial), df.filter(~is_initial.eqNullSafe(True))


def position_changes_merge(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return every change log row present before or after a merge, with its merge action.

    The incremental batch starts at the lowest ``seq`` sampled at or after ``cutoff``. It therefore also contains
    late-arriving samples from before the cutoff, which can update or delete existing change log rows.
    """
    video_stats = read_table(spark, data_dir, "video_stats")
    (split_seq,) = (
        video_stats.filter(col("updated_at") >= cutoff).agg(F.min("seq")).first()
    )
    initial, delta = _split_into_batches(
        video_stats, lit(True) if split_seq is None else col("seq") < split_seq
    )
    change_log = ChangeLog(spark, scratch_path(spark, "change_log"))
    change_log.merge(initial)
    before = change_log.read()
    change_log.merge(delta)
    return compare_versions(before, change_log.read(), "seq")


def training_rows_upsert(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Upsert rows from ``cutoff`` onward and return each training video's label, ranks, counters and merge action."""
    video_stats, statistics_log = read_tables(
        spark, data_dir, "video_stats", "channel_statistics_log"
    )
    old_samples, new_samples = _split_into_batches(
        video_stats, col("updated_at") < cutoff
    )
    old_snapshots, new_snapshots = _split_into_batches(
        statistics_log, col("logged_at") < cutoff
    )
    table = TrainingTable(spark, scratch_path(spark, "training_table"))
    table.refresh(old_samples, old_snapshots, data_dir)
    before = table.read()
    table.refresh(new_samples, new_snapshots, data_dir)
    after = table.read().select(
        "video_id", "label", *ENDPOINT_COLUMNS, *CHANNEL_COUNTERS
    )
    return compare_versions(before, after, "video_id", previous=["label"])
