"""Tables that are updated incrementally from new log rows.

Both classes first persist the new data in a batch, then update their output from all stored data that is still
unprocessed. The final commit records their progress. An interrupted merge leaves either the old or the new
output, and the next merge completes the work.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    struct,
    unix_micros,
    when,
)

from trendspark.operators import channels, dataset, trends
from trendspark.operators.history import (
    SAMPLE_COLUMNS,
    position_changes,
    select_valid_samples,
)
from trendspark.operators.skew import look_up
from trendspark.operators.versions import compare_versions
from trendspark.schemas import VIDEO_TABLES
from trendspark.session import (
    checkpoint,
    run_concurrently,
    run_together,
    temporary_tables,
)
from trendspark.sources.indexed import GROUP_ROWS, IndexedTable
from trendspark.sources.stored import StoredTable
from trendspark.sources.tables import read_tables

log = logging.getLogger(__name__)

_RUN_COLUMNS = ("video_id", "updated_at", "current_position")


class MergeMetrics(NamedTuple):
    """The number of videos in a batch with late-arriving samples, and the bytes of history read to replay them."""

    late_videos: int = 0
    history_bytes: int = 0


class ChangeLog:
    """An incrementally maintained log of rank changes, without titles.

    One state row per video holds its latest sample and its last run of equal ranks. Changes for in-order samples
    are computed from that row alone.

    A late-arriving sample can insert, update or delete changes, but only from its own timestamp onward. Its video is
    replayed from that point, starting with the run that was open at the time. An index locates the video's stored
    samples and changes in row groups of ``group_rows`` rows, which avoids scanning the history of other videos.
    """

    def __init__(self, spark: SparkSession, path: str, group_rows: int = GROUP_ROWS):
        self._spark = spark
        self._samples = IndexedTable(
            spark, f"{path}/samples", "updated_at", group_rows=group_rows
        )
        key = ("video_id", "change_timestamp", "seq")
        self._changes = IndexedTable(
            spark, f"{path}/changes", "change_timestamp", key, group_rows
        )
        self._last_runs = StoredTable(spark, f"{path}/last_runs", key="video_id")

    def read(self) -> DataFrame:
        return self._changes.read()

    def merge(self, video_stats: DataFrame) -> MergeMetrics:
        """Merge a batch of chart rows. Idempotent: previously merged rows have no effect."""
        batch = select_valid_samples(video_stats)
        if not self._samples.exists():
            self._samples.append(batch)
            return self._catch_up()
        self._catch_up()
        metrics = self._absorb(batch)
        log.info(
            "Merged a delivery; %d videos had late samples, for which %d bytes of history were read",
            *metrics,
        )
        return metrics

    def _catch_up(self) -> MergeMetrics:
        """Process stored samples not yet reflected in the log, from the initial load or an interrupted merge."""
        processed_version = self._last_runs.latest().notes.get("samples", 0)
        latest_version = self._samples.latest().version
        if not processed_version:
            with temporary_tables(self._spark) as materialize:
                summaries = materialize(_summarize_samples(self._samples.read()))
                self._changes.replace(
                    materialize(position_changes(self._samples.read(), sizes=summaries))
                )
                self._last_runs.replace(
                    _last_runs(summaries, self.read()),
                    notes={"samples": latest_version},
                )
        elif processed_version < latest_version:
            return self._absorb(
                self._samples.read(since=processed_version), is_stored=True
            )
        return MergeMetrics()

    def _absorb(self, batch: DataFrame, is_stored: bool = False) -> MergeMetrics:
        bytes_read = self._spark.sparkContext.accumulator(0)
        start_version = self._samples.latest().version
        with temporary_tables(self._spark) as materialize:
            affected = materialize(_flag_late_arrivals(batch, self._last_runs.read()))
            late_videos = affected.filter("is_late").select("video_id", "restart")
            restart = when(col("is_late"), unix_micros("restart"))
            late_count, min_restart, min_seq = affected.agg(
                count(restart), F.min(restart), F.min("min_seq")
            ).first()

            def fetch_replay_rows(table: IndexedTable) -> DataFrame:
                if not late_count:
                    return table.read().limit(0).join(late_videos, "video_id")
                return materialize(table.fetch(late_videos, min_restart, bytes_read))

            history, stale_changes = run_concurrently(
                self._spark, fetch_replay_rows, [self._samples, self._changes]
            )
            open_runs = _get_open_runs(affected, stale_changes)
            prior_samples = materialize(
                history.drop("restart").unionByName(open_runs, allowMissingColumns=True)
            )
            # Unless the batch's seq range overlaps the fetched history, all its rows are new and already summarized.
            new_samples, new_summaries = batch, affected
            if late_count and not history.filter(col("seq") >= min_seq).isEmpty():
                new_samples = materialize(batch.join(history, "seq", "anti"))
                new_summaries = _summarize_samples(new_samples)
            _, summaries = run_together(
                self._spark,
                lambda: is_stored
                or self._samples.append(new_samples.select(*SAMPLE_COLUMNS)),
                lambda: materialize(
                    _merge_summaries(new_summaries, _summarize_samples(prior_samples))
                ),
            )
            if is_stored or self._samples.latest().version > start_version:
                # Stored samples are sorted by video, so the extra scans for a hot key can skip all other videos.
                stored_samples = (
                    new_samples
                    if is_stored
                    else self._samples.read(since=start_version)
                )
                changes = position_changes(
                    stored_samples.unionByName(prior_samples), sizes=summaries
                )
                self._publish(
                    summaries,
                    materialize(compare_versions(stale_changes, changes, "seq")),
                )
        return MergeMetrics(late_count, bytes_read.value)

    def _publish(self, summaries: DataFrame, diff: DataFrame) -> None:
        action = col("action")
        upserts = diff.filter(action.isin("inserted", "updated")).drop("action")
        self._changes.upsert(upserts, deleted=diff.filter(action == "deleted"))
        last_runs = _last_runs(summaries, diff.filter(action != "deleted"))
        self._last_runs.upsert(
            last_runs, notes={"samples": self._samples.latest().version}
        )


def _summarize_samples(chart_samples: DataFrame) -> DataFrame:
    """Aggregate each video's first and latest sample, sample count and minimum ``seq`` in one pass."""
    return chart_samples.groupBy("video_id").agg(
        F.min(struct("updated_at", "seq", "current_position")).alias("first_sample"),
        F.max(struct("updated_at", "seq")).alias("newest"),
        count("*").alias("count"),
        F.min("seq").alias("min_seq"),
    )


def _merge_summaries(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two sets of summaries into each video's first sample, latest sample and total sample count."""
    by_video = left.unionByName(right, allowMissingColumns=True).groupBy("video_id")
    return by_video.agg(
        F.min("first_sample").alias("first_sample"),
        F.max("newest").alias("newest"),
        F.sum("count").alias("count"),
    )


def _flag_late_arrivals(batch: DataFrame, last_runs: DataFrame) -> DataFrame:
    """Join each video's batch summary to its last run, adding ``restart`` (earliest sample time) and ``is_late``."""
    joined = _summarize_samples(batch).join(
        last_runs.withColumnRenamed("newest", "newest_before"), "video_id", "left"
    )
    earliest = struct("first_sample.updated_at", "first_sample.seq")
    is_late = coalesce(earliest <= col("newest_before"), lit(False))
    return joined.withColumns(
        {"restart": col("first_sample.updated_at"), "is_late": is_late}
    ).drop("newest_before")


def _get_open_runs(affected: DataFrame, stale_changes: DataFrame) -> DataFrame:
    """Return the run from which to resume processing each video.

    Of the runs that end after a video's restart time or are still open, at most one started before that time.
    """
    closed_runs = stale_changes.withColumnsRenamed(
        {"previous_timestamp": "updated_at", "previous_position": "current_position"}
    )
    starts_before_restart = col("updated_at") < col("restart")
    current_runs = affected.filter(
        starts_before_restart | isnotnull("updated_at") & ~col("is_late")
    )
    return (
        closed_runs.filter(starts_before_restart)
        .select(*_RUN_COLUMNS)
        .union(current_runs.select(*_RUN_COLUMNS))
    )


def _last_runs(summaries: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each video's ``newest`` sample and the start of its last run: its last change, else its first sample."""
    sample = struct("updated_at", "seq", "current_position")
    change_samples = changes.withColumnsRenamed(
        {"change_timestamp": "updated_at", "new_position": "current_position"}
    )
    last_changes = change_samples.groupBy("video_id").agg(
        F.max(sample).alias("last_change")
    )
    run_starts = summaries.join(last_changes, "video_id", "left")
    run_starts = run_starts.withColumn("run", coalesce("last_change", "first_sample"))
    return run_starts.select(
        "video_id", "run.updated_at", "run.current_position", "newest"
    )


class TrainingTable:
    """An incrementally maintained table with one labelled feature row per video.

    Each video's chart span and each channel's latest snapshot are stored as state. New log rows are merged into
    that state, so a refresh never rereads old log rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spans = StoredTable(spark, f"{path}/spans", key="video_id")
        self._snapshots = StoredTable(spark, f"{path}/snapshots", key="channel_id")
        self._rows = StoredTable(spark, f"{path}/rows", key="video_id")

    def read(self) -> DataFrame:
        return self._rows.read()

    def refresh(
        self, video_stats: DataFrame, statistics_log: DataFrame, data_dir: str
    ) -> None:
        """Upsert the videos affected by new chart rows or new channel snapshots.

        Metadata and embeddings are read from ``data_dir``. Idempotent: previously merged rows have no effect.
        """
        *embeddings, videos, channel_rows = read_tables(
            video_stats.sparkSession, data_dir, *VIDEO_TABLES, "channels"
        )
        _absorb(
            self._spans,
            trends.chart_spans(video_stats),
            trends.combine_spans,
            "video_id",
        )
        _absorb(
            self._snapshots,
            channels.current_snapshots(statistics_log),
            channels.current_snapshots,
            "channel_id",
        )
        latest_versions = {
            "spans": self._spans.latest().version,
            "snapshots": self._snapshots.latest().version,
        }
        processed_versions = self._rows.latest().notes
        if latest_versions.items() <= processed_versions.items():
            return

        spans = self._spans.read()
        if processed_versions:
            snapshot_updates = look_up(
                videos,
                self._snapshots.read(since=processed_versions["snapshots"]),
                "channel_id",
                "semi",
            )
            span_updates = self._spans.read(since=processed_versions["spans"])
            spans = spans.join(
                span_updates.select("video_id").union(
                    snapshot_updates.select("video_id")
                ),
                "video_id",
                "semi",
            )
        enriched_channels = channels.join_channel_snapshots(
            channel_rows, self._snapshots.read()
        )
        features = dataset.VideoFeatures(*embeddings, videos, enriched_channels)
        self._rows.upsert(
            dataset.training_rows(trends.moving_videos(spans), features),
            notes=latest_versions,
        )


def _absorb(
    table: StoredTable,
    summaries: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    key: str,
) -> None:
    """Merge new per-key summaries with the existing ones and upsert only the rows that changed."""
    if table.exists():
        summaries = checkpoint(summaries)
        existing = table.read().join(summaries, key, "semi")
        summaries = combine(summaries.unionByName(existing)).subtract(existing)
    table.upsert(summaries)
