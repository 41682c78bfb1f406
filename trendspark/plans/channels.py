"""Queries about channels and categories."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from trendspark.jobs.features import write_channel_features
from trendspark.operators import channels, profiling, reports, trends
from trendspark.plans.history import read_changes
from trendspark.session import scratch_path
from trendspark.sources.tables import read_table, read_tables

# Default reference timestamp for computing channel age in the named queries.
AS_OF = datetime(2025, 3, 1, tzinfo=UTC)


def channel_features(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute each channel's latest statistics, age and per-subscriber ratios; tied snapshots each produce a row."""
    return write_channel_features(
        spark, data_dir, as_of, scratch_path(spark, "channel_features")
    )


def channel_features_preview(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Preview the first five rows of the channel features without writing the table."""
    features = channels.channel_features(
        *read_tables(spark, data_dir, "channels", "channel_statistics_log"), as_of
    )
    return profiling.preview(features, ["channel_id", "stats_seq"])


def channel_stats_at_publication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each video to its channel's statistics as of the video's publication time."""
    return channels.stats_at_publication(
        *read_tables(spark, data_dir, "videos", "channel_statistics_log")
    )


def latest_channel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot of each logged channel and the number of rows tied on its timestamp."""
    return channels.latest_channel_stats(
        read_table(spark, data_dir, "channel_statistics_log")
    )


def channel_trend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each channel's subscribers, charted videos, top-10 videos, best video and total rank-change hours."""
    videos, channels_df, statistics_log = read_tables(
        spark, data_dir, "videos", "channels", "channel_statistics_log"
    )
    metrics = trends.trend_metrics(read_changes(spark, data_dir))
    return reports.channel_trend_summary(
        metrics, videos, channels_df, channels.current_snapshots(statistics_log)
    )


def success_by_channel_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top-10 rate and median peak rank of videos, grouped by channel subscriber tier."""
    video_stats, videos, statistics_log = read_tables(
        spark, data_dir, "video_stats", "videos", "channel_statistics_log"
    )
    changed_videos = trends.peak_from_samples(video_stats).filter("has_changes")
    return reports.success_by_channel_size(
        changed_videos, videos, channels.current_snapshots(statistics_log)
    )


def category_trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top-10 rate and mean trend metrics per video category and overall."""
    metrics = trends.trend_metrics(read_changes(spark, data_dir))
    return reports.category_trend_report(metrics, read_table(spark, data_dir, "videos"))
