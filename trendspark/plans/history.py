"""Rank history queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendspark.jobs import history as jobs
from trendspark.operators import history, trends
from trendspark.schemas import CHANGE_LOG_SCHEMA
from trendspark.session import scratch_path
from trendspark.sources.csv_files import read_csv, write_csv
from trendspark.sources.tables import read_table, read_tables


def read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``video_stats`` from ``data_dir`` and return its rank changes, without titles."""
    return history.position_changes(read_table(spark, data_dir, "video_stats"))


def position_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every rank change, with the time the video spent at its previous rank."""
    return jobs.write_change_log(
        spark, data_dir, scratch_path(spark, "position_changes")
    )


def position_changes_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change log after a lossless CSV round trip."""
    csv_dir = scratch_path(spark, "position_changes")
    write_csv(
        history.position_changes(
            *read_tables(spark, data_dir, "video_stats", "videos")
        ),
        csv_dir,
    )
    return read_csv(spark, csv_dir, CHANGE_LOG_SCHEMA)


def rank_history_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return all chart rows with titles and chronological row numbers per video."""
    return jobs.export_rank_history(
        spark, data_dir, scratch_path(spark, "rank_history")
    )


def trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each video's rank time series for plotting."""
    return jobs.write_trend_series(spark, data_dir, scratch_path(spark, "trend_series"))


def trend_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-10 label, start, end and peak ranks, and time to peak for videos with rank changes."""
    return trends.trend_outcomes(read_changes(spark, data_dir))


def trend_dynamics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the magnitude, count and speed of each video's rises and falls in rank."""
    return trends.trend_dynamics(read_changes(spark, data_dir))


def peak_from_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak rank and label of every sampled video, including those with no rank changes."""
    return trends.peak_from_samples(read_table(spark, data_dir, "video_stats"))


def distinct_videos_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of charted videos per day and overall."""
    return trends.distinct_videos_approx(read_table(spark, data_dir, "video_stats"))
