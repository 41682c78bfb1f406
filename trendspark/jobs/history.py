"""Jobs that write and export rank history."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trendspark.errors import MissingInputError
from trendspark.operators import history
from trendspark.operators.thumbnails import reconcile_thumbnails
from trendspark.session import checkpoint, run_together
from trendspark.sources.csv_files import write_csv_if_not_empty
from trendspark.sources.exports import export
from trendspark.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)

MAX_EXAMPLE_IDS = 10


def write_change_log(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Write any rank changes as CSV, with video titles, and log missing and orphaned thumbnails."""
    video_stats, videos = read_tables(spark, data_dir, "video_stats", "videos")

    def write_changes() -> DataFrame:
        changes = history.position_changes(video_stats, videos)
        written = write_csv_if_not_empty(changes, output)
        if written is None:
            log.info("No video changed its rank, so no log is written")
            return changes.limit(0)
        return written

    def check_thumbnails() -> None:
        try:
            report_thumbnail_gaps(
                video_stats, read_table(spark, data_dir, "thumbnail_files")
            )
        except MissingInputError as exc:
            log.warning("Thumbnails were not checked: %s", exc)

    return run_together(spark, write_changes, check_thumbnails)[0]


def report_thumbnail_gaps(video_stats: DataFrame, files: DataFrame) -> DataFrame:
    """Log counts and example IDs of missing and orphaned thumbnails, and return all mismatches."""
    mismatches = checkpoint(reconcile_thumbnails(video_stats, files))
    counts = dict(mismatches.groupBy("problem").count().collect())
    for problem in ("missing", "orphan"):
        examples = (
            mismatches.filter(col("problem") == problem)
            .orderBy("video_id")
            .take(MAX_EXAMPLE_IDS)
        )
        log.info(
            "%d %s thumbnails, such as %s",
            counts.get(problem, 0),
            problem,
            [row.video_id for row in examples],
        )
    return mismatches


def export_rank_history(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Export all chart rows with titles as plain Parquet, sorted by video and history number within each file."""
    return export(
        history.rank_history(*read_tables(spark, data_dir, "video_stats", "videos")),
        output,
    )


def write_trend_series(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Export the data points, caption and file name of each video's rank plot as plain Parquet."""
    return export(
        history.trend_series(*read_tables(spark, data_dir, "video_stats", "videos")),
        output,
    )
