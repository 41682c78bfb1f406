"""Queries over titles and stored embeddings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size

from trendspark.jobs.features import write_title_features
from trendspark.operators import reports, statistics, titles, trends
from trendspark.schemas import TABLES
from trendspark.session import run_concurrently, scratch_path
from trendspark.sources.csv_files import read_csv, write_csv
from trendspark.sources.tables import read_table, read_tables


def clean_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each title to lowercase words, in an ASCII-only variant and one that keeps Turkish letters."""
    return titles.clean_titles(read_table(spark, data_dir, "videos"))


def title_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each video's cleaned title and title embedding."""
    return write_title_features(spark, data_dir, scratch_path(spark, "title_features"))


def title_word_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title word's lift and chi-square for reaching the top 10, among videos with rank changes."""
    video_stats, videos = read_tables(spark, data_dir, "video_stats", "videos")
    return reports.title_word_report(
        trends.peak_from_samples(video_stats).filter("has_changes"), videos
    )


def wide_vector_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return title and image embeddings after a round trip through CSV files with one column per element."""

    def round_trip_csv(modality: str) -> DataFrame:
        table = f"{modality}_vectors"
        column = f"{modality}_emb"
        csv_dir = scratch_path(spark, table)
        write_csv(read_table(spark, data_dir, table), csv_dir)
        return read_csv(spark, csv_dir, TABLES[table]).select(
            lit(modality).alias("modality"),
            "video_id",
            size(column).alias("width"),
            col(column).alias("embedding"),
        )

    return reduce(
        DataFrame.union, run_concurrently(spark, round_trip_csv, ["title", "image"])
    )


def feature_medians_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range and approximate median of every embedding dimension in a single pass."""
    title_vectors, image_vectors = read_tables(
        spark, data_dir, "title_vectors", "image_vectors"
    )
    title_medians = statistics.approximate_medians(title_vectors, ["title_emb"])
    return title_medians.union(
        statistics.approximate_medians(image_vectors, ["image_emb"])
    )
