"""Queries that build and profile the merged datasets."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspark.functions.ratings import LABEL_COLUMN
from trendspark.jobs import datasets as jobs
from trendspark.operators import audits, dataset, profiling
from trendspark.operators.history import position_changes
from trendspark.operators.trends import ENDPOINT_COLUMNS, PEAK_METRICS
from trendspark.plans.channels import AS_OF
from trendspark.schemas import CHANNEL_COUNTERS
from trendspark.session import scratch_path
from trendspark.sources.csv_files import read_csv, write_csv
from trendspark.sources.downloads import create_replay_fetcher
from trendspark.sources.tables import read_table


def feature_table(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write and return the ranks, embeddings, metadata and channel features of each video whose rank changed."""
    return jobs.write_feature_table(
        spark, data_dir, as_of, scratch_path(spark, "feature_table")
    )


def labelled_dataset(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write and return the feature table joined with each video's peak metrics and top-10 label."""
    return jobs.merge_and_label(
        spark, data_dir, as_of, scratch_path(spark, "labelled_dataset")
    )


def labelled_dataset_csv_scan(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Round-trip the labelled dataset through a flat CSV table, the format used by external modelling tools."""
    labelled = labelled_dataset(spark, data_dir, as_of)
    output_dir = scratch_path(spark, "labelled_dataset")
    write_csv(labelled, output_dir)
    return read_csv(spark, output_dir, dict(labelled.dtypes))


def raw_to_labelled_dataset(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build the dataset in stages from raw tables and downloaded thumbnails, and return its model inputs and labels."""
    fetcher = create_replay_fetcher(read_table(spark, data_dir, "thumbnail_responses"))
    labelled = jobs.build_dataset(
        spark, data_dir, scratch_path(spark, "dataset_build"), fetcher, as_of
    )
    feature_columns = (
        *ENDPOINT_COLUMNS,
        "image_emb",
        "title_emb",
        *CHANNEL_COUNTERS,
        "channel_age_days",
    )
    return labelled.select(
        "video_id",
        "stats_seq",
        "channel_id",
        *feature_columns,
        *PEAK_METRICS,
        LABEL_COLUMN,
    )


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per video with its label and raw model inputs."""
    return jobs.read_training_rows(spark, data_dir)


def dataset_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and videos remaining at each pipeline stage, from the chart to the feature table."""
    video_stats = read_table(spark, data_dir, "video_stats")
    features = jobs.read_video_features(spark, data_dir, AS_OF)
    return audits.dataset_funnel(video_stats, position_changes(video_stats), features)


def null_profile(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the null count and null rate of each column in the feature table."""
    features = jobs.read_video_features(spark, data_dir, as_of)
    # Only null checks are needed, so truncate the embeddings to empty arrays to keep their data out of the joins.
    pruned_features = replace(
        features,
        image_vectors=features.image_vectors.withColumn(
            "image_emb", F.slice("image_emb", 1, 0)
        ),
        title_vectors=features.title_vectors.withColumn(
            "title_emb", F.slice("title_emb", 1, 0)
        ),
    )
    return profiling.null_profile(
        dataset.feature_table(
            jobs.read_videos_with_rank_changes(spark, data_dir), pruned_features
        )
    )


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the labelled dataset's class balance and whether it supports training and stratified splitting."""
    features = jobs.read_video_features(spark, data_dir, AS_OF)
    return audits.label_distribution(
        features.merge(jobs.read_videos_with_rank_changes(spark, data_dir)), "label"
    )
