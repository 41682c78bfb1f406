"""Jobs that build the feature table and the labelled dataset."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trendspark.encoders.base import SIMPLE_ENCODERS, Encoders
from trendspark.functions.ratings import LABEL_COLUMN, TOP_RANK, get_label_column_name
from trendspark.functions.times import parse_instant
from trendspark.jobs.features import visual_features
from trendspark.jobs.ingest import download_thumbnails, get_saved_thumbnails
from trendspark.operators import audits, channels, dataset, trends
from trendspark.operators.history import position_changes
from trendspark.operators.profiling import null_counts
from trendspark.operators.titles import title_features
from trendspark.schemas import (
    CHANNEL_COUNTERS,
    CHANNEL_TABLES,
    CHART_TABLES,
    LABELLED_CSV_SCHEMA,
    TABLES,
    VIDEO_TABLES,
    require_columns,
)
from trendspark.session import checkpoint, run_concurrently, run_together
from trendspark.sources.csv_files import read_csv
from trendspark.sources.downloads import Fetcher
from trendspark.sources.stored import StoredTable, overwrite_table
from trendspark.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)


def read_video_features(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> dataset.VideoFeatures:
    """Read all feature table inputs except ranks from ``data_dir``."""
    *video_dfs, channels_df, statistics_log_df = read_tables(
        spark, data_dir, *VIDEO_TABLES, *CHANNEL_TABLES
    )
    channel_features_df = channels.channel_features(
        channels_df, statistics_log_df, as_of
    )
    return dataset.VideoFeatures(*video_dfs, channel_features_df, with_ties=True)


def read_videos_with_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first rank, last rank and label of each video in ``data_dir`` with at least two distinct ranks."""
    return trends.moving_videos(
        trends.chart_spans(read_table(spark, data_dir, "video_stats"))
    )


def read_training_rows(
    spark: SparkSession,
    data_dir: str,
    wanted: Sequence[str] = dataset.TRAINING_COLUMNS,
    moved: DataFrame | None = None,
) -> DataFrame:
    """Return one labelled feature row per video in ``data_dir``, or per video in ``moved`` if provided.

    The channel tables are read only if a column in ``wanted`` requires them.
    """
    channel_features_df = None
    if not set(wanted).isdisjoint(CHANNEL_COUNTERS):
        channels_df, statistics_log_df = read_tables(spark, data_dir, *CHANNEL_TABLES)
        channel_features_df = channels.join_channel_snapshots(
            channels_df, channels.current_snapshots(statistics_log_df)
        )
    elif "channel_country" in wanted:
        channel_features_df = channels.select_channel_profiles(
            read_table(spark, data_dir, "channels")
        )
    features = dataset.VideoFeatures(
        *read_tables(spark, data_dir, *VIDEO_TABLES), channel_features_df
    )
    return dataset.training_rows(
        read_videos_with_rank_changes(spark, data_dir) if moved is None else moved,
        features,
    )


def read_flat_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read IDs, labels and any available features from a CSV dataset. Fails if the label column is missing."""
    df = read_csv(
        spark,
        path,
        LABELLED_CSV_SCHEMA,
        optional=LABELLED_CSV_SCHEMA.keys() - {"video_id", LABEL_COLUMN},
    )
    int_types = {LABEL_COLUMN: "int", "thumbnail_cluster": "int", "stats_seq": "bigint"}
    return df.withColumns(
        {
            name: col(name).try_cast(int_types[name])
            for name in df.columns
            if name in int_types
        }
    )


def write_feature_table(
    spark: SparkSession, data_dir: str, as_of: datetime, output: str
) -> DataFrame:
    """Publish the feature table, and log the row count after each join and the null count per column."""
    features = read_video_features(spark, data_dir, as_of)
    # Checkpoint the only two inputs that aggregate a log, since both the table and its row counts use them.
    ranks_df, channel_features_df = run_concurrently(
        spark,
        checkpoint,
        [read_videos_with_rank_changes(spark, data_dir), features.channels],
    )
    features = replace(features, channels=channel_features_df)
    features_df, row_counts = run_together(
        spark,
        lambda: overwrite_table(dataset.feature_table(ranks_df, features), output),
        lambda: audits.join_row_counts(ranks_df, features).first(),
    )
    log.info("Rows after each merge: %s", row_counts.asDict())
    log.info(
        "Nulls per column: %s",
        features_df.agg(*null_counts(features_df)).first().asDict(),
    )
    return features_df


def write_labelled_dataset(
    features: DataFrame, changes: DataFrame, threshold: int, output: str
) -> DataFrame:
    """Label a feature table from a change log, publish it and log the label counts."""
    return _publish_labelled(
        dataset.labelled_dataset(features, changes, threshold), threshold, output
    )


def label_from_csv_log(
    features_df: DataFrame, log_path: str, threshold: int, output: str
) -> DataFrame:
    """Run :func:`write_labelled_dataset` with any CSV change log that has the four required columns.

    Unparseable timestamps are treated as null, and ranks may be formatted as decimals.
    """
    schema = dict(
        zip(trends.REQUIRED_CHANGE_COLUMNS, ("string", "double", "double", "string"))
    )
    rank_columns = {
        name: col(name).try_cast("int")
        for name, data_type in schema.items()
        if data_type == "double"
    }
    changes_df = read_csv(features_df.sparkSession, log_path, schema)
    changes_df = changes_df.withColumns(
        rank_columns | {"previous_timestamp": parse_instant("previous_timestamp")}
    )
    return write_labelled_dataset(features_df, changes_df, threshold, output)


def merge_and_label(
    spark: SparkSession, data_dir: str, as_of: datetime, output: str
) -> DataFrame:
    """Publish the labelled dataset for ``data_dir``, aggregating rank changes once for both ranks and labels."""
    outcomes_df = trends.trend_outcomes(
        position_changes(read_table(spark, data_dir, "video_stats"))
    )
    features = read_video_features(spark, data_dir, as_of)
    features = replace(features, channels=checkpoint(features.channels))
    return _publish_labelled(
        dataset.feature_table(
            outcomes_df, features, (*trends.PEAK_METRICS, LABEL_COLUMN)
        ),
        TOP_RANK,
        output,
    )


def _publish_labelled(labelled_df: DataFrame, threshold: int, output: str) -> DataFrame:
    labelled_df = overwrite_table(labelled_df, output)
    label_column = get_label_column_name(threshold)
    log.info(
        "Rows per value of %s: %s",
        label_column,
        dict(sorted(labelled_df.groupBy(label_column).count().collect())),
    )
    return labelled_df


def build_dataset(
    spark: SparkSession,
    data_dir: str,
    output: str,
    fetcher: Fetcher,
    as_of: datetime,
    encoders: Encoders = SIMPLE_ENCODERS,
    threshold: int = TOP_RANK,
    download_waves: int | None = None,
) -> DataFrame:
    """Build the labelled dataset from the four source tables, writing each stage to a subdirectory of ``output``.

    A stage is complete only once it is published. Rerunning with the same ``output`` reuses completed stages;
    use a new ``output`` to rebuild from newer sources or with different settings.
    """
    table_names = (*CHART_TABLES, *CHANNEL_TABLES)
    source_dfs = read_tables(spark, data_dir, *table_names)
    for name, source_df in zip(table_names, source_dfs):
        require_columns(source_df.columns, TABLES[name], name)
    videos_df, video_stats_df, *channel_dfs = source_dfs

    def run_stage(name: str, publish: Callable[[str], DataFrame]) -> DataFrame:
        table = StoredTable(spark, f"{output}/{name}")
        is_complete = table.exists() and not table.latest().notes.get("waves_left")
        stage_df = table.read() if is_complete else publish(f"{output}/{name}")
        log.info(
            "Stage %s: %d rows%s",
            name,
            stage_df.count(),
            " (reused)" if is_complete else "",
        )
        return stage_df

    independent_stages = {
        "thumbnails": lambda path: download_thumbnails(
            videos_df, fetcher, path, download_waves
        ),
        "position_changes": lambda path: overwrite_table(
            position_changes(video_stats_df, videos_df), path
        ),
        "title_vectors": lambda path: overwrite_table(
            title_features(videos_df, encoders.title), path
        ),
        "channel_features": lambda path: overwrite_table(
            channels.channel_features(*channel_dfs, as_of), path
        ),
    }
    stage_dfs = run_concurrently(
        spark,
        lambda name: run_stage(name, independent_stages[name]),
        independent_stages,
    )
    downloads_df, changes_df, title_vectors_df, channel_features_df = stage_dfs

    def encode_thumbnails(path: str) -> DataFrame:
        trend_metrics_df = trends.trend_metrics(changes_df)
        thumbnails_df = get_saved_thumbnails(downloads_df)
        with visual_features(
            trend_metrics_df, videos_df, thumbnails_df, encoders.image, path
        ) as encoded_df:
            return overwrite_table(encoded_df, path)

    image_vectors_df = run_stage("image_vectors", encode_thumbnails)
    features = dataset.VideoFeatures(
        image_vectors_df,
        title_vectors_df,
        videos_df,
        channel_features_df,
        with_ties=True,
    )
    features_df = dataset.feature_table(
        image_vectors_df.select("video_id", *trends.ENDPOINT_COLUMNS), features
    )
    return run_stage(
        "labelled_dataset",
        partial(write_labelled_dataset, features_df, changes_df, threshold),
    )
