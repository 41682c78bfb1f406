"""Jobs that write channel, title and thumbnail features."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from trendspark.encoders.base import SIMPLE_ENCODERS, ImageEncoder, TitleEncoder
from trendspark.jobs.quarantine import screened
from trendspark.learning.model_store import save_artifacts, build_style_artifacts
from trendspark.learning.styles import PCA_COLUMNS, ThumbnailStyles
from trendspark.operators import pictures, thumbnails, trends
from trendspark.operators.channels import channel_features
from trendspark.operators.history import position_changes
from trendspark.operators.reports import CLUSTER_METRICS
from trendspark.operators.skew import spread
from trendspark.operators.titles import title_features
from trendspark.session import checkpoint, checkpoint_columns
from trendspark.sources.csv_files import write_csv
from trendspark.sources.stored import StoredTable, overwrite_table
from trendspark.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)

# Embeddings are computed in single precision but stored as doubles, so nearly half their bits are zero.
# Snappy compresses these poorly.
VECTOR_COMPRESSION = "zstd"


def write_channel_features(
    spark: SparkSession, data_dir: str, as_of: datetime, output: str
) -> DataFrame:
    """Write channel features as CSV, with ages relative to ``as_of``. Skip the write if there are no channels."""
    channels, statistics_log = read_tables(
        spark, data_dir, "channels", "channel_statistics_log"
    )
    features = checkpoint(channel_features(channels, statistics_log, as_of))
    if features.isEmpty():
        log.info("There are no channels, so no features are written")
    else:
        write_csv(features, output)
    return features


def write_title_features(
    spark: SparkSession,
    data_dir: str,
    output: str,
    encoder: TitleEncoder = SIMPLE_ENCODERS.title,
) -> DataFrame:
    """Overwrite ``output`` with each video's cleaned title and title embedding."""
    return overwrite_table(
        title_features(read_table(spark, data_dir, "videos"), encoder), output
    )


def write_thumbnail_embeddings(
    spark: SparkSession,
    data_dir: str,
    output: str,
    encoder: ImageEncoder = SIMPLE_ENCODERS.image,
    strict: bool = False,
) -> DataFrame:
    """Write one embedding per video with a readable canonical thumbnail, using the ``image_vectors`` schema.

    Rejected files are quarantined under ``output``. With ``strict``, a missing decoder fails the job.
    """
    canonical_files = thumbnails.filter_canonical_thumbnails(
        read_table(spark, data_dir, "thumbnail_files")
    )
    encoded = thumbnails.drop_rejected_bytes(
        thumbnails.encode_files(spread(canonical_files), encoder)
    )
    table = StoredTable(spark, output, compression=VECTOR_COMPRESSION)
    with table.replacing(
        encoded.select("video_id", "image_emb"), hidden=isnull("image_emb")
    ) as append:
        # Write embeddings once, directly to the table. Validation appends only those from the fallback decoder.
        validation_results = append(encoded).withColumn(
            "image_emb", lit(None).cast("array<double>")
        )
        validated = thumbnails.restore_rejected_bytes(
            validation_results, canonical_files
        )
        with screened(
            validated, encoder, pictures.FILE, col("file_name"), output, strict
        ) as retried:
            append(retried.dropna(subset="image_emb"))
    return table.read()


@contextmanager
def visual_features(
    moved: DataFrame,
    videos: DataFrame,
    files: DataFrame,
    encoder: ImageEncoder,
    output: str,
    strict: bool = False,
) -> Iterator[DataFrame]:
    """Yield the title, first and last rank, and image embedding of each video in ``moved`` with a readable thumbnail.

    Rejected thumbnails of videos in ``moved`` are quarantined under ``output``.
    """
    encoded = thumbnails.encode_video_thumbnails(moved, videos, files, encoder)
    with screened(
        encoded,
        encoder,
        pictures.FILE,
        thumbnails.thumbnail_name("video_id"),
        output,
        strict,
    ) as validated:
        yield validated.dropna(subset="image_emb")


def write_visual_features(
    spark: SparkSession,
    data_dir: str,
    output: str,
    encoder: ImageEncoder = SIMPLE_ENCODERS.image,
    strict: bool = False,
) -> DataFrame:
    """Write :func:`visual_features` for videos with rank changes. Skip the write if the result is empty."""
    video_stats, videos, files = read_tables(
        spark, data_dir, "video_stats", "videos", "thumbnail_files"
    )
    moved = trends.moving_videos(trends.chart_spans(video_stats))
    table = StoredTable(spark, output)
    previous_commit = table.latest()
    with visual_features(moved, videos, files, encoder, output, strict) as features:
        table.replace(features, unless_empty=True)
    if table.latest() == previous_commit:
        log.info(
            "No video that moved has a readable thumbnail, so no features are written"
        )
        return features.limit(0)
    return table.read()


def write_thumbnail_study(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Cluster the thumbnails of videos with rank changes and return each video's cluster and trend metrics.

    Writes the rows as CSV under ``table``, and the PCA projection and cluster centroids under ``styles``.
    """
    video_stats, image_vectors = read_tables(
        spark, data_dir, "video_stats", "image_vectors"
    )
    metrics = trends.trend_metrics(position_changes(video_stats)).select(
        "video_id", *CLUSTER_METRICS
    )
    features = checkpoint_columns(
        metrics.join(image_vectors.select("video_id", "image_emb"), "video_id")
    )
    styles = ThumbnailStyles.fit(features)
    save_artifacts(
        spark,
        build_style_artifacts(styles.projection, styles.clusters),
        f"{output}/styles",
    )
    clustered = styles.assign(features).select(
        "video_id", "thumbnail_cluster", *PCA_COLUMNS, *CLUSTER_METRICS
    )
    write_csv(clustered, f"{output}/table")
    return clustered
