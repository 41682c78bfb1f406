"""Queries over thumbnails and their visual style clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, md5

from trendspark.jobs.features import write_thumbnail_study, write_visual_features
from trendspark.jobs.history import report_thumbnail_gaps
from trendspark.jobs.ingest import download_thumbnails
from trendspark.jobs.quarantine import quarantine_images
from trendspark.learning.model_store import save_artifacts, build_style_artifacts
from trendspark.learning.projection import Projection
from trendspark.learning.styles import PCA_COLUMNS, Clusters, with_pca_coordinates
from trendspark.operators import reports, thumbnails, trends
from trendspark.operators.decoding import apply_fallback_decoding
from trendspark.operators.skew import spread
from trendspark.plans.history import read_changes
from trendspark.plans.scoring import load_deployed_model
from trendspark.session import scratch_path
from trendspark.sources.downloads import fetch_thumbnails, create_replay_fetcher
from trendspark.sources.tables import read_table, read_tables


def thumbnail_download(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's thumbnail download outcome, replaying HTTP responses from ``thumbnail_responses``."""
    videos, responses = read_tables(spark, data_dir, "videos", "thumbnail_responses")
    downloads = download_thumbnails(
        videos, create_replay_fetcher(responses), scratch_path(spark, "thumbnails")
    )
    return downloads.drop("content")


def thumbnail_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs of charted videos with no thumbnail file and of orphaned thumbnails."""
    return report_thumbnail_gaps(
        *read_tables(spark, data_dir, "video_stats", "thumbnail_files")
    )


def thumbnail_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, pixel checksum and mean colour of every decodable thumbnail."""
    pixels = thumbnails.thumbnail_pixels(read_table(spark, data_dir, "thumbnail_files"))
    return pixels.withColumn("rgb", md5("rgb")).withColumnRenamed("rgb", "rgb_md5")


def picture_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine stored, downloaded and uploaded images that fail to decode, and list them with the failure reason."""
    table_names = (
        "thumbnail_files",
        "videos",
        "thumbnail_responses",
        "scoring_requests",
    )
    files, videos, responses, requests = read_tables(spark, data_dir, *table_names)
    downloads = fetch_thumbnails(videos, create_replay_fetcher(responses))
    return quarantine_images(
        scratch_path(spark, "quarantine"), files, downloads, requests
    ).drop("fault", "content")


def visual_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the thumbnail embedding, title, and start and end ranks of each video with rank changes."""
    return write_visual_features(
        spark, data_dir, scratch_path(spark, "visual_features")
    )


def thumbnail_pca(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a two-component PCA projection, and return each image embedding's coordinates."""
    vectors = read_table(spark, data_dir, "image_vectors")
    projection = Projection.fit(vectors, col("image_emb"), len(PCA_COLUMNS))
    save_artifacts(
        spark,
        build_style_artifacts(projection=projection),
        output or scratch_path(spark, "thumbnail_map"),
    )
    return with_pca_coordinates(vectors, projection).select("video_id", *PCA_COLUMNS)


def thumbnail_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save ten k-means centroids, and return each embedding's cluster and squared distance to its centroid."""
    vectors = read_table(spark, data_dir, "image_vectors")
    clusters = Clusters.fit(vectors, col("image_emb"))
    save_artifacts(
        spark,
        build_style_artifacts(clusters=clusters),
        output or scratch_path(spark, "thumbnail_centres"),
    )
    return clusters.assign(vectors, col("image_emb")).select(
        "video_id", "thumbnail_cluster", "squared_distance"
    )


def thumbnail_style_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a style cluster and PCA coordinates to each decodable thumbnail file using the deployed model."""
    styles = load_deployed_model(spark, data_dir).styles
    vectors = apply_fallback_decoding(
        thumbnails.encode_files(spread(read_table(spark, data_dir, "thumbnail_files")))
    )
    assignments = styles.assign(vectors.dropna(subset="image_emb"))
    return assignments.select(
        "file_name", "thumbnail_cluster", "squared_distance", *PCA_COLUMNS
    )


def thumbnail_trend_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trend metrics of videos with rank changes, with clusters and PCA coordinates fit on only those videos."""
    return write_thumbnail_study(
        spark, data_dir, scratch_path(spark, "thumbnail_study")
    )


def learnt_style_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean trend metrics for each newly fitted thumbnail cluster and overall."""
    return reports.cluster_trend_report(thumbnail_trend_table(spark, data_dir))


def cluster_trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean trend metrics for each of the deployed model's thumbnail clusters and overall."""
    clusters = load_deployed_model(spark, data_dir).styles.clusters
    metrics = trends.trend_metrics(read_changes(spark, data_dir)).select(
        "video_id", *reports.CLUSTER_METRICS
    )
    joined_df = thumbnails.with_thumbnail_vectors(
        metrics, read_table(spark, data_dir, "thumbnail_files")
    )
    return reports.cluster_trend_report(
        clusters.assign(apply_fallback_decoding(joined_df), col("image_emb"))
    )
