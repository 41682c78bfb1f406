"""Queries over the feature importance reports of earlier training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendspark.functions.vectors import element_name
from trendspark.jobs.ingest import store_importance_scores
from trendspark.learning.recipes import MOVEMENT_INPUTS
from trendspark.learning.scaling import NUMERIC_PREFIX
from trendspark.learning.styles import PCA_COLUMNS, build_style_vocabulary
from trendspark.operators import importances
from trendspark.schemas import CHANNEL_COUNTERS
from trendspark.session import scratch_path
from trendspark.sources.tables import read_table


def _read_importance_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return importances.importance_scores(
        importances.report_lines(read_table(spark, data_dir, "importance_reports"))
    )


def importance_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, write and return the feature importance scores in each text report."""
    reports = read_table(spark, data_dir, "importance_reports")
    return store_importance_scores(reports, scratch_path(spark, "importance_scores"))


def importance_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each report that has scores as text, with features deduplicated and sorted by descending importance."""
    return importances.format_reports(_read_importance_scores(spark, data_dir))


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 features by absolute score in each report."""
    return importances.top_features(_read_importance_scores(spark, data_dir))


def kept_features(
    spark: SparkSession, data_dir: str, title_width: int = 64
) -> DataFrame:
    """Return the features each report selects for the reduced model, given title embeddings of size ``title_width``."""
    title_features = (element_name("title_emb", index) for index in range(title_width))
    numeric = [
        NUMERIC_PREFIX + name
        for name in (*MOVEMENT_INPUTS, *PCA_COLUMNS, *CHANNEL_COUNTERS, *title_features)
    ]
    reports = read_table(spark, data_dir, "importance_reports")
    return importances.kept_features(
        reports, numeric + build_style_vocabulary().input_names
    )


def modality_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's importance share by modality: title, thumbnail, channel and other."""
    return importances.modality_importance(_read_importance_scores(spark, data_dir))
