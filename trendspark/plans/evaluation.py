"""Queries that evaluate logged predictions against actual chart outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendspark.operators import evaluation
from trendspark.sources.tables import read_tables


def _read_labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.label_predictions(
        *read_tables(spark, data_dir, "prediction_log", "video_stats")
    )


def model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and exact ROC AUC per model."""
    return evaluation.model_scorecard(_read_labelled_predictions(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions by model, actual class and predicted class."""
    return evaluation.confusion_matrix(_read_labelled_predictions(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's per-class precision, recall and F1, plus two averages across classes."""
    return evaluation.classification_report(_read_labelled_predictions(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve for each model."""
    return evaluation.roc_curve(_read_labelled_predictions(spark, data_dir))


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC per model from a histogram, without sorting the prediction log."""
    return evaluation.roc_auc_approx(_read_labelled_predictions(spark, data_dir))


def potential_band_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed top-10 rate for each model's high, medium and low rating bands."""
    return evaluation.potential_band_outcomes(
        _read_labelled_predictions(spark, data_dir)
    )
