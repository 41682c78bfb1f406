"""Queries that score planned videos."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from trendspark.encoders.base import SIMPLE_ENCODERS
from trendspark.jobs import scoring as jobs
from trendspark.jobs.training import train_from_raw
from trendspark.learning.model import TrendModel
from trendspark.learning.model_store import load_model
from trendspark.learning.recipes import SERVING, Recipe
from trendspark.learning.styles import PCA_COLUMNS
from trendspark.operators import requests
from trendspark.operators.decoding import apply_fallback_decoding
from trendspark.session import scratch_path
from trendspark.sources.tables import read_table, table_path


def load_deployed_model(spark: SparkSession, data_dir: str) -> TrendModel:
    """Load ``serving_model`` from ``data_dir`` and check that it is compatible with the simple encoders."""
    return load_model(spark, table_path(data_dir, "serving_model")).require_encoders(
        SIMPLE_ENCODERS
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each scoring request and report its first error, if any."""
    return requests.validate_requests(read_table(spark, data_dir, "scoring_requests"))


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact feature vector passed to the deployed model for each valid request."""
    model = load_deployed_model(spark, data_dir)
    encoded_df = apply_fallback_decoding(
        requests.encode_requests(read_table(spark, data_dir, "scoring_requests"))
    )
    valid_df = requests.with_encoding_errors(encoded_df).filter(isnull("error"))
    return model.prepare(valid_df).select(
        "request_id", "thumbnail_cluster", *PCA_COLUMNS, "features"
    )


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request with the deployed model, then write and return the responses."""
    requests_df = read_table(spark, data_dir, "scoring_requests")
    return jobs.score_requests(
        requests_df,
        table_path(data_dir, "serving_model"),
        scratch_path(spark, "replies"),
    )


def rating_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title, thumbnail and channel contributions to the deployed model's score for each valid request."""
    requests_df = read_table(spark, data_dir, "scoring_requests")
    return jobs.explain_requests(
        requests_df,
        table_path(data_dir, "serving_model"),
        scratch_path(spark, "explanations"),
    )


def deployed_model_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the deployed model: return each video's score as of publication and its actual peak rank."""
    return jobs.audit_model(
        spark,
        data_dir,
        table_path(data_dir, "serving_model"),
        scratch_path(spark, "audit"),
    )


def raw_to_scored_requests(
    spark: SparkSession, data_dir: str, recipe: Recipe = SERVING
) -> DataFrame:
    """Train a model on raw titles and thumbnails, save and reload it, then score each request."""
    requests_df = read_table(spark, data_dir, "scoring_requests")
    training_result = train_from_raw(
        spark, data_dir, scratch_path(spark, "serving"), recipe=recipe
    )
    return jobs.score_requests(
        requests_df, training_result.model_path, scratch_path(spark, "replies")
    )
