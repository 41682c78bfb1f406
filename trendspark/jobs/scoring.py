"""Jobs for batch scoring with a saved model, explaining predictions and backtesting them against chart outcomes."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from trendspark.encoders.base import SIMPLE_ENCODERS, Encoders
from trendspark.functions import text
from trendspark.functions.embeddings import UNREADABLE_IMAGE, embed_title
from trendspark.functions.ratings import LABEL_COLUMN, potential_band
from trendspark.jobs.experiments import log_evaluation_metrics
from trendspark.jobs.quarantine import screened, screened_requests
from trendspark.learning.explanations import EXPLANATION_COLUMNS, explain_scores
from trendspark.learning.model_store import load_model
from trendspark.operators import channels, pictures, thumbnails, trends
from trendspark.operators.titles import select_video_titles
from trendspark.schemas import CHANNEL_COUNTERS
from trendspark.sources.stored import overwrite_table
from trendspark.sources.tables import read_tables

log = logging.getLogger(__name__)


def score_requests(
    requests: DataFrame,
    model_path: str,
    output: str,
    encoders: Encoders = SIMPLE_ENCODERS,
    strict: bool = False,
) -> DataFrame:
    """Write one response per request using only the saved model, and quarantine rejected images under ``output``.

    An invalid request gets an ``error`` without failing the job. The job fails if the model is incomplete or was
    trained with different encoders, or, with ``strict``, if an image is rejected only for a missing decoder.
    """
    model = load_model(requests.sparkSession, model_path).require_encoders(encoders)
    with screened_requests(requests, encoders, output, strict) as encoded:
        return overwrite_table(model.reply(encoded), output)


def explain_requests(
    requests: DataFrame,
    model_path: str,
    output: str,
    encoders: Encoders = SIMPLE_ENCODERS,
) -> DataFrame:
    """Write the title, thumbnail and channel contributions to the log odds of each valid request.

    Invalid requests are counted in the log and excluded from the output.
    """
    model = load_model(requests.sparkSession, model_path).require_encoders(encoders)
    with screened_requests(requests, encoders, output) as encoded:
        _log_error_counts(encoded, "requests were explained")
        return overwrite_table(
            explain_scores(model, encoded.filter(isnull("error"))).select(
                "request_id", *EXPLANATION_COLUMNS
            ),
            output,
        )


def audit_model(
    spark: SparkSession,
    data_dir: str,
    model_path: str,
    output: str,
    encoders: Encoders = SIMPLE_ENCODERS,
) -> DataFrame:
    """Backtest the model by scoring each video in ``data_dir`` as of publication and joining its actual outcome.

    Features are the title, the canonical thumbnail and point-in-time channel statistics; missing statistics use the
    model's defaults. A video without a readable image gets an ``error``. Evaluation metrics are logged.
    """
    model = load_model(spark, model_path).require_encoders(encoders)
    table_names = ("videos", "thumbnail_files", "channel_statistics_log", "video_stats")
    videos, files, statistics_log, video_stats = read_tables(
        spark, data_dir, *table_names
    )
    channel_stats = channels.stats_at_publication(videos, statistics_log).select(
        "video_id", *CHANNEL_COUNTERS
    )
    encoded = thumbnails.with_thumbnail_vectors(
        select_video_titles(videos).join(channel_stats, "video_id"),
        files,
        encoders.image,
    )
    has_file = isnotnull("image_emb") | isnotnull("refusal")
    encoded = encoded.withColumn(
        "file_name", when(has_file, thumbnails.thumbnail_name("video_id"))
    )
    error = when(isnull("file_name"), "missing_image").when(
        isnull("image_emb"), UNREADABLE_IMAGE
    )
    title_emb = embed_title(
        when(error.isNull(), text.clean_title("title")), encoders.title
    )
    probability = when(error.isNull(), col("probability"))
    score_columns = (
        error.alias("error"),
        probability.alias("probability"),
        potential_band(probability).alias("band"),
    )
    outcomes = trends.peak_from_samples(video_stats).select(
        "video_id", "peak_position", col(LABEL_COLUMN).alias("label")
    )
    with screened(
        encoded, encoders.image, pictures.FILE, col("file_name"), output
    ) as features:
        scores = model.score(features.withColumn("title_emb", title_emb)).select(
            "video_id", *score_columns
        )
        audit = overwrite_table(scores.join(outcomes, "video_id", "left"), output)
    _log_error_counts(audit, "videos were rated")
    log_evaluation_metrics(
        audit.dropna(subset=["probability", "label"]).withColumn(
            "model_name", lit(model.name)
        )
    )
    return audit


def _log_error_counts(df: DataFrame, success_message: str) -> None:
    error_counts = dict(df.groupBy("error").count().collect())
    log.info(
        "%d %s; errors: %s",
        error_counts.pop(None, 0),
        success_message,
        dict(sorted(error_counts.items())),
    )
