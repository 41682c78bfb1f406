"""Streaming queries that incrementally update stored tables.

No query uses a watermark, because late rows must be processed regardless of their delay. Spark may replay the last
micro-batch after a restart, so every write here is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from trendspark.encoders.base import SIMPLE_ENCODERS, Encoders, ImageEncoder
from trendspark.jobs.incremental import ChangeLog
from trendspark.jobs.quarantine import check_decoders, screened, screened_requests
from trendspark.learning.model_store import load_model
from trendspark.operators import channels, pictures, trends
from trendspark.operators.thumbnails import encode_files, with_image_error
from trendspark.sources.stored import StoredTable
from trendspark.streaming.arrivals import build_checkpointed_writer


def start_change_log_stream(
    video_stats: DataFrame, output_path: str, interval: str | None = None
) -> StreamingQuery:
    """Merge each batch of chart rows into the :class:`~trendspark.jobs.incremental.ChangeLog` at ``output_path``."""

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        ChangeLog(batch_df.sparkSession, output_path).merge(batch_df)

    return (
        build_checkpointed_writer(video_stats, output_path, interval)
        .foreachBatch(merge_batch)
        .start()
    )


def start_video_labels_stream(
    video_stats: DataFrame, output_path: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert each charted video's latest rank, best rank and label. The state store holds one row per video."""
    return _start_upsert_stream(
        trends.current_labels(trends.chart_spans(video_stats)),
        "video_id",
        output_path,
        interval,
    )


def start_channel_features_stream(
    statistics_log: DataFrame,
    channels_df: DataFrame,
    output_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each known channel's features from its latest snapshot. The state store holds one row per channel."""
    metadata_df = channels_df.select("channel_id", "title", "country")
    joined_df = channels.join_channel_snapshots(
        metadata_df, channels.current_snapshots(statistics_log), "inner"
    )
    features = channels.with_subscriber_ratios(joined_df)
    columns = (name for name in channels.CHANNEL_FEATURES if name in features.columns)
    return _start_upsert_stream(
        features.select("channel_id", "stats_seq", *columns),
        "channel_id",
        output_path,
        interval,
    )


def start_scoring_stream(
    requests: DataFrame,
    model_path: str,
    output_path: str,
    encoders: Encoders = SIMPLE_ENCODERS,
    interval: str | None = None,
    strict: bool = False,
) -> StreamingQuery:
    """Score each request once, deduplicating against stored responses so no state accumulates on the executors.

    Rejected images are quarantined alongside the responses and do not fail the query. With ``strict``, the query does
    not start unless the executors can decode every image format.
    """
    model = load_model(requests.sparkSession, model_path).require_encoders(encoders)
    check_decoders(requests.sparkSession, required=strict)

    def score_batch(batch_df: DataFrame, _: int) -> None:
        table = StoredTable(batch_df.sparkSession, output_path)
        with screened_requests(
            table.unseen(batch_df, "request_id"), encoders, output_path, adding=True
        ) as encoded_df:
            table.append(model.reply(encoded_df))

    return (
        build_checkpointed_writer(requests, output_path, interval)
        .foreachBatch(score_batch)
        .start()
    )


def start_thumbnail_embeddings_stream(
    files: DataFrame,
    output_path: str,
    encoder: ImageEncoder = SIMPLE_ENCODERS.image,
    interval: str | None = None,
) -> StreamingQuery:
    """Encode image files as they arrive, and quarantine rejected files alongside the embeddings.

    The batch ID is committed together with the embeddings, so a replayed micro-batch is skipped.
    """
    check_decoders(files.sparkSession)

    def encode_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = StoredTable(batch_df.sparkSession, output_path)
        commit_metadata = {"batch": batch_id}
        if table.latest().notes == commit_metadata:
            return
        encoded_df = encode_files(batch_df, encoder)
        with screened(
            encoded_df,
            encoder,
            pictures.FILE,
            col("file_name"),
            output_path,
            adding=True,
        ) as validated_df:
            table.append(with_image_error(validated_df), commit_metadata)

    return (
        build_checkpointed_writer(files, output_path, interval)
        .foreachBatch(encode_batch)
        .start()
    )


def _start_upsert_stream(
    df: DataFrame, key_column: str, output_path: str, interval: str | None
) -> StreamingQuery:
    def upsert_batch(updates_df: DataFrame, _: int) -> None:
        StoredTable(updates_df.sparkSession, output_path, key_column).upsert(updates_df)

    return (
        build_checkpointed_writer(df, output_path, interval)
        .outputMode("update")
        .foreachBatch(upsert_batch)
        .start()
    )
