"""Validation and encoding of scoring requests: a planned video's title, thumbnail and three channel counters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from trendspark.encoders.base import SIMPLE_ENCODERS, Encoders
from trendspark.functions import text
from trendspark.functions.embeddings import (
    UNREADABLE_IMAGE,
    detect_image_fault,
    build_rejection_struct,
    embed_title,
    with_image_embedding,
)
from trendspark.operators.decoding import apply_fallback_decoding
from trendspark.operators.skew import spread
from trendspark.schemas import require_columns

# Maps each request counter column to its model input column.
COUNTER_INPUTS = {
    "subscriber_count": "channel_subscriber_count",
    "channel_view_count": "channel_total_view_count",
    "channel_video_count": "channel_total_video_count",
}
REQUEST_COLUMNS = ("request_id", "title", "filename", "image", *COUNTER_INPUTS)


def _select_request_columns(requests: DataFrame) -> DataFrame:
    require_columns(requests.columns, REQUEST_COLUMNS, "scoring_requests")
    return requests.select(*REQUEST_COLUMNS)


def _validation_error() -> Column:
    """Return the first validation error that can be detected without decoding the image."""
    counter_cols = list(COUNTER_INPUTS)
    return (
        when(coalesce("title", lit("")) == "", "missing_title")
        .when(isnull("image"), "missing_image")
        .when(greatest(*map(isnull, counter_cols)), "missing_counter")
        .when(least(*counter_cols) < 0, "negative_counter")
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Return each request's delivery count and first error, if any. Only the validation results are aggregated."""
    validated_df = spread(_select_request_columns(requests)).withColumn(
        "fault", detect_image_fault("image")
    )
    rejection = build_rejection_struct(col("fault"), col("image")).alias("refusal")
    validated_df = apply_fallback_decoding(
        validated_df.select(
            "request_id", _validation_error().alias("form_error"), rejection
        )
    )
    error = coalesce("form_error", when(isnotnull("refusal.fault"), UNREADABLE_IMAGE))
    validation_results = validated_df.groupBy("request_id", error.alias("error")).agg(
        count("*").alias("deliveries")
    )
    return validation_results.select(
        "request_id", "deliveries", isnull("error").alias("is_valid"), "error"
    )


def encode_requests(
    requests: DataFrame, encoders: Encoders = SIMPLE_ENCODERS
) -> DataFrame:
    """Return one row per request with its ``error`` or its raw model inputs, named and cleaned as in training.

    ``refusal`` is populated for rejected images. Duplicate deliveries are rare and images are large, so images are
    encoded on read, before deduplication, and only rejected ones are shuffled.
    """
    is_valid = isnull("error")
    validated_df = spread(_select_request_columns(requests)).withColumn(
        "error", _validation_error()
    )
    title_emb = embed_title(
        when(is_valid, text.clean_title("title")), encoders.title, forgiving=True
    )
    return (
        with_image_embedding(
            validated_df.withColumn("title_emb", title_emb),
            when(is_valid, col("image")),
            encoders.image,
        )
        .transform(with_encoding_errors)
        .withColumnsRenamed(COUNTER_INPUTS)
        .drop("image")
        .dropDuplicates(["request_id"])
    )


def with_encoding_errors(encoded: DataFrame) -> DataFrame:
    """Update ``error`` for each well-formed request to indicate which embedding is null, if any."""
    encoding_error = when(isnull("image_emb"), UNREADABLE_IMAGE).when(
        isnull("title_emb"), "unreadable_title"
    )
    return encoded.withColumn(
        "error", when(_is_well_formed(), encoding_error).otherwise(col("error"))
    )


def _is_well_formed() -> Column:
    return isnull("error") | col("error").startswith("unreadable")


def checked_upload_id() -> Column:
    """Return an encoded request's ID if its image went through validation, otherwise null."""
    return when(_is_well_formed(), col("request_id"))
