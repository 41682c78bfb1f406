"""Image validation for all sources, producing rows of ``source``, ``picture_id`` and ``refusal``.

``refusal`` is null for a valid image. Otherwise it holds the :class:`~trendspark.encoders.validity.ImageFault` and
the original bytes, so only rejected images ever leave the task that read them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, length, lit, md5, startswith, when

from trendspark.encoders.validity import JPEG_SIGNATURE, PNG_SIGNATURE
from trendspark.functions.embeddings import detect_image_fault, build_rejection_struct
from trendspark.operators.skew import spread
from trendspark.operators.thumbnails import filter_image_files
from trendspark.schemas import require_columns

FILE = "file"
DOWNLOAD = "download"
REQUEST = "request"


def check_files(files: DataFrame) -> DataFrame:
    """Validate each ``*.jpg`` file and return the results keyed by file name."""
    return _validate_images(filter_image_files(files), FILE, "file_name", "content")


def check_downloads(downloads: DataFrame) -> DataFrame:
    """Validate each saved download and return the results keyed by video ID."""
    require_columns(downloads.columns, ["outcome"], "The table of downloads")
    return _validate_images(
        downloads.filter(col("outcome") == "saved"), DOWNLOAD, "video_id", "content"
    )


def check_uploads(requests: DataFrame) -> DataFrame:
    """Validate each request's image, if present, and deduplicate the results of repeated deliveries."""
    return _validate_images(requests, REQUEST, "request_id", "image").distinct()


def _validate_images(
    df: DataFrame, source: str, id_col: str, content_col: str
) -> DataFrame:
    require_columns(df.columns, [id_col, content_col], f"The table of {source}s")
    images = spread(df.select(id_col, content_col).dropna(subset=content_col))
    validated_df = images.withColumn("fault", detect_image_fault(content_col))
    return extract_validation_results(
        validated_df.withColumn(
            "refusal", build_rejection_struct(col("fault"), col(content_col))
        ),
        source,
        col(id_col),
    )


def extract_validation_results(
    df: DataFrame, source: str, image_id: Column
) -> DataFrame:
    """Extract validation results from the ``refusal`` column of encoded rows."""
    return df.select(
        lit(source).alias("source"),
        image_id.cast("string").alias("picture_id"),
        "refusal",
    )


def reason(content: Column) -> Column:
    """Derive the rejection reason from the file signature. Return null for null content."""
    return (
        when(length(content) == 0, "empty")
        .when(startswith(content, lit(PNG_SIGNATURE)), "unreadable_png")
        .when(startswith(content, lit(JPEG_SIGNATURE)), "unreadable_jpeg")
        .when(content.isNotNull(), "unknown_format")
    )


def select_rejected_images(validation_results: DataFrame) -> DataFrame:
    """Return one row per rejected image, with its diagnostics and original bytes."""
    content = col("refusal.content")
    return validation_results.dropna(subset="refusal").select(
        "source",
        "picture_id",
        reason(content).alias("reason"),
        length(content).cast("bigint").alias("byte_count"),
        md5(content).alias("content_md5"),
        "refusal.fault",
        content,
    )


def count_validation_results(validation_results: DataFrame) -> DataFrame:
    """Count images by source, reason and fault. Reason and fault are null for valid images."""
    grouped = validation_results.groupBy(
        "source", reason(col("refusal.content")).alias("reason"), "refusal.fault"
    )
    return grouped.agg(count("*").alias("pictures"))
