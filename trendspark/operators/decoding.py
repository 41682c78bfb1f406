"""Fallback decoding with :mod:`Spark's image source <trendspark.sources.images>` for images with no Python decoder.

Rejected rows include their image bytes, so the original input is not read again and accepted rows are not reprocessed.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct, when

from trendspark.encoders.base import SIMPLE_ENCODERS, ImageEncoder
from trendspark.encoders.validity import ImageFault
from trendspark.functions.embeddings import (
    ENCODED_IMAGE_SCHEMA,
    encode_pictures,
    has_all_decoders,
    build_rejection_struct,
)
from trendspark.operators.skew import look_up
from trendspark.session import checkpoint_columns
from trendspark.sources.images import ImageSource, Materializer, digest

log = logging.getLogger(__name__)


def decode_with_fallback(
    materialized_df: DataFrame,
    encoder: ImageEncoder = SIMPLE_ENCODERS.image,
    keep: Materializer = checkpoint_columns,
    source: ImageSource = ImageSource(),
) -> DataFrame:
    """Retry images that had no decoder using ``source``.

    On success, ``refusal`` is cleared and ``image_emb`` is filled if that column exists. All other rows are unchanged.
    Duplicate images are decoded once. ``materialized_df`` is scanned several times, and ``keep`` materializes the
    result unless there is nothing to retry.
    """
    needs_fallback = col("refusal.fault").eqNullSafe(ImageFault.NO_DECODER.value)
    undecoded = materialized_df.filter(needs_fallback)
    if not (count := undecoded.count()):
        return materialized_df
    log.info(
        "%d pictures lack a decoder in Python and go to Spark's image source", count
    )
    encode = partial(encode_pictures, encoder=encoder)
    encoded = source.describe(
        undecoded.select("refusal.content"), count, encode, ENCODED_IMAGE_SCHEMA, keep
    )
    by_digest = encoded.select(
        col("digest").alias("_digest"), struct("vector", "fault").alias("_encoded")
    )
    retried = look_up(
        undecoded.withColumn("_digest", digest("refusal.content")), by_digest, "_digest"
    )
    fault = when(isnull("_encoded"), col("refusal.fault")).otherwise(
        col("_encoded.fault")
    )
    updated_columns = {
        "image_emb": col("_encoded.vector"),
        "refusal": build_rejection_struct(fault, col("refusal.content")),
    }
    return keep(
        materialized_df.filter(~needs_fallback).unionByName(
            retried.withColumns(updated_columns).select(*materialized_df.columns)
        )
    )


def apply_fallback_decoding(
    df: DataFrame, encoder: ImageEncoder = SIMPLE_ENCODERS.image
) -> DataFrame:
    """Checkpoint ``df`` and apply :func:`decode_with_fallback`. This is a no-op if the executors have Pillow."""
    return (
        df
        if has_all_decoders(df.sparkSession)
        else decode_with_fallback(checkpoint_columns(df), encoder)
    )
