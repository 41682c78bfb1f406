"""Quarantine rejected images with their rejection reasons, rather than failing the job or silently dropping them."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from trendspark.encoders.base import Encoders, ImageEncoder
from trendspark.encoders.validity import ImageFault
from trendspark.errors import MissingInputError, MissingImageDecoderError
from trendspark.functions.embeddings import has_all_decoders
from trendspark.operators import pictures
from trendspark.operators.decoding import decode_with_fallback
from trendspark.operators.requests import (
    checked_upload_id,
    encode_requests,
    with_encoding_errors,
)
from trendspark.session import run_together, temporary_tables
from trendspark.sources.stored import StoredTable

log = logging.getLogger(__name__)

_MISSING_PILLOW_MESSAGE = "The executors lack Pillow, so some valid pictures cannot be decoded; install trendspark[jpeg]"


def check_decoders(spark: SparkSession, required: bool = False) -> None:
    """Check that the executors can decode every image format. If not, warn, or raise when ``required`` is set."""
    if has_all_decoders(spark):
        return
    if required:
        raise MissingImageDecoderError(_MISSING_PILLOW_MESSAGE)
    log.warning(_MISSING_PILLOW_MESSAGE)


class Quarantine:
    """A table of rejected images, keyed by source and image ID, with the rejection reason, fault and raw bytes."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._table = StoredTable(spark, path, key=("source", "picture_id"))

    @classmethod
    def beside(cls, spark: SparkSession, output: str) -> Quarantine:
        """Return the quarantine for the job that writes to ``output``."""
        return cls(spark, f"{output}/refused_pictures")

    def read(self) -> DataFrame:
        return self._table.read()

    def record(
        self,
        validation_results: DataFrame,
        replace_sources: Collection[str] = (),
        strict: bool = False,
    ) -> None:
        """Idempotently upsert the rejected images from materialized validation results and log their counts.

        Existing rows for ``replace_sources`` are deleted. With ``strict``, images rejected only for a missing decoder
        raise :class:`MissingImageDecoderError` after they are written; corrupt images never raise.
        """
        stale_rows = (
            self.read().filter(col("source").isin(*replace_sources))
            if replace_sources and self._table.exists()
            else None
        )
        _, counts = run_together(
            self._spark,
            lambda: self._table.upsert(
                pictures.select_rejected_images(validation_results), deleted=stale_rows
            ),
            pictures.count_validation_results(validation_results).collect,
        )
        for source in sorted({*replace_sources, *(row.source for row in counts)}):
            self._report(source, [row for row in counts if row.source == source])
        if strict and any(row.fault == ImageFault.NO_DECODER for row in counts):
            raise MissingImageDecoderError(
                f"{_MISSING_PILLOW_MESSAGE}. The pictures that need it are kept at {self._path}"
            )

    def _report(self, source: str, counts: list[Row]) -> None:
        reason_counts, fault_counts = Counter(), Counter()
        for row in counts:
            reason_counts[row.reason] += row.pictures
            fault_counts[row.fault] += row.pictures
        total = reason_counts.total()
        accepted = reason_counts.pop(None, 0)
        rejected = dict(sorted(reason_counts.items()))
        log.info(
            "%s pictures: %d checked, %d accepted, refused %s",
            source,
            total,
            accepted,
            rejected,
        )
        if maybe_valid := {
            fault: fault_counts[fault]
            for fault in sorted(fault_counts.keys() - {None, ImageFault.DAMAGED})
        }:
            log.warning(
                "%s pictures that may be valid were refused: %s; see %s",
                source,
                maybe_valid,
                self._path,
            )


@contextmanager
def screened(
    encoded: DataFrame,
    encoder: ImageEncoder,
    source: str,
    picture_id: Column,
    output: str,
    strict: bool = False,
    adding: bool = False,
) -> Iterator[DataFrame]:
    """Materialize ``encoded``, quarantine its rejected images under ``output``, and yield the rows.

    Images with no decoder fall back to Spark's image data source, where possible, and are passed to ``encoder``.
    ``picture_id`` is null for rows whose image was not validated. Rejections replace those of the previous run unless
    ``adding`` is set. They are written first, so published results always have their rejection reasons on record.
    """
    spark = encoded.sparkSession
    if not adding:
        check_decoders(spark)
    with temporary_tables(spark) as materialize:
        decoded = decode_with_fallback(materialize(encoded), encoder, materialize)
        validation_results = pictures.extract_validation_results(
            decoded, source, picture_id
        ).dropna(subset="picture_id")
        Quarantine.beside(spark, output).record(
            validation_results, () if adding else [source], strict
        )
        yield decoded.drop("refusal")


@contextmanager
def screened_requests(
    requests: DataFrame,
    encoders: Encoders,
    output: str,
    strict: bool = False,
    adding: bool = False,
) -> Iterator[DataFrame]:
    """Yield one row per request with its ``error`` or raw features, quarantining images via :func:`screened`."""
    encoded = encode_requests(requests, encoders)
    with screened(
        encoded,
        encoders.image,
        pictures.REQUEST,
        checked_upload_id(),
        output,
        strict,
        adding,
    ) as validated:
        yield with_encoding_errors(validated)


def quarantine_images(
    output: str,
    files: DataFrame | None = None,
    downloads: DataFrame | None = None,
    requests: DataFrame | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate all images in the given sources and return the quarantine table at ``output``.

    A rerun replaces only the rows for the given sources. With ``strict``, the job fails if any image was rejected
    only because of a missing decoder.
    """
    validators = {
        pictures.FILE: (pictures.check_files, files),
        pictures.DOWNLOAD: (pictures.check_downloads, downloads),
        pictures.REQUEST: (pictures.check_uploads, requests),
    }
    results_by_source = {
        source: validate(df)
        for source, (validate, df) in validators.items()
        if df is not None
    }
    if not results_by_source:
        raise MissingInputError("Give files, downloads or requests to check")
    results = reduce(DataFrame.union, results_by_source.values())
    check_decoders(results.sparkSession)
    quarantine = Quarantine(results.sparkSession, output)
    with temporary_tables(results.sparkSession) as materialize:
        quarantine.record(
            decode_with_fallback(materialize(results), keep=materialize),
            list(results_by_source),
            strict,
        )
    return quarantine.read()
