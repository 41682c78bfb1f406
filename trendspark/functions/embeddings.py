"""Column expressions that run an encoder over Arrow batches of titles or image bytes.

Errors caused by an individual image are recorded as a fault code on its row and never fail the task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct, when

from trendspark.encoders.base import ImageEncoder, TitleEncoder
from trendspark.encoders.pixels import decode_batches, load_pillow
from trendspark.encoders.validity import ImageFault
from trendspark.functions.vectors import from_matrix
from trendspark.session import ship_package

UNREADABLE_IMAGE = "unreadable_image"
ENCODED_IMAGE_SCHEMA = "vector array<double>, fault string"
# Spark sizes Arrow batches by their input, but an embedding can be 100 times the size of its title.
ENCODING_BATCH_SIZE = 1024

# Known-good inputs that any working encoder accepts.
_PROBE_TITLE = "title"
_PROBE_IMAGE = np.arange(3 * 64 * 64).astype(np.uint8).reshape(64, 64, 3)

_decoder_support_cache: WeakKeyDictionary[SparkContext, bool] = WeakKeyDictionary()


def embed_title(
    cleaned_title: Column | str, encoder: TitleEncoder, forgiving: bool = False
) -> Column:
    """Return the embedding of a cleaned title: a zero vector for an empty title and null for a null title.

    If ``forgiving`` is set, a title that fails to encode also returns null instead of failing the job.
    """

    def encode(titles: list[str]) -> pa.Array:
        vectors = np.zeros((len(titles), encoder.width))
        non_empty_indexes = [index for index, title in enumerate(titles) if title]
        inputs = [titles[index] for index in non_empty_indexes]
        vectors[non_empty_indexes] = (
            _encode_isolating_failures(encoder, inputs, _PROBE_TITLE)
            if forgiving
            else _encode_and_validate(encoder, inputs)
        )
        valid_mask = np.isfinite(vectors).all(axis=1) | (not forgiving)
        return from_matrix(vectors[valid_mask], valid_mask)

    return _apply_to_distinct_values(encode, "array<double>", cleaned_title)


def with_image_embedding(
    df: DataFrame, content: Column, encoder: ImageEncoder
) -> DataFrame:
    """Add ``image_emb`` for encoded images and ``refusal`` for rejected ones. Both are null for null content."""

    def encode(contents: list[bytes]) -> pa.Array:
        encoded_batches = [
            encode_pictures(decoded, encoder) for decoded in decode_batches(contents)
        ]
        return pa.concat_arrays(encoded_batches or [encode_pictures([], encoder)])

    encoded_df = df.withColumn(
        "_encoded", _apply_to_distinct_values(encode, ENCODED_IMAGE_SCHEMA, content)
    )
    result_columns = {
        "image_emb": col("_encoded.vector"),
        "refusal": build_rejection_struct(col("_encoded.fault"), content),
    }
    return encoded_df.withColumns(result_columns).drop("_encoded")


def encode_pictures(
    decoded: Sequence[np.ndarray | ImageFault], encoder: ImageEncoder
) -> pa.StructArray:
    """Return each image's embedding or fault code as an :data:`ENCODED_IMAGE_SCHEMA` struct. Runs on executors."""
    matrix = _encode_isolating_failures(
        encoder,
        [image for image in decoded if not _get_fault_code(image)],
        _PROBE_IMAGE,
    )
    finite_mask = np.isfinite(matrix).all(axis=1)
    encoder_faults = iter(np.where(finite_mask, None, ImageFault.ENCODER_FAILED.value))
    faults = pa.array(
        [_get_fault_code(image) or next(encoder_faults) for image in decoded],
        pa.string(),
    )
    vectors = from_matrix(
        matrix[finite_mask], faults.is_null().to_numpy(zero_copy_only=False)
    )
    return pa.StructArray.from_arrays([vectors, faults], ["vector", "fault"])


def detect_image_fault(content: Column | str) -> Column:
    """Return the fault code for undecodable image bytes, or null if the content is decodable or null."""

    def detect_faults(contents: list[bytes]) -> pa.Array:
        return pa.array(
            [
                _get_fault_code(image)
                for decoded in decode_batches(contents)
                for image in decoded
            ],
            pa.string(),
        )

    return _apply_to_distinct_values(detect_faults, "string", content)


def build_rejection_struct(fault: Column, content: Column) -> Column:
    """Return a struct of ``fault`` and ``content`` for a rejected image, or null for an accepted one."""
    return when(
        fault.isNotNull(), struct(fault.alias("fault"), content.alias("content"))
    )


def has_all_decoders(spark: SparkSession) -> bool:
    """Return whether Python workers can decode more than basic PNG. Probes an executor once per application."""
    if spark.sparkContext not in _decoder_support_cache:
        probe = _apply_to_distinct_values(
            lambda ids: pa.array([load_pillow() is not None] * len(ids)),
            "boolean",
            "id",
        )
        _decoder_support_cache[spark.sparkContext] = (
            spark.range(1, numPartitions=1).select(probe).first()[0]
        )
    return _decoder_support_cache[spark.sparkContext]


def _get_fault_code(image: np.ndarray | ImageFault) -> str | None:
    return image.value if isinstance(image, ImageFault) else None


def _encode_and_validate(
    encoder: TitleEncoder | ImageEncoder, inputs: Sequence
) -> np.ndarray:
    vectors = (
        np.asarray(encoder.encode(inputs)) if inputs else np.empty((0, encoder.width))
    )
    if vectors.shape != (len(inputs), encoder.width):
        raise ValueError(
            f"Encoder {encoder.name} gave shape {vectors.shape} for {len(inputs)} inputs"
        )
    return vectors


def _encode_isolating_failures(
    encoder: TitleEncoder | ImageEncoder, inputs: Sequence, probe_input: object
) -> np.ndarray:
    """Encode a batch, bisecting it on failure to isolate the bad inputs, which get NaN vectors.

    If ``probe_input`` also fails, the encoder itself is broken and the error propagates to fail the job.
    """
    try:
        return _encode_and_validate(encoder, inputs)
    except Exception:
        _encode_and_validate(encoder, [probe_input])
    if len(inputs) == 1:
        return np.full((1, encoder.width), np.nan)
    mid = len(inputs) // 2
    return np.vstack(
        [
            _encode_isolating_failures(encoder, part, probe_input)
            for part in (inputs[:mid], inputs[mid:])
        ]
    )


def _apply_to_distinct_values(
    function: Callable[[list], pa.Array], data_type: str, column: Column | str
) -> Column:
    """Apply an expensive function to each batch's distinct non-null values, as placeholder images often repeat."""

    def encode_batch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), ENCODING_BATCH_SIZE):
                dict_array = batch.slice(start, ENCODING_BATCH_SIZE).dictionary_encode()
                yield function(dict_array.dictionary.to_pylist()).take(
                    dict_array.indices
                )

    ship_package(SparkSession.active())
    # Mark the UDF as nondeterministic so that Catalyst does not duplicate it in every filter on its result.
    return arrow_udf(encode_batch, data_type).asNondeterministic()(column)
