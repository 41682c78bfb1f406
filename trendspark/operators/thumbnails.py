"""Operators for thumbnail files, represented as rows of ``file_name`` and ``content``."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    concat,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    startswith,
    substring,
    substring_index,
    when,
)

from trendspark.encoders.base import SIMPLE_ENCODERS, ImageEncoder
from trendspark.encoders.pixels import decode_batches
from trendspark.encoders.validity import PNG_SIGNATURE, ImageFault
from trendspark.functions import text
from trendspark.functions.embeddings import (
    UNREADABLE_IMAGE,
    has_all_decoders,
    detect_image_fault,
    build_rejection_struct,
    with_image_embedding,
)
from trendspark.operators.membership import apply_bloom_filter
from trendspark.operators.skew import look_up, spread
from trendspark.operators.titles import select_video_titles
from trendspark.schemas import require_columns
from trendspark.session import checkpoint, checkpoint_columns, ship_package
from trendspark.sources.images import ImageSource, digest

IMAGE_SUFFIX = ".jpg"

_PIXEL_SCHEMA = "width int, height int, rgb binary, means array<double>"
_PIXEL_ARROW_TYPE = pa.struct(
    {
        "width": pa.int32(),
        "height": pa.int32(),
        "rgb": pa.binary(),
        "means": pa.list_(pa.float64()),
    }
)


def thumbnail_name(video_id: Column | str) -> Column:
    """Return the canonical thumbnail file name for a video."""
    return concat(video_id, lit(IMAGE_SUFFIX))


def filter_image_files(files: DataFrame) -> DataFrame:
    """Filter to ``*.jpg`` files and parse ``video_id`` from the file name, up to the first dot."""
    require_columns(files.columns, ["file_name"], "thumbnail_files")
    image_files = files.filter(col("file_name").endswith(IMAGE_SUFFIX))
    return image_files.withColumn("video_id", substring_index("file_name", ".", 1))


def filter_canonical_thumbnails(files: DataFrame) -> DataFrame:
    """Keep files named exactly ``<video_id>.jpg`` (at most one per video), not ``a.old.jpg`` or ``._a.jpg``."""
    return filter_image_files(files).filter(
        col("file_name") == thumbnail_name("video_id")
    )


def reconcile_thumbnails(video_stats: DataFrame, files: DataFrame) -> DataFrame:
    """Find video IDs that are charted but have no file (``missing``), or the reverse (``orphan``)."""
    charted_ids = video_stats.select("video_id", lit(True).alias("charted")).dropna(
        subset="video_id"
    )
    file_ids = filter_image_files(files).select("video_id", lit(False).alias("charted"))
    by_video = charted_ids.union(file_ids).groupBy("video_id")
    source_flags = by_video.agg(
        bool_or("charted").alias("charted"), (~bool_and("charted")).alias("filed")
    )
    problem = when(col("charted"), "missing").otherwise("orphan")
    return source_flags.filter(col("charted") != col("filed")).select(
        "video_id", problem.alias("problem")
    )


def thumbnail_pixels(files: DataFrame) -> DataFrame:
    """Decode each readable image into its dimensions, channel means and ``rgb`` bytes (row-major, top to bottom)."""
    ship_package(files.sparkSession)
    contents = filter_image_files(files).select("file_name", "content")
    decoded = spread(contents).mapInArrow(_decode, f"file_name string, {_PIXEL_SCHEMA}")
    if not has_all_decoders(files.sparkSession):
        decoded = decoded.unionByName(_decode_fallback_pixels(contents))
    means = {
        f"mean_{colour}": col("means")[index]
        for index, colour in enumerate(["red", "green", "blue"])
    }
    return decoded.withColumns(means).drop("means")


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = iter(batch["file_name"].to_pylist())
        for images in decode_batches(batch["content"].to_pylist()):
            readable = [
                (image, name)
                for image, name in zip(images, names)
                if not isinstance(image, ImageFault)
            ]
            pixel_batch = pa.RecordBatch.from_struct_array(
                _to_pixel_structs([image for image, _ in readable])
            )
            yield pixel_batch.add_column(
                0, "file_name", pa.array([name for _, name in readable], pa.string())
            )


def _to_pixel_structs(pictures: list[np.ndarray]) -> pa.StructArray:
    return pa.array(
        [
            (rgb.shape[1], rgb.shape[0], rgb.tobytes(), rgb.mean(axis=(0, 1)))
            for rgb in pictures
        ],
        _PIXEL_ARROW_TYPE,
    )


def _decode_fallback_pixels(contents: DataFrame) -> DataFrame:
    """Decode files that only Spark's image source supports. The scan skips 8-bit non-interlaced PNGs by header."""
    bit_depth, interlacing = (
        F.hex(substring("content", position, 1)) for position in (25, 29)
    )
    is_basic_png = (
        startswith("content", lit(PNG_SIGNATURE))
        & (bit_depth == "08")
        & (interlacing == "00")
    )
    fallback_files = checkpoint_columns(
        contents.filter(~is_basic_png).filter(
            detect_image_fault("content") == ImageFault.NO_DECODER.value
        )
    )
    pixels = ImageSource().describe(
        fallback_files, fallback_files.count(), _to_pixel_structs, _PIXEL_SCHEMA
    )
    file_digests = fallback_files.select("file_name", digest("content").alias("digest"))
    return look_up(file_digests, pixels, "digest", "inner").drop("digest")


def encode_files(
    files: DataFrame, encoder: ImageEncoder = SIMPLE_ENCODERS.image
) -> DataFrame:
    """Compute ``image_emb`` for each image file, or set ``refusal`` if it is rejected. Supports streaming input."""
    contents = filter_image_files(files).select("file_name", "video_id", "content")
    return with_image_embedding(contents, col("content"), encoder).drop("content")


def drop_rejected_bytes(encoded: DataFrame) -> DataFrame:
    """Replace the ``refusal`` struct with its ``fault`` and a ``digest`` of its content."""
    return encoded.withColumns(
        {"fault": col("refusal.fault"), "digest": digest("refusal.content")}
    ).drop("refusal")


def restore_rejected_bytes(stored: DataFrame, files: DataFrame) -> DataFrame:
    """Undo :func:`drop_rejected_bytes`. A Bloom filter drops nearly all accepted ``files`` during the scan."""
    rejected = stored.filter(isnotnull("fault"))
    contents = apply_bloom_filter(
        files.select("file_name", "content"), rejected, "file_name"
    ).distinct()
    restored = rejected.join(
        contents.withColumn("digest", digest("content")),
        ["file_name", "digest"],
        "left",
    )
    combined = stored.filter(isnull("fault")).unionByName(
        restored, allowMissingColumns=True
    )
    return combined.withColumn(
        "refusal", build_rejection_struct(col("fault"), col("content"))
    ).drop("fault", "digest", "content")


def thumbnail_vectors(
    files: DataFrame, encoder: ImageEncoder = SIMPLE_ENCODERS.image
) -> DataFrame:
    """Return each image file's embedding, or an ``error`` if it is unreadable. Supports streaming input."""
    return with_image_error(encode_files(files, encoder).drop("refusal"))


def with_image_error(encoded: DataFrame) -> DataFrame:
    """Add an ``error`` column that flags rows with a null embedding."""
    return encoded.withColumn("error", when(isnull("image_emb"), UNREADABLE_IMAGE))


def with_thumbnail_vectors(
    wanted: DataFrame, files: DataFrame, encoder: ImageEncoder = SIMPLE_ENCODERS.image
) -> DataFrame:
    """Add the ``image_emb`` or ``refusal`` of each video's canonical thumbnail; both are null if the file is missing.

    A Bloom filter on the IDs in ``wanted`` drops nearly all other files during the scan. The rest are encoded as they
    are read, so only embeddings and rejected images reach the exact join.
    """
    require_columns(files.columns, ["file_name", "content"], "thumbnail_files")
    wanted = checkpoint(wanted.drop("image_emb", "refusal"))
    file_stem = left("file_name", length("file_name") - len(IMAGE_SUFFIX))
    contents = apply_bloom_filter(
        filter_image_files(files).select(file_stem.alias("video_id"), "content"),
        wanted,
        "video_id",
    )
    embeddings = with_image_embedding(spread(contents), col("content"), encoder).drop(
        "content"
    )
    return wanted.join(embeddings, "video_id", "left")


def encode_video_thumbnails(
    changed_videos: DataFrame,
    videos: DataFrame,
    files: DataFrame,
    encoder: ImageEncoder = SIMPLE_ENCODERS.image,
) -> DataFrame:
    """Return the title and thumbnail embedding or ``refusal`` of each video in ``changed_videos`` that has a file.

    The ``start_position`` and ``end_position`` columns are preserved if present.
    """
    rank_columns = (
        name
        for name in ("start_position", "end_position")
        if name in changed_videos.columns
    )
    with_titles = changed_videos.join(
        select_video_titles(videos), "video_id", "left"
    ).select("video_id", text.display_title("title").alias("title"), *rank_columns)
    return with_thumbnail_vectors(with_titles, files, encoder).dropna(
        how="all", subset=["image_emb", "refusal"]
    )
