"""Decode JPEGs and uncommon PNG variants with Spark's image data source, which needs no extra dependencies.

The data source only reads files, so each distinct image is written once to a scratch directory, named by its content
hash. Decoded pixels are passed directly to the caller's feature extractor in the same task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, sha2

from trendspark.encoders.validity import (
    JPEG_SIGNATURE,
    PNG_SIGNATURE,
    Png,
    read_jpeg_size,
)
from trendspark.functions.literals import create_literal_df
from trendspark.session import checkpoint_columns, scratch_path, ship_package
from trendspark.sources.folders import write_files
from trendspark.sources.locations import Location

# Returns one feature struct for each height x width x 3 array of RGB bytes.
ImageFeatureExtractor = Callable[[list[np.ndarray]], pa.StructArray]
Materializer = Callable[[DataFrame], DataFrame]


def digest(content: Column | str) -> Column:
    """Return the SHA-256 hash that identifies an image in the output of :meth:`ImageSource.describe`."""
    return sha2(content, 256)


@dataclass(frozen=True)
class ImageSource:
    """Image decoder that limits executor and driver memory use.

    The executor heap holds several copies of each image, so image size is capped at ``max_pixels``; the default fits
    4K. The driver holds every file name in a scan, so files are read in batches of ``folders_per_wave`` directories
    with about ``files_per_folder`` files each. Batching does not affect the result.
    """

    max_pixels: int = 2**23
    files_per_folder: int = 2000
    folders_per_wave: int = 256

    def describe(
        self,
        images_df: DataFrame,
        count: int,
        describe: ImageFeatureExtractor,
        schema: str,
        materialize: Materializer = checkpoint_columns,
    ) -> DataFrame:
        """Return the ``digest`` and the features in ``schema`` for each distinct ``content`` among ``count`` images.

        Oversized or undecodable images are silently dropped. ``materialize`` persists the result, because the scratch
        files are deleted on return.
        """
        spark = images_df.sparkSession
        schema = f"digest string, {schema}"
        ship_package(spark)
        files_df = images_df.select(
            digest("content").alias("file_name"), "content"
        ).dropna()
        valid_df = files_df.filter(
            arrow_udf(self._are_safe, "boolean")("content")
        ).dropDuplicates(["file_name"])
        scratch_dir = Location(spark, scratch_path(spark, "pictures"))
        feature_dfs = [create_literal_df(spark, [], schema)]
        with scratch_dir.temporary():
            write_files(
                valid_df,
                scratch_dir.uri,
                max(1, math.ceil(count / self.files_per_folder)),
            )
            paths = [(scratch_dir / name).uri for name in scratch_dir.names()]
            for start in range(0, len(paths), self.folders_per_wave):
                decoded_df = spark.read.load(
                    paths[start : start + self.folders_per_wave],
                    "image",
                    dropInvalid=True,
                )
                feature_dfs.append(
                    materialize(
                        decoded_df.select("image.*").mapInArrow(
                            partial(_describe, describe), schema
                        )
                    )
                )
        return reduce(DataFrame.union, feature_dfs)

    def _are_safe(self, contents: pa.Array) -> pa.Array:
        return pa.array(
            [
                0 < _pixel_count(content) <= self.max_pixels
                for content in contents.to_pylist()
            ],
            pa.bool_(),
        )


def _pixel_count(content: bytes) -> int:
    """Return the number of pixels the decoder would allocate, or 0 if unknown or Spark would decode it incorrectly."""
    try:
        if content.startswith(JPEG_SIGNATURE):
            return math.prod(read_jpeg_size(content))
        png = Png.parse(content) if content.startswith(PNG_SIGNATURE) else None
    except ValueError:
        return 0
    # Spark's image data source keeps only the low byte of 16-bit greyscale samples.
    return (
        0
        if png is None or png.depth == 16 and png.channels < 3
        else png.width * png.height
    )


def _describe(
    describe: ImageFeatureExtractor, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        images = batch.to_pylist()
        digests = pa.array(
            [image["origin"].rpartition("/")[2] for image in images], pa.string()
        )
        features = pa.RecordBatch.from_struct_array(
            describe([_to_rgb(image) for image in images])
        )
        yield features.add_column(0, "digest", digests)


def _to_rgb(image: dict) -> np.ndarray:
    """Convert a Spark image row (greyscale, BGR or BGRA) to an RGB array."""
    samples = np.frombuffer(image["data"], np.uint8).reshape(
        image["height"], image["width"], image["nChannels"]
    )
    return samples.take([2, 1, 0] if image["nChannels"] > 1 else [0, 0, 0], axis=2)
