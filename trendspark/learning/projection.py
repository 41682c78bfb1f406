"""Principal component analysis (PCA)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame

from trendspark.functions.vectors import from_matrix, map_vectors, to_matrix
from trendspark.operators.skew import coalesce_scan_partitions
from trendspark.session import ship_package


@dataclass(frozen=True)
class Projection:
    """A PCA mean and unit axes in descending variance order, each signed so that its largest loading is positive."""

    mean: list[float]
    axes: list[list[float]]

    @classmethod
    def fit(cls, df: DataFrame, vector: Column, num_components: int) -> Projection:
        """Fit the top ``num_components`` principal axes, capped at the vector width."""
        mean, _, axes = compute_principal_axes(df, vector)
        return cls(mean.tolist(), axes[:num_components].tolist())

    def components(self, vector: Column) -> Column:
        """Centre the vector and project it onto each axis."""
        mean = np.array(self.mean)
        axes = np.array(self.axes)
        # Unlike a BLAS product, einsum rounds a row the same way regardless of its position in the batch.
        return map_vectors(
            vector,
            len(mean),
            lambda matrix: np.einsum("rd,ad->ra", matrix - mean, axes),
        )


def compute_principal_axes(
    df: DataFrame, vector: Column
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the mean, the explained variances in descending order, and a matrix with one principal axis per row."""
    vectors_df = df.select(vector.alias("vector"))
    first_row = vectors_df.first()
    if first_row is None:
        return np.zeros(1), np.zeros(1), np.eye(1)
    mean, covariance = _compute_mean_and_covariance(
        vectors_df, origin=np.array(first_row.vector)
    )
    variances, eigenvectors = np.linalg.eigh(covariance)
    axes = eigenvectors.T[::-1]
    largest_loadings = axes[np.arange(len(axes)), abs(axes).argmax(axis=1)]
    return mean, variances[::-1], axes * np.sign(largest_loadings)[:, None]


def _compute_mean_and_covariance(
    vectors_df: DataFrame, origin: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean and covariance in one pass, summing per-partition Gram matrices row by row in a shuffle.

    MLlib's PCA scans the data three times and multiplies one vector at a time, which is far slower on embeddings.
    Shifting by an ``origin`` within the data avoids catastrophic cancellation, and prepending a 1 to each vector
    yields the count and the sums.
    """
    size = len(origin) + 1

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((size, size))
        for batch in batches:
            shifted = np.insert(
                to_matrix(batch["vector"], len(origin)) - origin, 0, 1.0, axis=1
            )
            gram += shifted.T @ shifted
        yield pa.record_batch({"row": np.arange(size), "sums": from_matrix(gram)})

    ship_package(vectors_df.sparkSession)
    partials_by_row = (
        coalesce_scan_partitions(vectors_df)
        .mapInArrow(compute_partial_gram, "row bigint, sums array<double>")
        .groupBy("row")
    )
    gram_rows = dict(
        partials_by_row.agg(Summarizer.sum(array_to_vector("sums"))).collect()
    )
    moments = (
        np.array([gram_rows[index].toArray() for index in range(size)])
        / gram_rows[0][0]
    )
    offset = moments[0, 1:]
    return origin + offset, moments[1:, 1:] - np.outer(offset, offset)
