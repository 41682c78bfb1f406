"""Thumbnail styles: k-means clustering and a 2D PCA projection of image embeddings."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, size, struct

from trendspark.errors import NotTrainableError
from trendspark.functions.vectors import map_vectors
from trendspark.learning.categories import MAX_MODEL_ENTRIES, Vocabulary
from trendspark.learning.layout import CLUSTERING_LAYOUT, prepare_mllib_input
from trendspark.learning.projection import Projection
from trendspark.learning.splitting import SEED
from trendspark.session import run_together

STYLE_COUNT = 10
PCA_COLUMNS = ("pca1", "pca2")
STYLE_COLUMNS = ("thumbnail_cluster", *PCA_COLUMNS)
MAX_ITERATIONS = 300
# K-means has converged once no centroid moves further than this.
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class Clusters:
    """K-means centroids, sorted in ascending order so that cluster IDs are deterministic."""

    centres: list[list[float]]

    @classmethod
    def fit(cls, df: DataFrame, vector: Column, count: int = STYLE_COUNT) -> Clusters:
        """Fit ``count`` non-empty clusters, or one per distinct vector if there are fewer."""
        num_cells = df.agg(F.sum(size(vector))).first()[0]
        if not num_cells:
            return cls([[0.0]])
        points_df = prepare_mllib_input(
            df, vector, CLUSTERING_LAYOUT.partitions(num_cells)
        )
        model = KMeans(k=count, seed=SEED, maxIter=MAX_ITERATIONS, tol=_TOLERANCE).fit(
            points_df
        )
        clusters = cls(sorted(centroid.tolist() for centroid in model.clusterCenters()))
        num_non_empty = np.count_nonzero(model.summary.clusterSizes)
        return (
            clusters if num_non_empty == count else clusters._refilled(points_df, count)
        )

    def assign(self, df: DataFrame, vector: Column) -> DataFrame:
        """Add the nearest ``thumbnail_cluster`` and the ``squared_distance`` to it. Ties go to the lowest ID."""
        centroids = np.array(self.centres)

        def find_nearest_centroid(matrix: np.ndarray) -> np.ndarray:
            distances = np.stack(
                [np.square(matrix - centroid).sum(axis=1) for centroid in centroids],
                axis=1,
            )
            return np.column_stack([distances.argmin(axis=1), distances.min(axis=1)])

        nearest_df = df.withColumn(
            "_nearest", map_vectors(vector, centroids.shape[1], find_nearest_centroid)
        )
        columns = {
            "thumbnail_cluster": get("_nearest", 0).cast("int"),
            "squared_distance": get("_nearest", 1),
        }
        return nearest_df.withColumns(columns).drop("_nearest")

    def _refilled(self, points_df: DataFrame, count: int) -> Clusters:
        """Reseed missing clusters from the farthest points and continue iterating.

        MLlib can return too few clusters when many vectors are duplicates.
        """
        count = points_df.distinct().limit(count).count()
        clusters = self
        for _ in range(MAX_ITERATIONS):
            cluster_stats = clusters._members(points_df)
            centroids = sorted(
                cluster.mean.toArray().tolist() for cluster in cluster_stats
            )
            if len(centroids) < count:
                centroids.append(
                    max(cluster.farthest for cluster in cluster_stats).vector
                )
            elif len(centroids) == len(clusters.centres) and np.allclose(
                centroids, clusters.centres, 0, _TOLERANCE
            ):
                break
            clusters = Clusters(sorted(centroids))
        return clusters

    def _members(self, points_df: DataFrame) -> list[Row]:
        assigned_df = self.assign(
            points_df.withColumn("vector", vector_to_array("features")), col("vector")
        )
        mean = Summarizer.mean(col("features"))
        farthest = F.max(struct("squared_distance", "vector"))
        return (
            assigned_df.groupBy("thumbnail_cluster")
            .agg(mean.alias("mean"), farthest.alias("farthest"))
            .collect()
        )


@dataclass(frozen=True)
class ThumbnailStyles:
    """A PCA projection and k-means clusters, fitted independently on the raw ``image_emb`` vectors."""

    projection: Projection
    clusters: Clusters

    @classmethod
    def fit(cls, df: DataFrame) -> ThumbnailStyles:
        images_df = df.dropna(subset="image_emb")
        vector = col("image_emb")
        fits = (
            lambda: Projection.fit(images_df, vector, len(PCA_COLUMNS)),
            lambda: Clusters.fit(images_df, vector),
        )
        return cls(*run_together(df.sparkSession, *fits))

    @classmethod
    def from_dict(cls, data: Mapping) -> ThumbnailStyles:
        """Deserialize from the output of ``dataclasses.asdict``."""
        return cls(Projection(**data["projection"]), Clusters(**data["clusters"]))

    @property
    def vocabulary(self) -> Vocabulary:
        return build_style_vocabulary(max(STYLE_COUNT, len(self.clusters.centres)))

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``thumbnail_cluster``, ``squared_distance``, ``pca1`` and ``pca2``."""
        return with_pca_coordinates(
            self.clusters.assign(df, col("image_emb")), self.projection
        )


def build_style_vocabulary(count: int = STYLE_COUNT) -> Vocabulary:
    """Build a vocabulary of cluster IDs for one-hot encoding, with cluster 0 as the reference category."""
    return Vocabulary("thumbnail_cluster", tuple(map(str, range(count))))


def fit_style_vocabulary(train_df: DataFrame) -> Vocabulary:
    """Fit a vocabulary on an existing ``thumbnail_cluster`` column, sorted by cluster ID.

    The default is the most frequent cluster. Ties go to the lowest ID.
    """
    counts = dict(
        sorted(
            train_df.groupBy("thumbnail_cluster")
            .count()
            .dropna()
            .take(MAX_MODEL_ENTRIES + 1)
        )
    )
    if len(counts) > MAX_MODEL_ENTRIES:
        raise NotTrainableError(
            f"Over {MAX_MODEL_ENTRIES} thumbnail clusters are too many to store in a model"
        )
    default = str(max(counts, key=counts.get)) if counts else None
    return Vocabulary("thumbnail_cluster", tuple(map(str, counts)), default)


def with_pca_coordinates(df: DataFrame, projection: Projection) -> DataFrame:
    """Add ``pca1`` and ``pca2``, the first two principal components of ``image_emb``."""
    pca_df = df.withColumn("_position", projection.components(col("image_emb")))
    return pca_df.withColumns(
        {name: get("_position", i) for i, name in enumerate(PCA_COLUMNS)}
    ).drop("_position")
