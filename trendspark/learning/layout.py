"""Partitioning and checkpointing of feature vectors for MLlib's iterative solvers."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame

from trendspark.session import checkpoint


@dataclass(frozen=True)
class PartitionLayout:
    """Targets ``min_cells`` values per partition until there are ``small_partitions``, then up to ``max_cells``."""

    min_cells: int
    small_partitions: int
    max_cells: int

    def partitions(self, num_cells: int) -> int:
        """Return the partition count for ``num_cells`` values (row count times vector width)."""
        return max(
            1,
            min(self.small_partitions, math.ceil(num_cells / self.min_cells)),
            math.ceil(num_cells / self.max_cells),
        )


# Below ``min_cells``, task overhead dominates; ``max_cells`` is 128 MB of doubles.
CLUSTERING_LAYOUT = PartitionLayout(
    min_cells=500_000, small_partitions=64, max_cells=16_000_000
)
# Each partition shuffles a histogram per feature and tree node, regardless of its row count. Tree models therefore use
# few partitions of up to 512 MB of doubles, which MLlib caches as bin indices at half that size.
SINGLE_FIT_LAYOUT = PartitionLayout(
    min_cells=500_000, small_partitions=12, max_cells=64_000_000
)
# Grid search fits run concurrently, so together they saturate the cluster.
GRID_SEARCH_LAYOUT = PartitionLayout(
    min_cells=8_000_000, small_partitions=2, max_cells=SINGLE_FIT_LAYOUT.max_cells
)

# A row-wise transform: adds columns derived only from each row's own values.
DataFrameTransform = Callable[[DataFrame], DataFrame]


def as_given(rows: DataFrame) -> DataFrame:
    return rows


def prepare_mllib_input(
    rows: DataFrame,
    vector: Column,
    num_partitions: int,
    *passthrough_columns: str,
    prepare: DataFrameTransform = as_given,
) -> DataFrame:
    """Repartition and checkpoint ``vector`` as MLlib ``features``, along with the ``passthrough_columns``.

    Rows are partitioned and sorted by ``video_id``, so a seeded fit is independent of the input partitioning and the
    cluster size. ``prepare`` runs after the shuffle and sort because it converts single-precision embeddings to
    doubles that do not compress.
    """
    sorted_df = rows.repartition(num_partitions, "video_id").sortWithinPartitions(
        "video_id"
    )
    return checkpoint(
        prepare(sorted_df).select(
            array_to_vector(vector).alias("features"), *passthrough_columns
        )
    )
