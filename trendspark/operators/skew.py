"""Skew handling for windows and joins where a hot key holds a large share of the rows.

A window processes all rows of a key in one task. :class:`Slices` avoids this by sampling the input, splitting each hot
key's rows into ordered ranges of similar size, and running the window per range. State from preceding ranges is
carried forward through a summary with one row per range. Other keys are not split and incur no overhead.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    get,
    greatest,
    lit,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.types import ArrayType

from trendspark.functions.literals import nested_literal
from trendspark.sources.locations import get_input_files_under_limit

SLICE = "_slice"
# Below this size, combining slices costs more than sorting the rows unsplit.
MIN_SLICE_ROWS = 65_536
# Caps the sample (at a million rows), the slice boundaries and every per-slice summary, regardless of input size.
MAX_SLICES = 30_000
SLICES_PER_PARTITION = 4
# Target rows sorted per window task. AQE uses compressed size, which greatly underestimates the size of narrow rows.
WINDOW_TASK_ROWS = 500_000
SAMPLED_ROWS_PER_SLICE = 32
MIN_BYTES_PER_COSTLY_TASK = 128 * 1024
# Typical size of a Parquet row group, the unit of read parallelism within a file.
ROW_GROUP_BYTES = 128 * 2**20


@dataclass(frozen=True)
class Slices:
    """Range boundaries that split the ordered rows of each hot value of a string ``key`` column.

    The boundaries (``cuts``) are fixed values, so slice assignment is deterministic across task retries. Sampling only
    affects slice balance, never results. The window runs in ``partitions`` tasks; 0 lets Spark decide.
    """

    key: str
    order: Sequence[str]
    cuts: Sequence[dict] = ()
    partitions: int = 0

    @classmethod
    def plan(
        cls,
        rows: DataFrame,
        key: str,
        order: Sequence[str],
        slice_rows: int | None = None,
        sizes: DataFrame | None = None,
    ) -> Slices:
        """Compute slice boundaries for ``rows`` or any subset, ascending by the numeric or timestamp ``order`` columns.

        By default a slice holds a fraction of the average rows per shuffle partition. If ``sizes`` provides each
        key's row ``count``, the rows are not recounted and only hot keys are sampled.
        """
        spark = rows.sparkSession
        row_count = (
            rows.count()
            if sizes is None
            else (sizes.agg(F.sum("count")).first()[0] or 0)
        )
        unsplit_plan = cls(key, order, partitions=_window_partitions(spark, row_count))
        if slice_rows is None:
            num_partitions = max(unsplit_plan.partitions, _shuffle_partitions(spark))
            slice_rows = max(
                MIN_SLICE_ROWS, row_count // (SLICES_PER_PARTITION * num_partitions)
            )
        slice_rows = max(2, slice_rows, math.ceil(row_count / MAX_SLICES))
        if row_count <= slice_rows:
            return unsplit_plan
        if sizes is not None:
            # Safe to collect: each hot key fills at least one slice, so there are at most MAX_SLICES.
            hot_keys = [
                value
                for (value,) in sizes.where(col("count") > slice_rows)
                .select(key)
                .collect()
            ]
            if not hot_keys:
                return unsplit_plan
            rows = rows.where(col(key).isin(hot_keys))
        stride = min(SAMPLED_ROWS_PER_SLICE, slice_rows)
        sample = (
            coalesce_scan_partitions(rows)
            .sample(stride / slice_rows, seed=0)
            .select(unsplit_plan._place(rows).alias("place"))
        )
        sort_keys = (
            sample.select("place.*")
            .dropna(subset="key")
            .toArrow()
            .to_pandas(types_mapper=pd.ArrowDtype)
        )
        sort_keys = sort_keys.sort_values(["key", *order], na_position="first")
        return replace(
            unsplit_plan,
            cuts=sort_keys[
                sort_keys.groupby("key").cumcount() % stride == stride - 1
            ].to_dict("records"),
        )

    @property
    def columns(self) -> list[str]:
        """The columns that identify a slice in a tagged DataFrame."""
        return [self.key, SLICE] if self.cuts else [self.key]

    @property
    def window(self) -> WindowSpec:
        """The window partitioned by slice and sorted by the ``order`` columns."""
        return Window.partitionBy(*self.columns).orderBy(*self.order)

    @property
    def earlier_slices(self) -> WindowSpec:
        """The window over a key's preceding slices, for use on a summary with one row per slice."""
        return (
            Window.partitionBy(self.key)
            .orderBy(SLICE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    @property
    def is_cut(self) -> Column:
        """Whether a row's key is split across multiple slices. Supports predicate pushdown."""
        split_keys = sorted({boundary["key"] for boundary in self.cuts})
        return col(self.key).isin(split_keys) if split_keys else lit(False)

    def tag(self, rows: DataFrame) -> DataFrame:
        """Tag each row with its slice ID using an unrolled binary search of the boundaries, which stays in codegen."""
        if not self.cuts:
            return rows
        rows = rows.withColumns(
            {"_place": when(self.is_cut, self._place(rows)), SLICE: lit(0)}
        )
        boundaries_type = ArrayType(rows.schema["_place"].dataType)
        for bit in reversed(range(len(self.cuts).bit_length())):
            # Each step determines one bit of the slice ID from the boundaries at that level of the search tree.
            level_boundaries = nested_literal(
                self.cuts[2**bit - 1 :: 2 ** (bit + 1)], boundaries_type
            )
            at_or_after_boundary = col("_place") >= get(level_boundaries, SLICE)
            rows = rows.withColumn(
                SLICE, 2 * col(SLICE) + when(at_or_after_boundary, 1).otherwise(0)
            )
        return rows.drop("_place")

    def dealt(self, tagged_df: DataFrame) -> DataFrame:
        """Repartition for :attr:`window`, so that larger inputs get more tasks rather than larger ones."""
        return (
            tagged_df.repartition(self.partitions, *self.columns)
            if self.partitions
            else tagged_df
        )

    def running_totals(
        self, tagged_df: DataFrame, terms: Mapping[str, Column]
    ) -> DataFrame:
        """Add a column for each entry in ``terms`` with its per-key cumulative sum, including the current row."""
        running_window = self.window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        windowed_df = self.dealt(tagged_df).withColumns(
            {name: F.sum(term).over(running_window) for name, term in terms.items()}
        )
        if not self.cuts:
            return windowed_df
        per_slice = tagged_df.where(self.is_cut).groupBy(self.columns)
        per_slice = per_slice.agg(
            *(F.sum(term).alias(name) for name, term in terms.items())
        )
        prefix_sums = struct(
            *(F.sum(name).over(self.earlier_slices).alias(name) for name in terms)
        )
        offsets = per_slice.select(*self.columns, prefix_sums.alias("_before"))
        totals = {
            name: col(name) + coalesce(col("_before")[name], lit(0)) for name in terms
        }
        # Safe to broadcast: at most two rows per boundary, and MAX_SLICES caps the number of boundaries.
        return (
            windowed_df.join(broadcast(offsets), self.columns, "left")
            .withColumns(totals)
            .drop("_before")
        )

    def greatest_before(
        self, tagged_df: DataFrame, name: str, term: Column
    ) -> DataFrame:
        """Add column ``name`` with the per-key running maximum of ``term``, excluding the current row."""
        preceding_window = self.window.rowsBetween(Window.unboundedPreceding, -1)
        windowed_df = self.dealt(tagged_df).withColumn(
            name, F.max(term).over(preceding_window)
        )
        if not self.cuts:
            return windowed_df
        per_slice = (
            tagged_df.where(self.is_cut)
            .groupBy(self.columns)
            .agg(F.max(term).alias(name))
        )
        prefix_maxima = per_slice.select(
            *self.columns, F.max(name).over(self.earlier_slices).alias("_before")
        )
        # Safe to broadcast: at most two rows per boundary, and MAX_SLICES caps the number of boundaries.
        joined_df = windowed_df.join(broadcast(prefix_maxima), self.columns, "left")
        return joined_df.withColumn(name, greatest(name, "_before")).drop("_before")

    def attach(self, tagged_df: DataFrame, lookup: DataFrame) -> DataFrame:
        """Left-join a lookup table with one row per key, replicating a hot key's row to each of its slices.

        After :attr:`window` the tagged rows are already partitioned and sorted for this join.
        """
        if self.cuts:
            slices_by_key: dict[str, list[int]] = {}
            for index, boundary in enumerate(self.cuts):
                slices_by_key.setdefault(boundary["key"], [index]).append(index + 1)
            slice_ids = when(
                self.is_cut,
                nested_literal(slices_by_key, "map<string,array<int>>")[col(self.key)],
            )
            lookup = lookup.withColumn(
                SLICE, explode(slice_ids.otherwise(array(lit(0))))
            )
        return tagged_df.join(lookup, self.columns, "left")

    def _place(self, rows: DataFrame) -> Column:
        """Build a sort key from the key and order columns, with timestamps as integers to keep boundaries exact."""
        dtypes = dict(rows.dtypes)
        order_cols = (
            unix_micros(name).alias(name) if dtypes[name] == "timestamp" else name
            for name in self.order
        )
        return struct(col(self.key).alias("key"), *order_cols)


def look_up(
    rows: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join rows with hot keys to an aggregated lookup table so that AQE skew join optimization can apply.

    Spark splits a skewed partition only if both join sides read directly from a shuffle, which an aggregate on the
    join key does not. The rebalance hint adds that shuffle to the smaller side. It also exposes that side's actual
    size, so Spark broadcasts it exactly when it is small enough.
    """
    return rows.join(lookup.hint("rebalance"), on, how)


def look_up_if_given(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left-join via :func:`look_up`. Null keys bypass the join, as they never match and would all land in one task."""
    has_key = col(key).isNotNull()
    return look_up(rows.where(has_key), lookup, key).unionByName(
        rows.where(~has_key), allowMissingColumns=True
    )


def look_up_many(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left-join like :func:`look_up_if_given`, allowing skew on either side. AQE splits both only in an inner join."""
    has_key = col(key).isNotNull()
    unmatched_df = look_up(
        rows.where(has_key), lookup.select(key).distinct(), key, "anti"
    ).unionByName(rows.where(~has_key))
    return look_up(rows, lookup, key, "inner").unionByName(
        unmatched_df, allowMissingColumns=True
    )


def spread(rows: DataFrame) -> DataFrame:
    """Repartition an input that would leave at least half the cores idle, before expensive per-row processing.

    Spark sizes scan tasks for cheap operations, so a small file with thousands of images would run on a single core.
    Larger inputs already have enough tasks and are not shuffled.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    file_sizes = [file.size() for file in get_input_files_under_limit(rows, num_cores)]
    num_row_groups = sum(math.ceil(size / ROW_GROUP_BYTES) for size in file_sizes)
    num_partitions = min(num_cores, sum(file_sizes) // MIN_BYTES_PER_COSTLY_TASK)
    return (
        rows.repartition(num_partitions)
        if num_partitions >= 2 * num_row_groups > 0
        else rows
    )


def coalesce_scan_partitions(rows: DataFrame) -> DataFrame:
    """Coalesce scan partitions, without a shuffle, before an aggregation with large per-task state.

    Every task emits a full sketch or matrix regardless of how many rows it read. Coalescing makes the task count scale
    with cluster size rather than data size.
    """
    spark = rows.sparkSession
    return rows.coalesce(
        max(spark.sparkContext.defaultParallelism, _shuffle_partitions(spark))
    )


def _window_partitions(spark: SparkSession, rows: int) -> int:
    """Return the partition count needed to sort this many rows, or 0 if the fewest Spark would choose is enough."""
    min_partitions = math.ceil(rows / WINDOW_TASK_ROWS)
    num_cores = spark.sparkContext.defaultParallelism
    return (
        max(min_partitions, num_cores)
        if min_partitions > min(num_cores, _shuffle_partitions(spark))
        else 0
    )


def _shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
