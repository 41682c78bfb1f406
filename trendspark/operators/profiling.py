"""Column-level data profiling for any table."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    length,
    lit,
    struct,
    try_divide,
    xxhash64,
)

# Target number of a column's distinct values per task.
VALUES_PER_TASK = 500_000
# At or above this distinct ratio, partial aggregation fills memory and barely reduces the shuffle.
NEARLY_UNIQUE_RATIO = 0.95
# A HyperLogLog sketch with 2**14 buckets has a relative error of about 1%.
_SKETCH_BITS = 14


def null_counts(rows: DataFrame) -> list[Column]:
    """Return one null-count aggregate per column, aliased to the column's name."""
    return [count_if(col(name).isNull()).alias(name) for name in rows.columns]


def null_profile(rows: DataFrame) -> DataFrame:
    """Compute the null count and null fraction of every column in a single pass."""
    totals = rows.agg(F.count("*").alias("_rows"), *null_counts(rows))
    return totals.unpivot("_rows", rows.columns, "column_name", "null_count").select(
        "column_name",
        col("_rows").alias("row_count"),
        "null_count",
        try_divide("null_count", "_rows").alias("null_share"),
    )


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's row, null and distinct counts, plus total length for strings, for load reconciliation.

    All statistics are exact. Each column is read twice, first eagerly during this call, so pass materialized tables.
    """
    profiles = (
        _column_profile(df).select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, profiles)


def _column_profile(rows: DataFrame) -> DataFrame:
    """Profile low-cardinality columns together, and each high-cardinality column separately in its own tasks."""
    column_stats = rows.agg(*(_column_stats(*column) for column in rows.dtypes)).first()
    low_cardinality = [
        stats for stats in column_stats if stats.estimate <= VALUES_PER_TASK
    ]
    batched_profiles = (
        [_with_distinct_counts(rows, low_cardinality)] if low_cardinality else []
    )
    per_column_profiles = [
        _with_distinct_counts(_non_null_values(rows, stats), [stats])
        for stats in column_stats
        if stats not in low_cardinality
    ]
    return reduce(DataFrame.union, batched_profiles + per_column_profiles)


def _column_stats(name: str, kind: str) -> Column:
    """Build a column's constant-memory aggregates. ``estimate`` is only used to choose the distinct-count strategy."""
    total_length = (
        coalesce(F.sum(length(name)), lit(0)) if kind == "string" else lit(None)
    )
    return struct(
        lit(name).alias("name"),
        F.count("*").alias("rows"),
        F.count(name).alias("filled"),
        total_length.alias("length"),
        hll_sketch_estimate(hll_sketch_agg(xxhash64(name), _SKETCH_BITS)).alias(
            "estimate"
        ),
    )


def _non_null_values(rows: DataFrame, stats: Row) -> DataFrame:
    """Select a column's non-null values. If they are nearly unique, repartition them according to their count."""
    values = rows.select(stats.name).filter(isnotnull(stats.name))
    if stats.estimate < NEARLY_UNIQUE_RATIO * stats.filled:
        return values
    num_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(stats.filled / VALUES_PER_TASK),
    )
    return values.repartition(num_partitions, stats.name)


def _with_distinct_counts(rows: DataFrame, column_stats: Sequence[Row]) -> DataFrame:
    def build_profile_struct(stats: Row) -> Column:
        return struct(
            lit(stats.name).alias("column_name"),
            lit(stats.rows).cast("bigint").alias("row_count"),
            lit(stats.rows - stats.filled).cast("bigint").alias("null_count"),
            count_distinct(stats.name).alias("distinct_count"),
            lit(stats.length).cast("bigint").alias("total_length"),
        )

    return rows.agg(
        array(*map(build_profile_struct, column_stats)).alias("all")
    ).select(inline("all"))


def preview(rows: DataFrame, keys: Sequence[str], count: int = 5) -> DataFrame:
    """Return the first ``count`` rows ordered by ``keys``. Each task keeps only its top rows, avoiding a full sort."""
    return rows.orderBy(*keys).limit(count)
