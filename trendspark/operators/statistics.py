"""Statistics of model inputs. A vector column counts as one feature per element."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    concat_ws,
    count,
    expr,
    floor,
    get,
    isnotnull,
    lead,
    least,
    lit,
    log2,
    nanvl,
    posexplode,
    signum,
    struct,
    var_pop,
    when,
)
from pyspark.sql.types import ArrayType, NumericType, StringType

from trendspark.functions.literals import nested_literal, create_literal_df
from trendspark.operators.skew import coalesce_scan_partitions

# Maximum relative rank error of an approximate median.
MEDIAN_TOLERANCE = 0.004
BUCKETS_PER_DOUBLING = 8
BUCKETS_PER_BRACKET = 1024
# Cluster IDs identify a style and have no meaningful order, so they are treated as categorical.
CATEGORICAL_NUMBERS = ("thumbnail_cluster",)
_ELEMENT_KEYS = ["column_number", "element"]
_SUMMARY_FIELDS = "column_number int, element int, value_count long, min_value double, max_value double"
_BRACKET_FIELDS = (
    f"{_SUMMARY_FIELDS}, below long, low double, high double, median double"
)


def split_features_by_type(
    rows: DataFrame, columns: Sequence[str]
) -> tuple[list[str], list[str]]:
    """Split ``columns`` into numeric and categorical features by data type. Missing columns are skipped."""
    numeric, categorical = [], []
    for field in (rows.schema[name] for name in columns if name in rows.columns):
        if field.name in CATEGORICAL_NUMBERS or isinstance(field.dataType, StringType):
            categorical.append(field.name)
        elif isinstance(field.dataType, NumericType | ArrayType):
            numeric.append(field.name)
    return numeric, categorical


def is_vector(rows: DataFrame, column: str) -> bool:
    return column in rows.columns and isinstance(
        rows.schema[column].dataType, ArrayType
    )


def _explode_numeric_values(
    rows: DataFrame, columns: Sequence[str], skip_indices: Collection[int] = ()
) -> DataFrame:
    """Explode to one row per value, keyed by column and element index for cheap grouping. NaN becomes null."""
    vectors = (
        (col(name) if is_vector(rows, name) else array(name)).cast("array<double>")
        for name in columns
    )
    vectors = (
        lit(None) if index in skip_indices else vector
        for index, vector in enumerate(vectors)
    )
    return (
        coalesce_scan_partitions(rows)
        .select(posexplode(array(*vectors)).alias("column_number", "vector"))
        .select("column_number", posexplode("vector").alias("element", "value"))
        .withColumn("value", nanvl("value", lit(None).cast("double")))
    )


def _with_feature_names(
    element_stats: DataFrame, rows: DataFrame, columns: Sequence[str]
) -> DataFrame:
    sources = [{"name": name, "vector": is_vector(rows, name)} for name in columns]
    source = get(
        nested_literal(sources, "array<struct<name string, vector boolean>>"),
        col("column_number"),
    )
    feature_name = concat_ws(
        "_", source["name"], when(source["vector"], col("element").cast("string"))
    )
    return element_stats.select(feature_name.alias("feature"), "*")


def feature_moments(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, population variance, min and max of each numeric feature, ignoring nulls."""
    by_element = _explode_numeric_values(rows, columns).groupBy(_ELEMENT_KEYS)
    moments = by_element.agg(
        count("value").alias("value_count"),
        avg("value").alias("mean"),
        var_pop("value").alias("variance"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return _with_feature_names(moments, rows, columns)


def approximate_medians(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate each numeric feature's median to within :data:`MEDIAN_TOLERANCE`, with exact count, min and max."""
    medians = _medians(rows, columns, MEDIAN_TOLERANCE).withColumnRenamed(
        "median", "median_estimate"
    )
    return medians.select(
        "feature", "value_count", "min_value", "max_value", "median_estimate"
    )


def exact_medians(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the exact median and non-null count of each numeric feature."""
    return _medians(rows, columns, tolerance=0.0).select(
        "feature", "value_count", "median"
    )


def _medians(rows: DataFrame, columns: Sequence[str], tolerance: float) -> DataFrame:
    """Compute medians by histogram refinement, repeatedly subdividing the bucket that brackets the median.

    The initial buckets are logarithmic, so the value range is not needed up front. Each pass is a hash aggregate of
    count, min and max: values are never sorted, regardless of the feature count, and one row per feature is collected.
    """
    values = _explode_numeric_values(rows, columns)
    value = col("value")
    # Finite nonzero doubles have magnitudes between 2**-1074 and 2**1024.
    magnitude = floor(
        BUCKETS_PER_DOUBLING * least(log2(F.abs(value)) + 1076, lit(2101))
    )
    buckets = _bucket_counts(
        values, _ELEMENT_KEYS, signum(value).cast("int") * magnitude
    )
    window = Window.partitionBy(_ELEMENT_KEYS)
    totals = {
        "value_count": F.sum("count"),
        "min_value": F.min("low"),
        "max_value": F.max("high"),
    }
    buckets = buckets.withColumns(
        {name: total.over(window) for name, total in totals.items()} | {"below": lit(0)}
    )
    converged = []
    while True:
        brackets = [
            row.asDict() for row in _middle_buckets(buckets, tolerance).collect()
        ]
        pending = [
            bracket
            for bracket in brackets
            if bracket["median"] is None and bracket["value_count"]
        ]
        converged += [
            bracket
            for bracket in brackets
            if bracket["median"] is not None or not bracket["value_count"]
        ]
        if not pending:
            return _with_feature_names(
                create_literal_df(rows.sparkSession, converged, _BRACKET_FIELDS),
                rows,
                columns,
            )
        values = _explode_numeric_values(
            rows,
            columns,
            set(range(len(columns)))
            - {bracket["column_number"] for bracket in pending},
        )
        # Safe to broadcast: with one bracket per feature, the table is about the size of a single input row.
        joined = values.join(
            broadcast(create_literal_df(rows.sparkSession, pending, _BRACKET_FIELDS)),
            _ELEMENT_KEYS,
        )
        bucket = floor(
            (value - col("low")) / (col("high") - col("low")) * BUCKETS_PER_BRACKET
        )
        buckets = _bucket_counts(
            joined.filter("value BETWEEN low AND high"),
            [*_ELEMENT_KEYS, *totals, "below"],
            bucket,
        )


def _bucket_counts(values: DataFrame, keys: list[str], bucket: Column) -> DataFrame:
    by_bucket = values.groupBy(*keys, bucket.alias("bucket"))
    return by_bucket.agg(
        count("value").alias("count"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )


def _middle_buckets(buckets: DataFrame, tolerance: float) -> DataFrame:
    """Select the bucket containing each feature's lower median, setting ``median`` if bucket bounds determine it."""
    window = Window.partitionBy(_ELEMENT_KEYS).orderBy("bucket")
    last_rank = col("below") + F.sum("count").over(window)
    ranked = buckets.withColumns(
        {
            "below": last_rank - col("count"),
            "last": last_rank,
            "next": lead("low").over(window),
        }
    )
    within_tolerance = (col("low") == col("high")) | (
        col("count") <= tolerance * col("value_count")
    )

    def get_value_at_rank(rank: Column) -> Column:
        return (
            when(rank > col("last"), col("next"))
            .when(rank == col("last"), col("high"))
            .when((rank == col("below") + 1) | within_tolerance, col("low"))
        )

    lower_rank = expr("(value_count + 1) div 2")
    upper_rank = expr("value_count div 2 + 1")
    median_buckets = ranked.filter(
        (col("below") < lower_rank) & (lower_rank <= col("last"))
        | (col("value_count") == 0)
    )
    median_buckets = median_buckets.withColumn(
        "median", get_value_at_rank(lower_rank) / 2 + get_value_at_rank(upper_rank) / 2
    )
    return median_buckets.drop("bucket", "count", "last", "next")


def category_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the occurrences of each value, including null, in each categorical feature."""
    string_df = rows.select([col(name).cast("string") for name in columns])
    return (
        string_df.unpivot([], list(columns), "feature", "category")
        .groupBy("feature", "category")
        .count()
    )


def most_frequent_category() -> Column:
    """Build an aggregate over :func:`category_counts` for the non-null mode, breaking ties by smallest value."""
    sort_key = struct((-col("count")).alias("rarity"), "category")
    return F.min(when(isnotnull("category"), sort_key))["category"]


def category_modes(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each categorical feature's non-null count and mode, breaking ties by smallest value."""
    is_not_null = col("category").isNotNull()
    by_feature = category_counts(rows, columns).groupBy("feature")
    return by_feature.agg(
        F.sum(when(is_not_null, col("count")).otherwise(0)).alias("value_count"),
        most_frequent_category().alias("mode"),
    )


def feature_defaults(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each feature's role, imputation default (median or mode) and null count."""
    numeric, categorical = split_features_by_type(rows, columns)
    row_count = rows.count()
    schema = "feature string, role string, numeric_default double, category_default string, value_count long"
    defaults = create_literal_df(rows.sparkSession, [], schema)
    if numeric:
        medians = exact_medians(rows, numeric).withColumnRenamed(
            "median", "numeric_default"
        )
        defaults = defaults.unionByName(
            medians.withColumn("role", lit("numeric")), allowMissingColumns=True
        )
    if categorical:
        modes = category_modes(rows, categorical).withColumnRenamed(
            "mode", "category_default"
        )
        defaults = defaults.unionByName(
            modes.withColumn("role", lit("categorical")), allowMissingColumns=True
        )
    return defaults.withColumn("null_count", row_count - col("value_count")).drop(
        "value_count"
    )
