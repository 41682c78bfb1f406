"""Top-k rows per group, optimized for a small number of large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number, spark_partition_id

SALT_BUCKETS = 256


def get_top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
) -> DataFrame:
    """Return the top ``count`` rows of each group with a 1-based ``rank``.

    Rows are salted by input partition, and only the top rows of each salt bucket are ranked again. The final sort of a
    group therefore has at most ``SALT_BUCKETS * count`` rows, regardless of the number of partitions.
    """

    def select_top_k(candidates_df: DataFrame, *keys: str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return candidates_df.withColumn("rank", rank).filter(col("rank") <= count)

    salted_df = df.withColumn("heat", spark_partition_id() % SALT_BUCKETS)
    return select_top_k(
        select_top_k(salted_df, *group_cols, "heat").drop("heat"), *group_cols
    )
