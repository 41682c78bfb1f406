"""Change detection between two versions of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, struct, when


def compare_versions(
    before: DataFrame, after: DataFrame, key: str, previous: Sequence[str] = ()
) -> DataFrame:
    """Return one row per key in either version with its ``action``: inserted, deleted, updated or unchanged.

    Deleted rows contain their old values; all other rows contain their new values. The comparison is null-safe.
    For each column in ``previous``, the old value is added as ``previous_<name>``.
    """
    values = struct(*(name for name in after.columns if name != key))
    joined = before.select(key, values.alias("old")).join(
        after.select(key, values.alias("new")), key, "full"
    )
    action = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "deleted")
        .when(col("old") == col("new"), "unchanged")
        .otherwise("updated")
    )
    old_values = (col("old")[name].alias(f"previous_{name}") for name in previous)
    merged = joined.withColumn("shown", coalesce("new", "old"))
    return merged.select(key, "shown.*", *old_values, action.alias("action"))
