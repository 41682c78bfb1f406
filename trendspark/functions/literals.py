"""Complex-typed literals for embedding fitted parameters in a query plan."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import DataType


def nested_literal(value: object, data_type: str | DataType) -> Column:
    """Build a nested literal that Catalyst constant-folds once; ``F.lit`` would create one expression per element."""
    return from_json(lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame from ``rows`` and a DDL ``schema`` without starting Python workers."""
    return spark.range(1, numPartitions=1).select(
        inline(nested_literal(list(rows), f"array<struct<{schema}>>"))
    )


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine the conditions with OR in a balanced tree that can be pushed down to a Parquet scan."""
    if len(conditions) < 2:
        return conditions[0] if conditions else lit(False)
    return any_of(conditions[::2]) | any_of(conditions[1::2])
