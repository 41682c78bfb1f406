"""Running array code on Spark in portions of bounded size."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, octet_length, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from trendspark.llm.arrays import lengths_to_offsets, find_run_bounds
from trendspark.session import ARROW_BATCH_SETTING, SESSION_SETTINGS, ship_package

BATCH_BYTES = 1 << 20
BUCKETS_PER_PARTITION = 4

Columns = Mapping[str, object]
BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]]


def iter_text_batches(
    texts: pa.Array, limit: int = BATCH_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Cut a text column into slices of at most ``limit`` bytes plus one text. Null becomes the empty text."""
    texts = texts.cast(pa.large_binary())
    before = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    parts = math.ceil(before[-1] / limit)
    for start, end in pairwise(
        find_run_bounds(before[:-1] * parts // max(before[-1], 1)).tolist()
    ):
        yield slice(start, end), [text or b"" for text in texts[start:end].to_pylist()]


def annotate(
    docs: DataFrame,
    describe: Callable[..., Columns],
    schema: pa.Schema,
    *more: Column,
    portion_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns that ``describe(texts, *more)`` computes for each portion of texts, without a shuffle.

    Input columns with the names in ``schema`` are replaced; all others pass through and never enter Python.
    """

    def describe_batch(*columns: pa.Array) -> pa.Array:
        sliced = iter_text_batches(columns[0], portion_bytes)
        parts = (
            describe(texts, *(column[rows] for column in columns[1:]))
            for rows, texts in sliced
        )
        described = pa.concat_arrays(
            [_to_record_batch(part, schema).to_struct_array() for part in parts]
        )
        _release_memory()
        return described

    ship_package(docs.sparkSession)
    # Spark would compute a deterministic function a second time for a filter on its result.
    function = arrow_udf(describe_batch, from_arrow_schema(schema)).asNondeterministic()
    result = get_unused_column_name(docs, "described")
    described = docs.withColumn(result, function(col("text").cast("string"), *more))
    return described.withColumns(
        {name: col(result)[name] for name in schema.names}
    ).drop(result)


def map_batches(
    rows: DataFrame, function: BatchFunction, schema: pa.Schema
) -> DataFrame:
    """``mapInArrow`` for a function that yields its columns by name."""
    ship_package(rows.sparkSession)
    return rows.mapInArrow(
        _yielding_batches(function, schema), from_arrow_schema(schema)
    )


def map_groups(
    rows: DataFrame, key: str, function: BatchFunction, schema: pa.Schema
) -> DataFrame:
    """``applyInArrow`` for a function that reads one group batch by batch and yields its columns by name."""
    ship_package(rows.sparkSession)
    return rows.groupBy(key).applyInArrow(
        _yielding_batches(function, schema), from_arrow_schema(schema)
    )


def bucket_count(docs: DataFrame, text_bytes_per_bucket: int) -> int:
    """Enough hash buckets that each stands for a bounded share of the text and all shuffle partitions get some."""
    total = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(
        BUCKETS_PER_PARTITION * partitions, math.ceil(total / text_bytes_per_bucket)
    )


def uniform(*values: Column) -> Column:
    """A number from 0 to 1 that looks random, but is the same for equal values and in a task that is run again."""
    return xxhash64(*values) / 2.0**64 + 0.5


def get_unused_column_name(rows: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``rows`` has it."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name += "_"
    return name


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """For entry points: give a session that has no limit on Arrow batches the one that ``build_session`` sets.

    The JVM and the worker each hold a few copies of a batch. The operators themselves never change a setting.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, SESSION_SETTINGS[ARROW_BATCH_SETTING])


def _release_memory() -> None:
    """An executor's Python workers take turns, and each would otherwise hold on to its peak while it waits."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = {
        name: values if isinstance(values, pa.Array) else pa.array(values)
        for name, values in columns.items()
    }
    return pa.record_batch(
        [arrays[field.name].cast(field.type) for field in schema], schema=schema
    )


def _yielding_batches(function: BatchFunction, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in function(batches):
            yield _to_record_batch(columns, schema)
        _release_memory()

    run.__name__ = getattr(function, "func", function).__name__
    return run
