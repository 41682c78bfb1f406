"""Range-partition records into shards of nearly equal byte size using sampled splitters.

Keys are sampled with probability proportional to record size, and the sample quantiles become splitters. The ranges
between splitters are then measured exactly. A range is oversized if it crosses a shard boundary or has too many rows
for one task, and only oversized ranges are resampled. Each pass shrinks them about 100x until every range maps to a
single shard, so the result does not depend on which keys were sampled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    floor,
    greatest,
    lit,
    lpad,
    monotonically_increasing_id,
    row_number,
    struct,
    unhex,
)
from pyspark.sql.window import Window

from trendspark.llm.tasks import uniform, get_unused_column_name
from trendspark.session import checkpoint_columns

SPLITTERS_PER_BORDER = 100
SAMPLES_PER_SPLITTER = 3
MAX_SPLITTERS_PER_PASS = 50_000


@dataclass(frozen=True)
class _Range:
    number: int
    rows: int
    size: int
    first_shard: int
    borders: int


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size: Column,
    keys: Sequence[Column],
    rows_per_range: int = 2_000_000,
) -> DataFrame:
    """Add a 0-based ``shard`` and ``slot``, the consecutive index within the shard, ordered by the integer ``keys``.

    The cumulative size of the records in key order is divided into equal intervals, and each record is assigned to the
    interval containing its midpoint. No shard's size therefore differs from the mean by more than the largest record.
    Only splitters are collected to the driver; their count scales with the number of shards and ranges.

    Null keys sort first, and sizes that are null or below 1 count as 1. Records with equal keys, such as duplicate
    rows, keep their input order and may span shards. Some shards stay empty if records are too few or too large.
    Existing ``shard`` and ``slot`` columns are replaced, and empty input produces empty output.
    """
    if min(num_shards, rows_per_range) < 1:
        raise ValueError("There must be at least one shard and one row per range")
    sort_key = concat(*map(_encode_sort_key, [*keys, monotonically_increasing_id()]))
    weight = greatest(size.cast("long"), lit(1))
    checkpointed_df = checkpoint_columns(
        df.select(
            struct("*").alias("record"),
            sort_key.alias("position"),
            weight.alias("size"),
        )
    )

    bucketed_df = checkpointed_df.withColumn("range", lit(0).cast("long"))
    splitters = []
    while True:
        ranges = _collect_range_stats(bucketed_df, num_shards)
        oversized = [
            key_range
            for key_range in ranges
            if key_range.borders or key_range.rows > rows_per_range
        ]
        if not oversized:
            break
        splitters = sorted(
            splitters
            + _sample_splitters(
                bucketed_df, oversized, rows_per_range, seed=len(splitters)
            )
        )
        bucketed_df = checkpointed_df.withColumn(
            "range", _get_range_id(checkpointed_df, splitters)
        )

    shard_row_counts = defaultdict(int)
    first_slots = []
    for key_range in ranges:
        first_slots.append(shard_row_counts[key_range.first_shard])
        shard_row_counts[key_range.first_shard] += key_range.rows
    lookup_df = _broadcast_range_lookup(
        df,
        ranges,
        shard=[key_range.first_shard for key_range in ranges],
        first_slot=first_slots,
    )
    slot = (
        col("first_slot")
        + row_number().over(Window.partitionBy("range").orderBy("position"))
        - 1
    )
    assignment_col = get_unused_column_name(df, "place")
    assigned_df = bucketed_df.join(lookup_df, "range").select(
        "record.*", array("shard", slot).alias(assignment_col)
    )
    return assigned_df.withColumns(
        {"shard": col(assignment_col)[0].cast("int"), "slot": col(assignment_col)[1]}
    ).drop(assignment_col)


def write_shards(assigned_df: DataFrame, path: str, tasks: int | None = None) -> None:
    """Write the output of :func:`assign_shards` to a new directory as Parquet, partitioned by shard.

    Rows are range-partitioned across ``tasks`` writers (default: the session's shuffle partitions), so a shard can be
    far larger than one task could write. Each file holds consecutive slots in order, and file numbers follow slot order.
    """
    partitioned_df = assigned_df.repartitionByRange(
        *([tasks] if tasks else []), "shard", "slot"
    )
    partitioned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def _encode_sort_key(key: Column) -> Column:
    """Encode an integer as an order-preserving 9-byte key, with nulls first."""
    hex_digits = lpad(F.hex(key.cast("long").bitwiseXOR(lit(-(1 << 63)))), 16, "0")
    return unhex(coalesce(concat(lit("01"), hex_digits), lit("00" * 9)))


def _get_range_id(stored: DataFrame, splitters: list[bytes]) -> Column:
    """Return each row's range id. Splitters get their own odd-numbered ranges, so any sampled key splits its range."""
    broadcast_splitters = stored.sparkSession.sparkContext.broadcast(
        np.array(splitters, bytes)
    )

    def find_range_ids(sort_keys: pa.Array) -> pa.Array:
        keys = sort_keys.to_numpy(zero_copy_only=False).astype(bytes)
        return pa.array(
            broadcast_splitters.value.searchsorted(keys)
            + broadcast_splitters.value.searchsorted(keys, "right")
        )

    # Mark the UDF nondeterministic so Spark does not evaluate it a second time to filter nulls before a join.
    return arrow_udf(find_range_ids, "long").asNondeterministic()("position")


def _collect_range_stats(bucketed_df: DataFrame, num_shards: int) -> list[_Range]:
    stats = sorted(
        bucketed_df.groupBy("range").agg(count("*"), F.sum("size")).collect()
    )
    total_size, offset, ranges = sum(size for _, _, size in stats), 0, []
    for range_id, num_rows, size in stats:
        midpoint_bounds = (size, size) if num_rows == 1 else (1, 2 * size - 1)
        first_shard, last_shard = (
            (2 * offset + half_bytes) * num_shards // (2 * total_size)
            for half_bytes in midpoint_bounds
        )
        ranges.append(
            _Range(range_id, num_rows, size, first_shard, last_shard - first_shard)
        )
        offset += size
    return ranges


def _sample_splitters(
    bucketed_df: DataFrame, oversized: list[_Range], rows_per_range: int, seed: int
) -> list[bytes]:
    """Return equal-weight quantiles of a size-weighted sample. A large record may be sampled more than once."""
    per_boundary = min(
        SPLITTERS_PER_BORDER,
        2
        + MAX_SPLITTERS_PER_PASS
        // (1 + sum(key_range.borders for key_range in oversized)),
    )
    splitter_counts = [
        10 + per_boundary * key_range.borders + 2 * key_range.rows // rows_per_range
        for key_range in oversized
    ]
    rates_df = _broadcast_range_lookup(
        bucketed_df,
        oversized,
        wanted=splitter_counts,
        range_size=[key_range.size for key_range in oversized],
    )
    expected_draws = (
        col("size") / col("range_size") * col("wanted") * SAMPLES_PER_SPLITTER
    )
    draws = floor(expected_draws + uniform(lit(seed), col("position"))).alias("draws")
    sample = (
        bucketed_df.join(rates_df, "range")
        .select("position", draws)
        .filter("draws > 0")
        .toArrow()
        .sort_by("position")
    )
    quantile = np.cumsum(sample["draws"].to_numpy()) // SAMPLES_PER_SPLITTER
    return sample["position"].filter(np.diff(quantile, prepend=0) > 0).to_pylist()


def _broadcast_range_lookup(
    rows: DataFrame, ranges: list[_Range], **columns: list[int]
) -> DataFrame:
    columns["range"] = [key_range.number for key_range in ranges]
    table = pa.table(
        {name: pa.array(values, pa.int64()) for name, values in columns.items()}
    )
    return broadcast(rows.sparkSession.createDataFrame(table))
