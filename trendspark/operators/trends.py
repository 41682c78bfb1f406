"""Per-video chart metrics. All operators use partial aggregation before the shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    min_by,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    when,
    xxhash64,
)

from trendspark.functions import times
from trendspark.functions.ratings import LABEL_COLUMN, TOP_RANK, reached_top
from trendspark.operators.history import select_valid_samples
from trendspark.operators.skew import coalesce_scan_partitions
from trendspark.schemas import require_columns

ENDPOINT_COLUMNS = ("start_position", "end_position")
PEAK_METRICS = ("peak_position", "trend_duration", "time_to_peak")
MOVEMENT_METRICS = (
    "net_change",
    "total_hours",
    "avg_hourly_change",
    "total_rise_steps",
    "total_fall_steps",
    "rise_count",
    "fall_count",
    "avg_rise_speed",
    "avg_fall_speed",
)
REQUIRED_CHANGE_COLUMNS = (
    "video_id",
    "new_position",
    "previous_position",
    "previous_timestamp",
)
# Sketches are exact up to 2**14 videos and have a standard error of 0.8% above that.
_SKETCH_BITS = 14


def peak_metrics(changes: DataFrame) -> DataFrame:
    """Compute :data:`PEAK_METRICS` for each video in a change log.

    ``peak_position`` is the best rank, including the initial rank. ``trend_duration`` is the number of distinct
    ``previous_timestamp`` values, not an elapsed time. ``time_to_peak`` is the number of whole days from the
    first sample to the ``previous_timestamp`` of the earliest change with the best ``new_position``.

    The log may be incomplete, unordered or contain duplicates. Nulls are ignored.
    """
    require_columns(changes.columns, REQUIRED_CHANGE_COLUMNS, "The change log")
    return changes.groupBy("video_id").agg(
        *_peak_aggregates(count_distinct("previous_timestamp"))
    )


def trend_metrics(changes: DataFrame) -> DataFrame:
    """Compute all metrics from a complete change log in one aggregation; Catalyst prunes unselected metrics."""
    metrics = _aggregate_with_endpoints(
        changes, _peak_aggregates(_count_chained_timestamps()) + _movement_aggregates()
    )
    return metrics.withColumn(LABEL_COLUMN, reached_top(col("peak_position")))


def trend_outcomes(changes: DataFrame) -> DataFrame:
    """Compute each video's first and last rank, peak metrics and top-10 label from a complete change log."""
    outcomes = _aggregate_with_endpoints(
        changes, _peak_aggregates(_count_chained_timestamps())
    )
    return outcomes.withColumn(LABEL_COLUMN, reached_top(col("peak_position")))


def trend_dynamics(changes: DataFrame) -> DataFrame:
    """Compute the size, count and speed of each video's rank rises and falls. Speed is null if no time elapsed."""
    return _aggregate_with_endpoints(changes, _movement_aggregates()).select(
        "video_id", *ENDPOINT_COLUMNS, *MOVEMENT_METRICS
    )


def _aggregate_with_endpoints(
    changes: DataFrame, aggregates: list[Column]
) -> DataFrame:
    require_columns(
        changes.columns,
        ["seq", "change_timestamp", *REQUIRED_CHANGE_COLUMNS],
        "The change log",
    )
    sort_key = struct("change_timestamp", "seq")
    return changes.groupBy("video_id").agg(
        min_by("previous_position", sort_key).alias("start_position"),
        max_by("new_position", sort_key).alias("end_position"),
        *aggregates,
    )


def _count_chained_timestamps() -> Column:
    """Count distinct ``previous_timestamp`` values without a second aggregation, assuming contiguous changes.

    Each distinct value starts exactly one change of nonzero duration, unless it equals the final change timestamp.
    """
    start_ts = col("previous_timestamp")
    end_ts = col("change_timestamp")
    return count_if(start_ts < end_ts) + (F.max(start_ts) == F.max(end_ts)).cast("int")


def _peak_aggregates(distinct_timestamp_count: Column) -> list[Column]:
    start_ts = col("previous_timestamp")
    sort_keys = (start_ts.isNull(), start_ts)
    first_change = F.min(
        when(isnotnull("previous_position"), struct(*sort_keys, "previous_position"))
    )
    peak_change = F.min(
        when(isnotnull("new_position"), struct("new_position", *sort_keys))
    )
    return [
        least(peak_change["new_position"], first_change["previous_position"]).alias(
            "peak_position"
        ),
        distinct_timestamp_count.alias("trend_duration"),
        times.whole_days_between(
            F.min(start_ts), peak_change["previous_timestamp"]
        ).alias("time_to_peak"),
    ]


def _movement_aggregates() -> list[Column]:
    rank_gain = col("previous_position").cast("bigint") - col("new_position")
    duration_micros = times.micros_between("previous_timestamp", "change_timestamp")
    total_hours = F.sum(duration_micros) / times.MICROS_PER_HOUR
    aggregates = [
        F.sum(rank_gain).alias("net_change"),
        total_hours.alias("total_hours"),
        try_divide(F.sum(rank_gain), total_hours).alias("avg_hourly_change"),
    ]
    for direction, delta in (("rise", rank_gain), ("fall", -rank_gain)):
        total_steps = F.sum(greatest(delta, lit(0)))
        direction_hours = (
            F.sum(when(delta > 0, duration_micros)) / times.MICROS_PER_HOUR
        )
        aggregates += [
            total_steps.alias(f"total_{direction}_steps"),
            count_if(delta > 0).alias(f"{direction}_count"),
            try_divide(total_steps, direction_hours).alias(f"avg_{direction}_speed"),
        ]
    return aggregates


def chart_spans(video_stats: DataFrame) -> DataFrame:
    """Compute each sampled video's first and last sample and best and worst rank. Supports streaming input."""
    rank = col("current_position")
    sample = struct("updated_at", "seq", rank)
    by_video = select_valid_samples(video_stats).groupBy("video_id")
    return by_video.agg(
        F.min(sample).alias("first_sample"),
        F.max(sample).alias("last_sample"),
        F.min(rank).alias("peak_position"),
        F.max(rank).alias("worst_position"),
        F.min(when(rank <= TOP_RANK, col("updated_at"))).alias("first_top_ten_at"),
    )


def combine_spans(spans: DataFrame) -> DataFrame:
    """Merge partial :func:`chart_spans` results into one row per video. The underlying samples may overlap."""
    min_aggregates = (
        F.min(name).alias(name)
        for name in ("first_sample", "peak_position", "first_top_ten_at")
    )
    max_aggregates = (
        F.max(name).alias(name) for name in ("last_sample", "worst_position")
    )
    return (
        spans.groupBy("video_id")
        .agg(*min_aggregates, *max_aggregates)
        .select(spans.columns)
    )


def moving_videos(spans: DataFrame) -> DataFrame:
    """Return the first rank, last rank and label of videos whose rank changed, without building a change log."""
    return spans.filter(col("peak_position") < col("worst_position")).select(
        "video_id",
        reached_top(col("peak_position")).alias("label"),
        col("first_sample.current_position").alias("start_position"),
        col("last_sample.current_position").alias("end_position"),
    )


def current_labels(spans: DataFrame) -> DataFrame:
    """Return each sampled video's latest rank, and whether and when it first reached the top 10."""
    return spans.select(
        "video_id",
        col("first_sample.updated_at").alias("first_seen"),
        col("last_sample.current_position").alias("latest_position"),
        "peak_position",
        reached_top(col("peak_position")).alias(LABEL_COLUMN),
        "first_top_ten_at",
    )


def peak_from_samples(video_stats: DataFrame) -> DataFrame:
    """Label every sampled video, including those absent from the change log because their rank never changed."""
    peak = F.min("current_position")
    by_video = select_valid_samples(video_stats).groupBy("video_id")
    return by_video.agg(
        count("*").alias("sample_count"),
        peak.alias("peak_position"),
        F.min(struct("current_position", "updated_at"))["updated_at"].alias("peak_at"),
        F.min("updated_at").alias("first_seen"),
        F.max("updated_at").alias("last_seen"),
        reached_top(peak).alias(LABEL_COLUMN),
        (peak < F.max("current_position")).alias("has_changes"),
    )


def distinct_videos_approx(video_stats: DataFrame) -> DataFrame:
    """Estimate the distinct video count per UTC day and overall in a single pass, using mergeable sketches.

    A theta sketch depends only on the set of IDs, so duplicates and row order do not affect the estimate.
    """
    by_day = coalesce_scan_partitions(select_valid_samples(video_stats)).groupBy(
        times.utc_date("updated_at").alias("chart_date")
    )
    # Hash the IDs first because the sketch ignores empty strings.
    id_sketch = theta_sketch_agg(xxhash64("video_id"), _SKETCH_BITS)
    daily_sketches = by_day.agg(count("*").alias("samples"), id_sketch.alias("ids"))
    daily = daily_sketches.select(lit("day").alias("scope"), "*")
    overall = daily_sketches.agg(
        lit("overall").alias("scope"),
        coalesce(F.sum("samples"), lit(0)).alias("samples"),
        theta_union_agg("ids", _SKETCH_BITS).alias("ids"),
    )
    return daily.unionByName(overall, allowMissingColumns=True).select(
        "scope",
        "chart_date",
        col("samples").alias("sample_count"),
        theta_sketch_estimate("ids").alias("video_estimate"),
    )
