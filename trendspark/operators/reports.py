"""Summaries of per-video trend metrics by thumbnail style, category, channel and title word."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    bround,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    grouping,
    isnotnull,
    lit,
    percentile,
    split,
    struct,
    try_divide,
    when,
)

from trendspark.errors import MissingColumnError
from trendspark.functions import text
from trendspark.functions.literals import create_literal_df
from trendspark.functions.ratings import LABEL_COLUMN
from trendspark.operators.titles import select_video_titles
from trendspark.schemas import require_columns
from trendspark.session import checkpoint_columns

log = logging.getLogger(__name__)

CLUSTER_METRICS = (
    "start_position",
    "end_position",
    "net_change",
    "avg_hourly_change",
    "total_hours",
    "avg_rise_speed",
    "avg_fall_speed",
)
CATEGORY_METRICS = ("peak_position", "time_to_peak", "net_change", "total_hours")
# Exclusive upper bound on the subscriber count of each size class.
SIZE_CLASSES = {
    "under_10k": 10_000,
    "under_100k": 100_000,
    "under_1m": 1_000_000,
    "under_10m": 10_000_000,
}


def _per_group_and_overall(
    df: DataFrame, group_col: str, scope: str, aggregates: Sequence[Column]
) -> DataFrame:
    """Roll up by ``group_col``. Videos with a null group key count only toward the overall row.

    A rollup of empty input is empty, so an all-null row, which aggregates ignore, guarantees the overall row.
    """
    padded_df = df.unionByName(
        create_literal_df(df.sparkSession, [{}], "video_id string"),
        allowMissingColumns=True,
    )
    scope_col = (
        when(grouping(group_col) == 1, "overall").otherwise(scope).alias("scope")
    )
    summary = padded_df.rollup(group_col).agg(
        scope_col, count("video_id").alias("video_count"), *aggregates
    )
    measures = [name for name in summary.columns if name not in ("scope", group_col)]
    return summary.filter(isnotnull(group_col) | (col("scope") == "overall")).select(
        "scope", group_col, *measures
    )


def _top_ten_aggregates() -> list[Column]:
    return [
        count_if(col(LABEL_COLUMN) == 1).alias("top_ten_videos"),
        avg(LABEL_COLUMN).alias("top_ten_rate"),
    ]


def cluster_trend_report(
    videos: DataFrame,
    cluster_col: str = "thumbnail_cluster",
    metrics: Sequence[str] = CLUSTER_METRICS,
    digits: int = 2,
) -> DataFrame:
    """Compute the video count and metric means, rounded half to even, per cluster and overall."""
    require_columns(
        videos.columns, ["video_id", cluster_col], "The table of clustered videos"
    )
    available_metrics = [name for name in metrics if name in videos.columns]
    if not available_metrics:
        raise MissingColumnError(
            f"The table of clustered videos has none of the metrics {', '.join(metrics)}"
        )
    for name in metrics:
        if name not in available_metrics:
            log.warning(
                "Metric %s is absent and is left out of the cluster report", name
            )
    means = [
        bround(avg(name), digits).alias(f"mean_{name}") for name in available_metrics
    ]
    return _per_group_and_overall(videos, cluster_col, "cluster", means)


def category_trend_report(metrics: DataFrame, videos: DataFrame) -> DataFrame:
    """Compute the top-10 rate and mean trend metrics per video category and overall."""
    require_columns(videos.columns, ["video_id", "category_id"], "videos")
    categorized_df = metrics.join(
        videos.select("video_id", "category_id"), "video_id", "left"
    )
    means = [avg(name).alias(f"mean_{name}") for name in CATEGORY_METRICS]
    return _per_group_and_overall(
        categorized_df, "category_id", "category", [*_top_ten_aggregates(), *means]
    )


def _with_channel_id(metrics: DataFrame, videos: DataFrame) -> DataFrame:
    require_columns(videos.columns, ["video_id", "channel_id"], "videos")
    return metrics.join(videos.select("video_id", "channel_id"), "video_id", "left")


def channel_trend_summary(
    metrics: DataFrame,
    videos: DataFrame,
    channels: DataFrame,
    current_snapshots: DataFrame,
) -> DataFrame:
    """Return each channel's chart statistics and subscriber count. Videos are aggregated before any channel join."""
    by_channel = _with_channel_id(metrics, videos).groupBy("channel_id")
    channel_stats = by_channel.agg(
        count("*").alias("video_count"),
        F.sum(LABEL_COLUMN).alias("top_ten_videos"),
        F.min(struct("peak_position", "video_id")).alias("best"),
        F.sum("total_hours").alias("total_hours"),
    )
    return (
        channels.select("channel_id")
        .join(
            current_snapshots.select("channel_id", "subscriber_count"),
            "channel_id",
            "left",
        )
        .join(channel_stats, "channel_id", "left")
        .select(
            "channel_id",
            "subscriber_count",
            "video_count",
            "top_ten_videos",
            col("best.peak_position").alias("best_position"),
            col("best.video_id").alias("best_video_id"),
            "total_hours",
        )
        .fillna(0, subset=["video_count", "top_ten_videos", "total_hours"])
    )


def size_class(subscriber_count: Column) -> Column:
    """Bucket a subscriber count into a named size class."""
    case_expr = when(subscriber_count.isNull(), "unknown")
    for class_name, upper_bound in SIZE_CLASSES.items():
        case_expr = case_expr.when(subscriber_count < upper_bound, class_name)
    return case_expr.otherwise("10m_or_more")


def success_by_channel_size(
    outcomes: DataFrame, videos: DataFrame, current_snapshots: DataFrame
) -> DataFrame:
    """Compute the top-10 rate and median peak position of the videos in ``outcomes`` by channel size class.

    Videos are pre-aggregated by channel and peak position. A chart has few ranks, so this bounds both a large
    channel's join input and the state needed for the exact median.
    """
    peak_counts = (
        _with_channel_id(outcomes, videos)
        .groupBy("channel_id", "peak_position", LABEL_COLUMN)
        .count()
    )
    joined_df = peak_counts.join(
        current_snapshots.select("channel_id", "subscriber_count"), "channel_id", "left"
    )
    video_count = F.sum("count")
    top_ten_videos = F.sum(col("count") * col(LABEL_COLUMN))
    return joined_df.groupBy(
        size_class(col("subscriber_count")).alias("size_class")
    ).agg(
        count_distinct("channel_id").alias("channel_count"),
        video_count.alias("video_count"),
        top_ten_videos.alias("top_ten_videos"),
        (top_ten_videos / video_count).alias("top_ten_rate"),
        percentile("peak_position", 0.5, col("count")).alias("median_peak_position"),
    )


def title_word_report(outcomes: DataFrame, videos: DataFrame) -> DataFrame:
    """Compute the top-10 rate, lift and chi-square statistic for every title word.

    ``lift`` is the word's top-10 rate divided by the overall rate, and ``chi_square`` is Pearson's statistic for word
    presence against the label. Each is null on division by zero. Words are counted once per video, and Turkish
    characters are preserved.
    """
    joined_df = outcomes.select("video_id", "peak_position", LABEL_COLUMN).join(
        select_video_titles(videos), "video_id"
    )
    # Add an empty-string sentinel to every video's words to compute the overall totals in the same pass.
    words = array_union(
        split(text.clean_title("title", keep_turkish=True), " "), array(lit(""))
    )
    word_counts = checkpoint_columns(
        joined_df.withColumn("word", explode(words))
        .groupBy("word")
        .agg(
            count("*").alias("video_count"),
            F.sum(LABEL_COLUMN).alias("top_ten_videos"),
            avg("peak_position").alias("mean_peak_position"),
        )
    )
    _, total, positives, _ = word_counts.filter(col("word") == "").first() or (
        "",
        0,
        0,
        None,
    )
    video_count = col("video_count")
    rate = col("top_ten_videos") / col("video_count")
    determinant = (
        col("top_ten_videos").cast("decimal(18)") * total
        - video_count.cast("decimal(18)") * positives
    )
    marginal_product = (
        video_count.cast("double")
        * (total - video_count)
        * float(positives * (total - positives))
    )
    return word_counts.filter(col("word") != "").select(
        "word",
        "video_count",
        "top_ten_videos",
        rate.alias("top_ten_rate"),
        try_divide(rate * total, lit(positives)).alias("lift"),
        try_divide(total * determinant.cast("double") ** 2, marginal_product).alias(
            "chi_square"
        ),
        "mean_peak_position",
    )
