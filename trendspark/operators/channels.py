"""Channel features built from channel profiles and the channel statistics log."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    try_divide,
    xxhash64,
)

from trendspark.functions import times
from trendspark.operators.skew import Slices
from trendspark.schemas import CHANNEL_COUNTERS, TABLES, require_columns

CHANNEL_FEATURES = (
    "channel_main_title",
    "channel_published_at",
    "channel_country",
    *CHANNEL_COUNTERS,
    "channel_stats_timestamp",
    "channel_age_days",
    "channel_views_per_subscriber",
    "channel_videos_per_subscriber",
)

_COUNTERS = ("view_count", "subscriber_count", "video_count")
# Mappings from source column names to feature names.
_CHANNEL_RENAMES = {
    "title": "channel_main_title",
    "published_at": "channel_published_at",
    "country": "channel_country",
}
_SNAPSHOT_RENAMES = {
    "seq": "stats_seq",
    "view_count": "channel_total_view_count",
    "subscriber_count": "channel_subscriber_count",
    "video_count": "channel_total_video_count",
    "logged_at": "channel_stats_timestamp",
}


def select_valid_snapshots(log: DataFrame) -> DataFrame:
    """Select snapshots with a non-null channel id and timestamp, keeping whichever counter columns are present."""
    require_columns(
        log.columns, ["channel_id", "logged_at", "seq"], "channel_statistics_log"
    )
    counters = (name for name in _COUNTERS if name in log.columns)
    is_valid = isnotnull("channel_id") & isnotnull("logged_at")
    return log.select("channel_id", "seq", "logged_at", *counters).filter(is_valid)


def _get_latest_per_channel(snapshots: DataFrame, **aggregates: Column) -> DataFrame:
    snapshot = struct(
        "logged_at", "seq", *(name for name in _COUNTERS if name in snapshots.columns)
    )
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    latest = snapshots.groupBy("channel_id").agg(
        F.max(snapshot).alias("newest"), *agg_exprs
    )
    return latest.select("*", "newest.*").select(*snapshots.columns, *aggregates)


def current_snapshots(log: DataFrame) -> DataFrame:
    """Return the single latest snapshot per channel, breaking ties by last arrival. Supports streaming input."""
    return _get_latest_per_channel(select_valid_snapshots(log))


def _get_latest_timestamps(snapshots: DataFrame) -> DataFrame:
    """Return each channel's latest timestamp. Joining back on both columns spreads a hot channel across partitions."""
    return snapshots.groupBy("channel_id").agg(F.max("logged_at").alias("logged_at"))


def latest_channel_stats(log: DataFrame) -> DataFrame:
    """Return :func:`current_snapshots` plus ``tied_rows``, the number of snapshots at the latest timestamp."""
    snapshots = select_valid_snapshots(log)
    latest = snapshots.join(
        _get_latest_timestamps(snapshots), ["channel_id", "logged_at"], "semi"
    ).select(snapshots.columns)
    return _get_latest_per_channel(latest, tied_rows=count("*"))


def stats_at_publication(
    videos: DataFrame, log: DataFrame, rows_per_slice: int | None = None
) -> DataFrame:
    """As-of join each video to its channel's latest snapshot at publication time, to avoid leaking future data.

    Videos and snapshots are unioned into one timeline per channel, where a video sorts after snapshots with the same
    timestamp. Each video matches at most one snapshot. Timelines of hot channels are split into slices to handle skew.
    """
    require_columns(
        videos.columns, ["video_id", "channel_id", "published_at"], "videos"
    )
    require_columns(log.columns, _COUNTERS, "channel_statistics_log")
    video_events = videos.selectExpr("video_id", "channel_id", "published_at AS time")
    snapshot = struct("logged_at", "seq", *_COUNTERS)
    snapshot_events = select_valid_snapshots(log).select(
        "channel_id", col("logged_at").alias("time"), "seq", snapshot.alias("snapshot")
    )
    has_join_keys = isnotnull("channel_id") & isnotnull("time")
    timeline = snapshot_events.unionByName(
        video_events.filter(has_join_keys), allowMissingColumns=True
    ).withColumns(
        {
            "is_video": isnull("snapshot").cast("int"),
            "seq": coalesce("seq", xxhash64("video_id")),
        }
    )
    slices = Slices.plan(
        timeline, "channel_id", ["time", "is_video", "seq"], rows_per_slice
    )
    matched = slices.greatest_before(
        slices.tag(timeline), "latest", col("snapshot")
    ).filter("is_video = 1")
    stats = (
        col("latest")[name].alias(_SNAPSHOT_RENAMES[name])
        for name in ("seq", "logged_at", *_COUNTERS)
    )
    all_videos = matched.unionByName(
        video_events.filter(~has_join_keys), allowMissingColumns=True
    )
    return all_videos.select(
        "video_id", "channel_id", col("time").alias("video_published_at"), *stats
    )


def select_channel_profiles(channels: DataFrame) -> DataFrame:
    """Select the available channel profile columns and rename them to their feature names."""
    require_columns(channels.columns, ["channel_id"], "channels")
    profiles = channels.select(
        "channel_id", *(name for name in _CHANNEL_RENAMES if name in channels.columns)
    )
    return profiles.withColumnsRenamed(_CHANNEL_RENAMES)


def join_channel_snapshots(
    channels: DataFrame, snapshots: DataFrame, how: str = "left"
) -> DataFrame:
    """Join channel profiles to ``snapshots`` and rename the columns to their feature names."""
    return select_channel_profiles(channels).join(
        snapshots.withColumnsRenamed(_SNAPSHOT_RENAMES), "channel_id", how
    )


def with_subscriber_ratios(df: DataFrame) -> DataFrame:
    """Add views and videos per subscriber; null if there are no subscribers."""
    require_columns(df.columns, CHANNEL_COUNTERS, "The table of channel features")
    views, subscribers, videos = CHANNEL_COUNTERS
    return df.withColumns(
        {
            "channel_views_per_subscriber": try_divide(views, subscribers),
            "channel_videos_per_subscriber": try_divide(videos, subscribers),
        }
    )


def channel_features(channels: DataFrame, log: DataFrame, as_of: datetime) -> DataFrame:
    """Build one feature row per channel and latest snapshot, including the channel's age in whole days at ``as_of``.

    A channel without snapshots still gets one row. The age is null if the creation time is unparseable or later than
    ``as_of``. A naive ``as_of`` is treated as UTC.
    """
    require_columns(channels.columns, TABLES["channels"], "channels")
    as_of_time = lit(as_of if as_of.tzinfo else as_of.replace(tzinfo=UTC))
    age_days = times.whole_days_between(
        times.parse_instant("channel_published_at"), as_of_time
    )
    snapshots = select_valid_snapshots(log)
    timestamped_profiles = select_channel_profiles(channels).join(
        _get_latest_timestamps(snapshots), "channel_id", "left"
    )
    # AQE can split a partition skewed by tied snapshots in an inner join, but not in a left join.
    matched = snapshots.join(timestamped_profiles, ["channel_id", "logged_at"])
    all_channels = matched.unionByName(
        timestamped_profiles.filter(isnull("logged_at")), allowMissingColumns=True
    )
    features = with_subscriber_ratios(
        all_channels.withColumnsRenamed(_SNAPSHOT_RENAMES)
    )
    return features.withColumn("channel_age_days", age_days).select(
        "channel_id", "stats_seq", *CHANNEL_FEATURES
    )
