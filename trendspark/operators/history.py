"""Per-video rank history: ordered samples and the rank changes between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    struct,
    when,
)

from trendspark.functions import text, times
from trendspark.operators.skew import SLICE, Slices
from trendspark.operators.titles import select_video_titles
from trendspark.schemas import CHANGE_LOG_SCHEMA, TABLES, require_columns

SAMPLE_COLUMNS = tuple(TABLES["video_stats"])


def is_valid_sample() -> Column:
    """Return whether a chart row has a non-null video ID, rank and timestamp."""
    return (
        isnotnull("video_id") & isnotnull("current_position") & isnotnull("updated_at")
    )


def select_valid_samples(video_stats: DataFrame) -> DataFrame:
    """Select the chart rows with a non-null video ID, rank and timestamp."""
    require_columns(video_stats.columns, SAMPLE_COLUMNS, "video_stats")
    return video_stats.select(*SAMPLE_COLUMNS).filter(is_valid_sample())


def position_changes(
    video_stats: DataFrame,
    videos: DataFrame | None = None,
    slice_rows: int | None = None,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Return one row per rank change, comparing consecutive samples ordered by timestamp and then ``seq``.

    ``previous_timestamp`` is when the previous rank was first seen, not last seen, so a video's change intervals are
    contiguous. If ``videos`` is provided, each change includes the video title. Pass a materialized table of each
    video's sample ``count`` as ``sizes`` to avoid two passes over the samples.
    """
    valid_samples = select_valid_samples(video_stats)
    slices = _plan_video_slices(valid_samples, slice_rows, sizes)
    tagged_df = slices.tag(valid_samples)
    if slices.cuts:
        tagged_df = tagged_df.unionByName(
            _open_runs_at_slice_start(tagged_df.filter(slices.is_cut), slices)
        )
    changes = (
        _run_starts(slices.dealt(tagged_df), slices)
        .select(
            "seq",
            *slices.columns,
            col("updated_at").alias("change_timestamp"),
            col("current_position").alias("new_position"),
            lag("current_position").over(slices.window).alias("previous_position"),
            lag("updated_at").over(slices.window).alias("previous_timestamp"),
        )
        .filter(col("previous_position").isNotNull())
        .withColumn(
            "hours_since_last_change",
            times.rounded_hours_between("previous_timestamp", "change_timestamp"),
        )
    )
    if videos is not None:
        changes = slices.attach(changes, select_video_titles(videos)).withColumn(
            "title", text.display_title("title")
        )
    return changes.select(
        [name for name in CHANGE_LOG_SCHEMA if name in changes.columns]
    )


def rank_history(
    video_stats: DataFrame, videos: DataFrame, slice_rows: int | None = None
) -> DataFrame:
    """Return every chart row with its title and per-video row number, sorted within each partition.

    Null timestamps sort first. Rows with a null video ID get a null title and row number.
    """
    require_columns(video_stats.columns, SAMPLE_COLUMNS, "video_stats")
    samples = video_stats.select(*SAMPLE_COLUMNS)
    slices = _plan_video_slices(samples, slice_rows)
    tagged_df = slices.tag(samples.filter(col("video_id").isNotNull()))
    numbered_df = slices.attach(
        slices.running_totals(tagged_df, {"history_number": lit(1)}),
        select_video_titles(videos),
    )
    return (
        # The window output is already in this order, so Spark only sorts if the join did not preserve it.
        numbered_df.sortWithinPartitions(*slices.columns, *slices.order)
        .unionByName(samples.filter(col("video_id").isNull()), allowMissingColumns=True)
        .select(
            "seq",
            "video_id",
            "title",
            "current_position",
            "updated_at",
            "history_number",
        )
    )


def trend_series(
    video_stats: DataFrame, videos: DataFrame, slice_rows: int | None = None
) -> DataFrame:
    """Return the rank chart's numbered points, caption and file name for each video with at least two samples."""
    valid_samples = select_valid_samples(video_stats)
    slices = _plan_video_slices(valid_samples, slice_rows)
    points = (
        slices.running_totals(
            slices.tag(valid_samples), {"point_number": lit(1)}
        ).withColumn("has_next", lead("seq").over(slices.window).isNotNull())
        # The slices were planned on these same rows, and a key is only split if at least two of its rows were sampled.
        .filter((col("point_number") > 1) | col("has_next") | slices.is_cut)
    )
    chart_labels = select_video_titles(videos).select(
        "video_id",
        text.format_caption("title").alias("caption"),
        text.chart_file_name("video_id").alias("chart_name"),
    )
    return slices.attach(points, chart_labels).select(
        "video_id",
        "point_number",
        "updated_at",
        "current_position",
        text.display_title("caption").alias("caption"),
        coalesce("chart_name", text.chart_file_name("video_id")).alias("chart_name"),
    )


def _plan_video_slices(
    video_stats: DataFrame, slice_rows: int | None, sizes: DataFrame | None = None
) -> Slices:
    return Slices.plan(
        video_stats, "video_id", ["updated_at", "seq"], slice_rows, sizes
    )


def _run_starts(tagged_df: DataFrame, slices: Slices) -> DataFrame:
    """Return the first sample of each run of consecutive equal ranks within a slice."""
    is_repeat = col("current_position").eqNullSafe(
        lag("current_position").over(slices.window)
    )
    return (
        tagged_df.withColumn("repeats", is_repeat)
        .filter(~col("repeats"))
        .drop("repeats")
    )


def _open_runs_at_slice_start(tagged_df: DataFrame, slices: Slices) -> DataFrame:
    """For each slice after a video's first, return the first sample of the run still open at the slice boundary.

    Prepending this sample makes a slice yield exactly the same changes as it would within the full history.
    """
    per_slice = _run_starts(tagged_df, slices).groupBy(slices.columns)
    per_slice = per_slice.agg(
        F.max(struct("updated_at", "seq", "current_position")).alias("last_run"),
        count("*").alias("runs"),
    )
    rank = col("last_run.current_position")
    previous_rank = lag(rank).over(Window.partitionBy("video_id").orderBy(SLICE))
    is_continuation = (col("runs") == 1) & rank.eqNullSafe(previous_rank)
    return (
        per_slice.withColumn("begun", when(~is_continuation, col("last_run")))
        .withColumn(
            "open_run", last("begun", ignorenulls=True).over(slices.earlier_slices)
        )
        .filter(col("open_run").isNotNull())
        .select(*slices.columns, "open_run.*")
    )
