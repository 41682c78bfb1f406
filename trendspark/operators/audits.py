"""Data quality audits that check whether a dataset is trainable and which stages dropped its videos."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    inline,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from trendspark.functions.ratings import LABEL_COLUMN
from trendspark.operators.dataset import MIN_STRATIFIED_SHARE, VideoFeatures
from trendspark.operators.history import is_valid_sample


def label_distribution(
    dataset: DataFrame, label_column: str = LABEL_COLUMN
) -> DataFrame:
    """Return the row count, video count and share per label, and flag whether training and stratifying are possible."""
    by_label = dataset.dropna(subset=label_column).groupBy(
        col(label_column).alias("label")
    )
    counts = by_label.agg(
        count("*").alias("row_count"), count_distinct("video_id").alias("video_count")
    )
    totals = counts.agg(
        collect_list(struct(*counts.columns)).alias("labels"),
        F.sum("row_count").alias("all_rows"),
        F.min("row_count").alias("rarest"),
        (count("*") > 1).alias("trainable"),
    )
    exceeds_min_share = try_divide("rarest", "all_rows") > MIN_STRATIFIED_SHARE
    return totals.select("*", inline("labels")).select(
        *counts.columns,
        try_divide("row_count", "all_rows").alias("share"),
        "trainable",
        (col("trainable") & exceeds_min_share).alias("stratifiable"),
    )


def join_row_counts(ranked_videos: DataFrame, features: VideoFeatures) -> DataFrame:
    """Return a single row with the row count after each join that builds the feature table."""
    per_video, stages = _join_stage_counts({"changed": ranked_videos}, features)
    return per_video.agg(
        *(
            coalesce(F.sum(row_count), lit(0)).alias(stage)
            for stage, row_count in stages.items()
        )
    )


def dataset_funnel(
    video_stats: DataFrame, changes: DataFrame, features: VideoFeatures
) -> DataFrame:
    """Count the rows and videos remaining at each stage from chart samples to the feature table."""
    chart_samples = {
        "sampled": video_stats.filter(is_valid_sample()),
        "incomplete": video_stats.filter(~is_valid_sample()),
    }
    per_video, join_stages = _join_stage_counts(
        chart_samples | {"changed": changes}, features
    )
    rows_per_video = {
        "charted": col("sampled") + col("incomplete"),
        "sampled": col("sampled"),
        "changed": col("changed"),
        **join_stages,
    }
    stages = [
        struct(
            lit(stage_number).alias("stage_number"),
            lit(stage).alias("stage"),
            coalesce(F.sum(row_count), lit(0)).alias("row_count"),
            count(when(row_count > 0, col("video_id"))).alias("video_count"),
        )
        for stage_number, (stage, row_count) in enumerate(
            rows_per_video.items(), start=1
        )
    ]
    return per_video.agg(array(*stages).alias("stages")).select(inline("stages"))


def _join_stage_counts(
    inputs: dict[str, DataFrame], features: VideoFeatures
) -> tuple[DataFrame, dict[str, Column]]:
    """Return per-video row counts for each input, and expressions for the row count after each join.

    The inputs are projected to ids and counted in a single aggregation, so the vector columns are never read.
    """
    inputs = inputs | {
        "image": features.image_vectors,
        "title": features.title_vectors,
        "described": features.described_videos,
    }
    tagged_ids = (
        df.select("video_id", lit(name).alias("input")) for name, df in inputs.items()
    )
    by_video = reduce(DataFrame.union, tagged_ids).groupBy("video_id")
    with_image = least("changed", "image", lit(1))
    with_title = least(with_image, "title")
    stages = {
        "with_image": with_image,
        "with_title": with_title,
        "with_metadata": least(with_title, "described"),
        "with_channel": with_title * col("described"),
    }
    return (
        by_video.agg(*(count_if(col("input") == name).alias(name) for name in inputs)),
        stages,
    )
