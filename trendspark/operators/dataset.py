"""Join ranks, embeddings, video metadata and channel features into labelled tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, struct, when

from trendspark.functions import text
from trendspark.functions.ratings import (
    LABEL_COLUMN,
    TOP_RANK,
    get_label_column_name,
    reached_top,
)
from trendspark.operators.channels import CHANNEL_FEATURES
from trendspark.operators.skew import look_up_if_given, look_up_many
from trendspark.operators.trends import ENDPOINT_COLUMNS, peak_metrics
from trendspark.schemas import CHANNEL_COUNTERS, TABLES, require_columns

FEATURE_COLUMNS = (
    "video_id",
    "stats_seq",
    "title",
    *ENDPOINT_COLUMNS,
    "image_emb",
    "title_emb",
    "channel_id",
    "category_id",
    "video_published_at",
    *CHANNEL_FEATURES,
)
CATEGORICAL_COLUMNS = ("category_id", "channel_country")
TRAINING_COLUMNS = (
    "video_id",
    "label",
    *ENDPOINT_COLUMNS,
    *CHANNEL_COUNTERS,
    *CATEGORICAL_COLUMNS,
    "title_emb",
    "image_emb",
)
# A label with at most this share of the rows is too rare for a stratified split.
MIN_STRATIFIED_SHARE = 0.05


@dataclass(frozen=True)
class VideoFeatures:
    """Input tables for all video features except ranks. ``channels`` holds optional channel features.

    ``with_ties`` indicates that ``channels`` may have multiple rows per channel, one for each tied snapshot.
    """

    image_vectors: DataFrame
    title_vectors: DataFrame
    videos: DataFrame
    channels: DataFrame | None
    with_ties: bool = False

    def __post_init__(self) -> None:
        require_columns(
            self.image_vectors.columns, TABLES["image_vectors"], "image_vectors"
        )
        require_columns(
            self.title_vectors.columns, TABLES["title_vectors"], "title_vectors"
        )
        require_columns(self.videos.columns, ["video_id", "channel_id"], "videos")

    @property
    def described_videos(self) -> DataFrame:
        if self.channels is None:
            return self.videos
        return (look_up_many if self.with_ties else look_up_if_given)(
            self.videos, self.channels, "channel_id"
        )

    def merge(self, ranked_videos: DataFrame) -> DataFrame:
        """Join the input tables to ``ranked_videos``, dropping videos that lack metadata or either embedding.

        Channels are joined first, so the wide embedding columns are shuffled only once and never by channel.
        """
        return (
            self.described_videos.join(ranked_videos, "video_id")
            .join(self.image_vectors.select("video_id", "image_emb"), "video_id")
            .join(self.title_vectors.select("video_id", "title_emb"), "video_id")
        )


def feature_table(
    ranked_videos: DataFrame, features: VideoFeatures, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Build one row per video and channel feature row, for ``ranked_videos`` with metadata and both embeddings.

    Tied channel snapshots duplicate a video, and an unmatched channel gives nulls. ``extra_columns`` are passed through
    from ``ranked_videos`` and come last.
    """
    joined = features.merge(ranked_videos).withColumnRenamed(
        "published_at", "video_published_at"
    )
    require_columns(joined.columns, FEATURE_COLUMNS, "The merge of the feature inputs")
    return joined.withColumn("title", text.display_title("title")).select(
        *FEATURE_COLUMNS, *extra_columns
    )


def labelled_dataset(
    features: DataFrame,
    changes: DataFrame,
    threshold: int = TOP_RANK,
    unknown_as_null: bool = False,
) -> DataFrame:
    """Left join each video's peak metrics and label it by whether its peak rank is within ``threshold``.

    A video without changes has null metrics and label 0, or a null label if ``unknown_as_null`` is set.
    """
    require_columns(features.columns, ["video_id"], "The feature table")
    peak = col("peak_position")
    label = when(
        peak.isNotNull() | lit(not unknown_as_null), reached_top(peak, threshold)
    )
    return features.join(peak_metrics(changes), "video_id", "left").withColumn(
        get_label_column_name(threshold), label
    )


def training_rows(
    ranked_videos: DataFrame, features: VideoFeatures, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Build one labelled row of model inputs per video, assuming channel features have one row per channel.

    This prevents a video from leaking across the train/test split. Nulls are not imputed. Ranks, counters and
    categories are skipped if absent. Any other columns of ``ranked_videos``, then ``extra_columns``, come last.
    """
    require_columns(
        ranked_videos.columns, ["video_id", "label"], "The table of charted videos"
    )
    joined = features.merge(ranked_videos)
    output_columns = dict.fromkeys(
        [*TRAINING_COLUMNS, *ranked_videos.columns, *extra_columns]
    )
    return joined.select([name for name in output_columns if name in joined.columns])


def deduplicate_videos(
    dataset: DataFrame, columns: Sequence[str], label_column: str = LABEL_COLUMN
) -> DataFrame:
    """Select ``video_id``, ``label`` and ``columns`` from a labelled dataset or the output of :func:`training_rows`.

    Unlabelled rows are dropped. Rows repeated by tied channel snapshots are deduplicated, keeping the last to arrive.
    """
    if "label" not in dataset.columns:
        require_columns(dataset.columns, [label_column], "The dataset")
        dataset = dataset.withColumnRenamed(label_column, "label")
    require_columns(dataset.columns, ["video_id", *columns], "The dataset")
    labelled = dataset.dropna(subset=["video_id", "label"]).withColumn(
        "label", col("label").cast("int")
    )
    if "stats_seq" not in labelled.columns:
        return labelled.select("video_id", "label", *columns)
    latest_record = max_by(struct("label", *columns), struct("stats_seq"))
    return (
        labelled.groupBy("video_id")
        .agg(latest_record.alias("newest"))
        .select("video_id", "newest.*")
    )
