"""Walk-forward backtesting of the pre-publication model, using point-in-time data to avoid leakage."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from trendspark.errors import NotTrainableError
from trendspark.functions.literals import any_of, create_literal_df
from trendspark.jobs.experiments import predictions, log_evaluation_metrics
from trendspark.learning import recipes
from trendspark.learning.splitting import ClassCounts
from trendspark.operators import channels, dataset, trends
from trendspark.schemas import VIDEO_TABLES
from trendspark.session import checkpoint_columns, run_concurrently
from trendspark.sources.tables import read_tables

log = logging.getLogger(__name__)

BACKTEST_RECIPE = replace(recipes.SERVING, name="backtest", grid=recipes.REDUCED.grid)

_BACKTEST_SCHEMA = (
    "cutoff timestamp, video_id string, label int, probability double, prediction int, "
    "train_videos bigint, train_positives bigint"
)


def run_monthly_backtest(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime],
    recipe: recipes.Recipe = BACKTEST_RECIPE,
) -> DataFrame:
    """For each cutoff, train on earlier videos and samples, then score videos published in the rest of its UTC month.

    Channel statistics are taken as of each video's publication time. Naive cutoffs are treated as UTC. A cutoff whose
    training set is missing a class is logged and produces no rows.
    """
    table_names = (*VIDEO_TABLES, "video_stats", "channel_statistics_log")
    *embedding_dfs, videos_df, video_stats_df, statistics_log_df = read_tables(
        spark, data_dir, *table_names
    )
    enriched_videos_df = checkpoint_columns(
        channels.stats_at_publication(videos_df, statistics_log_df)
    )
    published_at = col("video_published_at")

    cutoffs = [
        cutoff.astimezone(UTC) if cutoff.tzinfo else cutoff.replace(tzinfo=UTC)
        for cutoff in cutoffs
    ]
    cutoff_label_columns = {
        cutoff: f"label_{index}" for index, cutoff in enumerate(cutoffs)
    }

    def compute_labels(stats_df: DataFrame, name: str) -> DataFrame:
        return trends.moving_videos(trends.chart_spans(stats_df)).select(
            "video_id", col("label").alias(name)
        )

    # The final labels cover every video labelled at any cutoff, so the wide embeddings only need to be joined once.
    labels_df = compute_labels(video_stats_df, "label")
    for cutoff, name in cutoff_label_columns.items():
        labels_df = labels_df.join(
            compute_labels(video_stats_df.filter(col("updated_at") < cutoff), name),
            "video_id",
            "left",
        )
    in_range_df = enriched_videos_df.filter(
        any_of([published_at < _get_next_month_start(cutoff) for cutoff in cutoffs])
    )
    features = dataset.VideoFeatures(*embedding_dfs, in_range_df, None)
    dataset_df = checkpoint_columns(
        dataset.training_rows(labels_df, features, ["video_published_at"])
    )

    def select_labelled_rows(label_column: str, period_filter: Column) -> DataFrame:
        period_df = dataset_df.filter(
            period_filter & isnotnull(label_column)
        ).withColumn("label", col(label_column))
        return period_df.drop("video_published_at", *cutoff_label_columns.values())

    def evaluate_cutoff(cutoff: datetime) -> DataFrame:
        train_df = select_labelled_rows(
            cutoff_label_columns[cutoff], published_at < cutoff
        )
        try:
            class_counts = ClassCounts.of(train_df).require_both()
        except NotTrainableError as error:
            log.warning("No model could be trained at %s: %s", cutoff, error)
            return create_literal_df(spark, [], _BACKTEST_SCHEMA)
        test_df = select_labelled_rows(
            "label",
            (published_at >= cutoff) & (published_at < _get_next_month_start(cutoff)),
        )
        scored_df = checkpoint_columns(
            predictions(
                recipes.fit(train_df, recipe).model.score(test_df), cutoff.isoformat()
            )
        )
        log_evaluation_metrics(scored_df)
        count_columns = (lit(class_counts.total), lit(class_counts.positives))
        return scored_df.select(
            lit(cutoff),
            "video_id",
            "label",
            "probability",
            "prediction",
            *count_columns,
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, evaluate_cutoff, cutoffs),
        create_literal_df(spark, [], _BACKTEST_SCHEMA),
    )


def _get_next_month_start(cutoff: datetime) -> datetime:
    return datetime(
        cutoff.year + cutoff.month // 12, cutoff.month % 12 + 1, 1, tzinfo=UTC
    )
