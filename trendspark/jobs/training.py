"""Jobs that train, evaluate and publish gradient-boosted models."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from trendspark.encoders.base import SIMPLE_ENCODERS, Encoders
from trendspark.errors import MissingInputError, NotTrainableError
from trendspark.functions.literals import create_literal_df
from trendspark.functions.ratings import LABEL_COLUMN
from trendspark.jobs.datasets import (
    read_flat_dataset,
    read_videos_with_rank_changes,
    read_training_rows,
)
from trendspark.jobs.experiments import (
    build_importance_table,
    predictions,
    log_evaluation_metrics,
)
from trendspark.jobs.features import visual_features
from trendspark.learning import recipes
from trendspark.learning.model_store import save_model
from trendspark.learning.splitting import get_test_split
from trendspark.operators import channels, dataset, evaluation, importances
from trendspark.operators.history import position_changes
from trendspark.operators.titles import title_features
from trendspark.operators.trends import ENDPOINT_COLUMNS, trend_metrics
from trendspark.schemas import CHANNEL_TABLES
from trendspark.session import checkpoint, checkpoint_columns, run_together
from trendspark.sources.stored import overwrite_table
from trendspark.sources.tables import open_table, read_table, read_tables

log = logging.getLogger(__name__)

CURRENT_REPORT = "current_all_feature_importances.txt"
_MAX_EXAMPLE_NAMES = 10
_SEARCH_RESULTS_SCHEMA = (
    "trees int, max_depth int, learning_rate double, validated_videos bigint, "
    "fold_aucs array<double>, mean_auc double, is_best boolean"
)


@dataclass(frozen=True)
class PublishedModel:
    """A completed training run with its model path and saved test set predictions."""

    training: recipes.Training
    model_path: str
    test_predictions: DataFrame

    @property
    def with_settings(self) -> DataFrame:
        """The test predictions with the selected hyperparameters added as columns."""
        hyperparams = self.training.settings.searched
        return self.test_predictions.withColumns(
            {name: lit(value) for name, value in hyperparams.items()}
        )


def get_fit_checkpoint_path(output: str) -> str:
    """Return the path where a training run that writes to ``output`` checkpoints its completed fits."""
    return f"{output}/_fits"


def train_model(
    labelled: DataFrame,
    output: str,
    recipe: recipes.Recipe = recipes.SERVING,
    stored: bool = False,
) -> PublishedModel:
    """Train a model with ``recipe`` on a labelled dataset or training rows, then evaluate and :func:`publish` it.

    A rerun with the same data and ``output`` skips completed fits. For ``stored``, see
    :func:`~trendspark.learning.recipes.train`.
    """
    return publish(
        recipes.train(
            labelled,
            recipe,
            journal_path=get_fit_checkpoint_path(output),
            stored=stored,
        ),
        output,
    )


def publish(training: recipes.Training, output: str) -> PublishedModel:
    """Log test metrics and write the ``model``, ``search`` results, ``test_predictions`` and ``roc_curve``.

    Feature importances are written both to ``importances`` and as a text ``report`` for :func:`train_pruned_model`.
    """
    spark = training.rows.sparkSession
    model = training.model
    log.info("%s: %d inputs", model.name, model.trees.width)
    feature_importances = build_importance_table(
        spark, {model.name: model.trees}, model.preparation.input_names
    )
    report = importances.format_reports(
        feature_importances.withColumn("file_name", lit(CURRENT_REPORT))
    )
    test_predictions = overwrite_table(
        predictions(model.score(get_test_split(training.rows)), model.name),
        f"{output}/test_predictions",
    )
    run_together(
        spark,
        lambda: save_model(spark, model, f"{output}/model"),
        lambda: overwrite_table(
            build_search_results_table(training), f"{output}/search"
        ),
        lambda: overwrite_table(feature_importances, f"{output}/importances"),
        lambda: overwrite_table(report, f"{output}/report"),
        lambda: overwrite_table(
            evaluation.roc_curve(test_predictions), f"{output}/roc_curve"
        ),
        lambda: log_evaluation_metrics(test_predictions),
    )
    return PublishedModel(
        training, f"{output}/model", test_predictions.drop("model_name")
    )


def build_search_results_table(training: recipes.Training) -> DataFrame:
    """Return one row per cross-validated hyperparameter combination; empty if the search was skipped or failed."""
    trials = [
        {
            **trial.settings.searched,
            "validated_videos": trial.validated_videos,
            "fold_aucs": trial.fold_aucs,
            "mean_auc": trial.mean_auc,
            "is_best": trial.settings == training.settings,
        }
        for trial in training.trials
    ]
    return create_literal_df(training.rows.sparkSession, trials, _SEARCH_RESULTS_SCHEMA)


def train_from_flat_dataset(
    spark: SparkSession,
    path: str,
    output: str,
    recipe: recipes.Recipe = recipes.SERVING,
) -> PublishedModel:
    """Run :func:`train_model` on the recipe's features found in a CSV dataset, including precomputed style clusters."""
    labelled = checkpoint_columns(read_flat_dataset(spark, path))
    log.info(
        "%d rows have no label and are left out",
        labelled.filter(isnull(LABEL_COLUMN)).count(),
    )
    return train_model(labelled, output, recipe, stored=True)


@dataclass(frozen=True)
class Pruning:
    """Feature selection settings: keep features above ``threshold`` in the named report, plus those in ``always``."""

    report_name: str = CURRENT_REPORT
    threshold: float = 0.0
    always: Sequence[str] = importances.ALWAYS_KEPT


def train_pruned_model(
    labelled: DataFrame,
    reports: DataFrame,
    output: str,
    pruning: Pruning = Pruning(),
    recipe: recipes.Recipe = recipes.REDUCED,
) -> PublishedModel:
    """Train on a labelled dataset using only the features selected from one of the importance ``reports``."""
    report = checkpoint(reports.filter(col("file_name") == pruning.report_name))
    if report.isEmpty():
        raise MissingInputError(
            f"There is no importance report named {pruning.report_name}"
        )

    def select_features(available: list[str]) -> Sequence[str]:
        scores = importances.importance_scores(importances.report_lines(report))
        candidates = scores.filter(col("score") > pruning.threshold).select("feature")
        missing_rows = (
            candidates.filter(~col("feature").isin(available))
            .orderBy("feature")
            .take(_MAX_EXAMPLE_NAMES)
        )
        if missing_features := sorted(
            {*pruning.always, *(name for (name,) in missing_rows)}.difference(available)
        ):
            log.warning(
                "The data lacks features that the report wants, such as %s",
                missing_features,
            )
        selected = importances.kept_features(
            report, available, pruning.always, pruning.threshold
        ).collect()
        if not selected:
            raise NotTrainableError(
                f"{pruning.report_name} keeps none of the available features"
            )
        log.info(
            "%s: %d of %d inputs are kept", recipe.name, len(selected), len(available)
        )
        return sorted(row.feature for row in selected)

    return publish(
        recipes.train(
            labelled, recipe, select_features, get_fit_checkpoint_path(output)
        ),
        output,
    )


def train_reduced_model(
    reports: DataFrame,
    data_dir: str,
    output: str,
    pruning: Pruning = Pruning(),
    recipe: recipes.Recipe = recipes.REDUCED,
) -> PublishedModel:
    """Run :func:`train_pruned_model` on the videos in ``data_dir``."""
    spark = reports.sparkSession
    metrics = trend_metrics(
        position_changes(read_table(spark, data_dir, "video_stats"))
    )
    moved = metrics.select(
        "video_id", col(LABEL_COLUMN).alias("label"), *recipes.MOVEMENT_INPUTS
    )
    return train_pruned_model(
        read_training_rows(spark, data_dir, moved=moved),
        reports,
        output,
        pruning,
        recipe,
    )


def train_prune_retrain(labelled: DataFrame, output: str) -> dict[str, PublishedModel]:
    """Train and publish a ``full`` model, then a ``reduced`` model on features selected from its importance report."""
    labelled = checkpoint_columns(labelled)
    full_model = train_model(labelled, f"{output}/full", recipes.FULL)
    report = open_table(labelled.sparkSession, f"{output}/full/report")
    return {
        "full": full_model,
        "reduced": train_pruned_model(labelled, report, f"{output}/reduced"),
    }


def get_stage_importances(stages: Mapping[str, PublishedModel]) -> DataFrame:
    """Return the importance ``score`` of every available feature per stage; null for pruned features."""
    rows = []
    for stage, published in stages.items():
        model = published.training.model
        scores = dict(zip(model.preparation.input_names, model.trees.importances()))
        features = model.preparation.available_names
        rows += [
            {"stage": stage, "feature": name, "score": scores.get(name)}
            for name in features
        ]
    return create_literal_df(
        SparkSession.active(), rows, "stage string, feature string, score double"
    )


def train_from_raw(
    spark: SparkSession,
    data_dir: str,
    output: str,
    encoders: Encoders = SIMPLE_ENCODERS,
    recipe: recipes.Recipe = recipes.SERVING,
) -> PublishedModel:
    """Encode titles and thumbnail files and train on the embeddings. Scoring then requires the same encoders."""
    videos, files = read_tables(spark, data_dir, "videos", "thumbnail_files")
    channel_rows, statistics_log = read_tables(spark, data_dir, *CHANNEL_TABLES)
    # Drop the first and last rank if unused: they require sorting all samples, and Catalyst cannot prune columns
    # through a checkpoint.
    unused_columns = set(ENDPOINT_COLUMNS).difference(recipe.columns)
    moved = checkpoint(
        read_videos_with_rank_changes(spark, data_dir).drop(*unused_columns)
    )
    titles = title_features(videos.join(moved, "video_id", "semi"), encoders.title)
    enriched_channels = channels.join_channel_snapshots(
        channel_rows, channels.current_snapshots(statistics_log)
    )
    with visual_features(
        moved, videos, files, encoders.image, output
    ) as image_features:
        labelled = dataset.training_rows(
            moved,
            dataset.VideoFeatures(image_features, titles, videos, enriched_channels),
        )
        training = recipes.train(
            labelled, recipe, journal_path=get_fit_checkpoint_path(output)
        )
    model = replace(
        training.model, encoder_names=(encoders.title.name, encoders.image.name)
    )
    return publish(replace(training, model=model), output)
