"""Jobs that compare and explain classifiers on a single train/test split of the labelled videos."""

from __future__ import annotations

import logging
import time
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from trendspark.functions.literals import create_literal_df
from trendspark.functions.ratings import predicted_class
from trendspark.learning.classifiers import (
    LEARNERS,
    Classifier,
    Learner,
    TrainingSet,
    fit_logistic_regression,
)
from trendspark.learning.layout import DataFrameTransform, as_given
from trendspark.learning.preparation import Preprocessor
from trendspark.learning.projection import Projection
from trendspark.learning.scaling import Scaling
from trendspark.learning.splitting import get_test_split, get_train_split, with_split
from trendspark.operators import evaluation
from trendspark.operators.dataset import deduplicate_videos
from trendspark.operators.importances import importance_rank
from trendspark.schemas import CHANNEL_COUNTERS
from trendspark.session import checkpoint, checkpoint_columns, run_concurrently
from trendspark.sources.stored import StoredTable

log = logging.getLogger(__name__)

MULTIMODAL_INPUTS = (*CHANNEL_COUNTERS, "title_emb", "image_emb")
MULTIMODAL_COMPONENTS = 45
MODALITIES = {
    "channel": CHANNEL_COUNTERS,
    "title": ("title_emb",),
    "image": ("image_emb",),
    "all": MULTIMODAL_INPUTS,
}


def with_train_test_split(
    labelled: DataFrame, columns: Sequence[str] = MULTIMODAL_INPUTS
) -> DataFrame:
    """Deduplicate and checkpoint labelled videos, returning ``video_id``, ``label``, ``columns`` and ``split``."""
    return with_split(checkpoint_columns(deduplicate_videos(labelled, columns)))


def fit_standardization(
    videos_df: DataFrame, columns: Sequence[str] = MULTIMODAL_INPUTS
) -> Preprocessor:
    """Fit imputation and scaling for ``columns`` on the training split."""
    return Preprocessor.fit(get_train_split(videos_df), columns)


def standardize_features(
    videos_df: DataFrame, columns: Sequence[str] = MULTIMODAL_INPUTS
) -> tuple[DataFrame, list[str]]:
    """Add ``features`` using a preprocessor fitted on the training split. Return the DataFrame and feature names."""
    preprocessor = fit_standardization(videos_df, columns)
    return preprocessor.apply(videos_df), preprocessor.input_names


def with_principal_components(
    videos_df: DataFrame, columns: Sequence[str], count: int
) -> DataFrame:
    """Add the top principal components of the standardized columns as ``features``, fitted on the training split."""
    standardized_df, _ = standardize_features(videos_df, columns)
    projection = Projection.fit(
        get_train_split(standardized_df), col("features"), count
    )
    return standardized_df.withColumn(
        "features", projection.components(col("features"))
    )


def fit_classifiers(
    videos_df: DataFrame,
    num_features: int,
    learners: Mapping[str, Learner],
    preprocess: DataFrameTransform = as_given,
) -> dict[str, Classifier]:
    """Fit the learners concurrently on the training split and log the training time of each.

    If the input has no ``features`` column, ``preprocess`` must add it.
    """
    training_set = TrainingSet.of(
        get_train_split(videos_df), num_features, prepare=preprocess
    )

    def fit(name: str) -> Classifier:
        start_time = time.monotonic()
        classifier = learners[name](training_set)
        log.info("%s: trained in %.1f seconds", name, time.monotonic() - start_time)
        return classifier

    return dict(zip(learners, run_concurrently(videos_df.sparkSession, fit, learners)))


def predictions(scored_df: DataFrame, model_name: str) -> DataFrame:
    """Select the columns required for evaluation and add the predicted class."""
    prediction = predicted_class(col("probability")).alias("prediction")
    return scored_df.select(
        lit(model_name).alias("model_name"),
        "video_id",
        "label",
        "probability",
        prediction,
    )


def predict_test_videos(
    videos_df: DataFrame,
    num_features: int,
    learners: Mapping[str, Learner],
    preprocess: DataFrameTransform = as_given,
) -> DataFrame:
    """Fit each learner on the training split and return its predictions for the test split."""
    classifiers = fit_classifiers(videos_df, num_features, learners, preprocess)
    test_df = preprocess(get_test_split(videos_df))
    return reduce(
        DataFrame.union,
        (
            predictions(model.score(test_df), name)
            for name, model in classifiers.items()
        ),
    )


def log_evaluation_metrics(scored_df: DataFrame) -> None:
    """Log each model's accuracy, ROC AUC, per-class metrics and confusion matrix (nine rows per model)."""
    metrics = (
        evaluation.model_scorecard,
        evaluation.classification_report,
        evaluation.confusion_matrix,
    )
    for rows in run_concurrently(
        scored_df.sparkSession, lambda metric: metric(scored_df).collect(), metrics
    ):
        for row in sorted(rows):
            log.info("Test quality: %s", row.asDict())


def compare_models(
    labelled: DataFrame,
    learners: Mapping[str, Learner] = LEARNERS,
    components: int = MULTIMODAL_COMPONENTS,
) -> DataFrame:
    """Return each learner's test predictions, using a shared PCA of channel, title and thumbnail features."""
    pca_df = with_principal_components(
        with_train_test_split(labelled), MULTIMODAL_INPUTS, components
    )
    scored_df = checkpoint(predict_test_videos(pca_df, components, learners))
    log_evaluation_metrics(scored_df)
    return scored_df


def compare_modalities(labelled: DataFrame) -> DataFrame:
    """Return test predictions from one logistic regression per modality and one trained on all modalities."""
    videos_df = with_train_test_split(labelled)
    scaling = Scaling.fit(get_train_split(videos_df), MULTIMODAL_INPUTS)

    def predict(modality: str) -> DataFrame:
        modality_scaling = scaling.of_columns(MODALITIES[modality])
        scaled_df = videos_df.withColumn("features", modality_scaling.scaled(videos_df))
        return predict_test_videos(
            scaled_df,
            len(modality_scaling.features),
            {modality: fit_logistic_regression},
        )

    scored_df = checkpoint(
        reduce(
            DataFrame.union,
            run_concurrently(labelled.sparkSession, predict, MODALITIES),
        )
    )
    log_evaluation_metrics(scored_df)
    return scored_df.withColumnRenamed("model_name", "modality")


def build_importance_table(
    spark: SparkSession,
    classifiers: Mapping[str, Classifier],
    feature_names: Sequence[str],
) -> DataFrame:
    """Return ranked feature importances, with one row per classifier and feature."""
    scores = [
        {"model_name": model_name, "feature": feature, "score": score}
        for model_name, classifier in classifiers.items()
        for feature, score in zip(feature_names, classifier.importances(), strict=True)
    ]
    importances_df = create_literal_df(
        spark, scores, "model_name string, feature string, score double"
    )
    return importances_df.withColumn("importance_rank", importance_rank("model_name"))


def explain_models(
    labelled: DataFrame, output_path: str, learners: Mapping[str, Learner] = LEARNERS
) -> DataFrame:
    """Fit the learners on all standardized features and upsert their importances, preserving other models' rows."""
    standardized_df, feature_names = standardize_features(
        with_train_test_split(labelled)
    )
    table = StoredTable(labelled.sparkSession, output_path, key="model_name")
    table.upsert(
        build_importance_table(
            labelled.sparkSession,
            fit_classifiers(standardized_df, len(feature_names), learners),
            feature_names,
        )
    )
    return table.read()
