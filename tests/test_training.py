"""Train on the medium dataset and evaluate on held-out videos. Boosted models use few trees to keep the tests fast."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql.functions import transform

from tests import brute_force
from tests.building import make_df, records
from tests.comparing import run_sql_query
from trendspark.encoders.pretrained import PretrainedTitleEncoder
from trendspark.jobs import experiments, training
from trendspark.jobs.datasets import read_training_rows
from trendspark.jobs.scoring import score_requests
from trendspark.learning import classifiers, tuning
from trendspark.learning.classifiers import BoostSettings
from trendspark.learning.trees import TreeEnsemble
from trendspark.plans import preparation_sql
from trendspark.session import checkpoint_columns
from trendspark.sources.tables import read_table

SMALL_BOOST_SETTINGS = BoostSettings(trees=6, max_depth=3, learning_rate=0.1)
SMALL_GRID = tuning.build_param_grid(
    trees=(1, 6), max_depths=(1, 3), learning_rates=(0.1,)
)


@pytest.fixture(scope="module")
def labelled(spark, medium_dir):
    return checkpoint_columns(read_training_rows(spark, medium_dir))


def load_standardized_splits(data_dir):
    """Return the train and test splits of the standardized features computed by the reference SQL."""
    pdf = (
        run_sql_query(data_dir, preparation_sql.STANDARDIZED_FEATURES)
        .sort_by("video_id")
        .to_pandas()
    )
    return pdf[pdf.split == "train"], pdf[pdf.split == "test"]


@pytest.fixture(scope="module")
def videos(medium_dir):
    return load_standardized_splits(medium_dir)


def assert_predicts_test_videos(predictions, splits, min_auc=0.6):
    assert sorted((row["video_id"], row["label"]) for row in predictions) == list(
        zip(splits[1].video_id, splits[1].label)
    )
    assert all(
        0 <= row["probability"] <= 1 and row["prediction"] == (row["probability"] > 0.5)
        for row in predictions
    )
    assert brute_force.roc_auc(predictions) > min_auc


def compute_reference_probabilities(splits, feature_indices):
    train, test = (np.stack(split.features)[:, feature_indices] for split in splits)
    return brute_force.predict_logistic_probabilities(
        train, splits[0].label.to_numpy(), test
    )


def test_logistic_regression_matches_reference_for_each_modality(
    labelled, videos, job_log
):
    predictions = (
        experiments.compare_modalities(labelled).toPandas().sort_values("video_id")
    )
    modalities = {
        "channel": slice(3),
        "title": slice(3, 67),
        "image": slice(67, 131),
        "all": slice(131),
    }
    for modality, feature_slice in modalities.items():
        modality_predictions = predictions[predictions.modality == modality]
        np.testing.assert_allclose(
            modality_predictions.probability,
            compute_reference_probabilities(videos, feature_slice),
            rtol=1e-3,
        )
        assert (
            f"'model_name': '{modality}', 'scored_rows': {len(modality_predictions)}"
            in job_log.text
        )


def test_logistic_regression_matches_reference_on_nearly_collinear_features(spark):
    rng = np.random.default_rng(0)
    features = (rng.normal(size=(80, 40)) * np.logspace(0, -6, 40)) @ rng.normal(
        size=(40, 40)
    )
    labels = (features[:, 0] + rng.normal(size=80) > 0).astype(int)
    df = make_df(
        spark,
        "video_id int, label int, features array<double>",
        zip(range(80), labels, features),
    )
    predictions = (
        classifiers.fit_logistic_regression(classifiers.TrainingSet.of(df, 40))
        .score(df)
        .toPandas()
    )
    np.testing.assert_allclose(
        predictions.probability,
        brute_force.predict_logistic_probabilities(features, labels, features),
        1e-3,
    )


def test_exported_trees_match_mllib_and_support_staged_scoring(spark):
    df = spark.range(400).selectExpr(
        "array(id % 7, id % 5, rand(1)) AS features",
        "int(id % 7 * rand(2) > 2) AS label",
    )
    vector_columns = {"vector": array_to_vector("features")}
    model = GBTClassifier(maxIter=3, maxDepth=3, featuresCol="vector").fit(
        df.withColumns(vector_columns)
    )
    ensemble = TreeEnsemble.from_mllib(spark, model).require_sound()
    # Adding 0.5 puts the integer features exactly on the split thresholds.
    boundary_df = df.withColumn(
        "features", transform("features", lambda value: value + 0.5)
    )
    boundary_df = (
        ensemble.score(boundary_df)
        .withColumnRenamed("probability", "exported")
        .withColumns(vector_columns)
    )
    probabilities = (
        model.transform(boundary_df)
        .select("exported", vector_to_array("probability")[1].alias("original"))
        .toPandas()
    )
    np.testing.assert_allclose(probabilities.exported, probabilities.original)
    np.testing.assert_allclose(
        ensemble.importances(), model.featureImportances.toArray()
    )
    staged_matches_df = df.select(
        ensemble.staged_log_odds("features", [2])
        == ensemble.first(2).staged_log_odds("features", [2])
    )
    assert all(is_equal for (is_equal,) in staged_matches_df.collect())


@pytest.mark.parametrize(
    ("losses", "best"),
    [([5, 4, 4, 4, 1], 2), ([5, 4, 6, 3, 9, 9, 0], 4), ([3, 2, 1], 3), ([1], 1)],
)
def test_early_stopping_patience_counts_from_first_minimum_loss(losses, best):
    assert tuning.find_best_round(losses, patience=2) == best


def make_imbalanced_df(spark, num_positives):
    return spark.range(40).selectExpr(
        "string(id) AS video_id",
        f"int(id < {num_positives}) AS label",
        "id AS channel_subscriber_count",
    )
