"""Tests for how tree training is partitioned on large datasets."""

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from tests.test_model_queries import make_random_df
from tests.test_skew import get_query_plan
from trendspark.learning import classifiers, tuning
from trendspark.learning.classifiers import TrainingSet


def partitions(df) -> int:
    return df.rdd.getNumPartitions()


def test_training_partition_count_grows_only_for_very_large_inputs(spark):
    df = make_random_df(spark, 100)
    assert [
        partitions(TrainingSet.of(df, width).rows) for width in (100_000, 6_000_000)
    ] == [12, 12]
    assert partitions(TrainingSet.of(df, 12_800_000).rows) == 20


def test_large_forest_is_trained_in_batches_and_matches_mllib_scores(
    spark, monkeypatch
):
    batch_models = []
    original_fit = classifiers._grow_forest

    def fit_spy(df, trees, seed):
        assert (df.count(), partitions(df)) == (40, 2)
        batch_models.append(model := original_fit(df, trees, seed))
        return model

    for name, value in {
        "SMALL_FOREST_ROWS": 39,
        "GROVE_TREES": 2,
        "_grow_forest": fit_spy,
    }.items():
        monkeypatch.setattr(classifiers, name, value)
    # Low-cardinality features produce impure leaves, and half-integer inputs fall exactly on the split thresholds.
    train_df = make_random_df(spark, 40).selectExpr(
        "video_id", "label", "transform(features, x -> pmod(x, 4)) AS features"
    )
    test_df = spark.range(64).selectExpr(
        "array(id % 8 / 2, (id div 8) / 2) AS features"
    )
    forest = classifiers.fit_random_forest(TrainingSet.of(train_df, 2), trees=3)
    subforests = [classifiers.Forest(model) for model in batch_models]
    tree_counts = [model.getNumTrees for model in batch_models]
    assert (
        sorted(tree_counts) == [1, 2]
        and len({model.getSeed() for model in batch_models}) == 2
    )
    expected = np.average(
        [subforest.score(test_df).toPandas().probability for subforest in subforests],
        axis=0,
        weights=tree_counts,
    )
    np.testing.assert_allclose(forest.score(test_df).toPandas().probability, expected)
    assert forest.importances() == pytest.approx(
        np.average(
            [subforest.importances() for subforest in subforests], 0, tree_counts
        )
    )


def start_wide_search(spark, monkeypatch, config, width) -> int:
    """Run a grid search on 300 rows reporting ``width`` features, and return the partition count of its first fit."""

    def interrupt_fit(training, settings):
        raise InterruptedError(partitions(training.rows))

    monkeypatch.setattr(tuning, "fit_boosted_trees", interrupt_fit)
    preprocessor = SimpleNamespace(input_names=range(width), apply=lambda df: df)
    with pytest.raises(InterruptedError) as exc_info:
        tuning.cross_validate(
            make_random_df(spark, 300),
            lambda *_: preprocessor,
            config.grid,
            config.folds,
        )
    return exc_info.value.args[0]


def test_forest_sampling_avoids_collecting_feature_vectors(spark, monkeypatch, capsys):
    monkeypatch.setattr(classifiers, "_grow_forest", lambda df, *_: df)
    df = make_random_df(spark, 500)
    sampled_df = classifiers.fit_random_forest(TrainingSet.of(df, 2), max_rows=50).model
    lowest_hash_rows = df.orderBy(xxhash64("video_id")).take(50)
    assert sorted(row.video_id for row in sampled_df.collect()) == sorted(
        row.video_id for row in lowest_hash_rows
    )
    assert "TakeOrdered" not in get_query_plan(sampled_df, capsys)
