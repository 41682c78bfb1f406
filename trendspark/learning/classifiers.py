"""Top-10 classifiers (logistic regression, random forest, boosted trees), fitted by MLlib with class weights."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

import numpy as np
from pyspark.ml.classification import (
    LogisticRegression,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, get, lit, xxhash64, zip_with

from trendspark.functions.literals import nested_literal
from trendspark.learning.ensembles import GBTClassifier, RandomForestClassifier
from trendspark.learning.groves import Grove, Groves
from trendspark.learning.layout import (
    SINGLE_FIT_LAYOUT,
    PartitionLayout,
    DataFrameTransform,
    as_given,
    prepare_mllib_input,
)
from trendspark.learning.projection import Projection, compute_principal_axes
from trendspark.learning.splitting import SEED, ClassCounts
from trendspark.learning.trees import TreeEnsemble, logistic
from trendspark.session import checkpoint, run_concurrently

# The maximum tree depth that MLlib supports.
MAX_FOREST_DEPTH = 30
# A fully grown forest has about 40 nodes per training row, and every scoring task needs the whole model.
FOREST_ROWS = 200_000
# All trees are trained in the same pass, so even a small training set benefits from several tasks.
MIN_FOREST_PARTITIONS = 8
# Every partition shuffles a histogram per node, and the node count also grows with the row count. Above this
# threshold, the trees are split into sub-forests (``Grove``) that are fitted concurrently on few partitions.
SMALL_FOREST_ROWS = 20_000
GROVE_TREES = 10
FOREST_PARTITION_ROWS = 100_000
# Every boosting task includes the trees since the last checkpoint, and a single scheduler thread serializes them.
TREES_PER_CHECKPOINT = 4
# Relative to the largest variance; anything smaller is rounding noise.
_NEGLIGIBLE_VARIANCE = 1e-10


@dataclass(frozen=True)
class TrainingSet:
    """Labelled ``features`` vectors, partitioned and checkpointed for training; reusable across fits."""

    rows: DataFrame
    counts: ClassCounts

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        width: int,
        layout: PartitionLayout = SINGLE_FIT_LAYOUT,
        prepare: DataFrameTransform = as_given,
    ) -> TrainingSet:
        """Build a training set. ``features`` must be in ``rows`` or be added by ``prepare`` after repartitioning.

        Raises :class:`~trendspark.errors.NotTrainableError` unless both classes are present.
        """
        counts = ClassCounts.of(rows).require_both()
        partitions = layout.partitions(counts.total * width)
        return cls(
            prepare_mllib_input(
                rows, col("features"), partitions, "video_id", "label", prepare=prepare
            ),
            counts,
        )


@dataclass(frozen=True, order=True)
class BoostSettings:
    """Boosting hyperparameters, which sort simplest model first. Increase ``min_leaf_rows`` to reduce overfitting."""

    trees: int = 350
    max_depth: int = 6
    learning_rate: float = 0.08
    min_leaf_rows: int = 1

    @property
    def searched(self) -> dict[str, int | float]:
        """The hyperparameters tuned by grid search, keyed by name."""
        return {
            "trees": self.trees,
            "max_depth": self.max_depth,
            "learning_rate": self.learning_rate,
        }


class Classifier(Protocol):
    def score(self, rows: DataFrame) -> DataFrame:
        """Add the ``probability`` of label 1 for each row's ``features``."""

    def importances(self) -> list[float]:
        """Return one importance per feature: a signed coefficient, or a fraction of the total split gain."""


@dataclass(frozen=True)
class LinearModel:
    coefficients: list[float]
    intercept: float

    def score(self, rows: DataFrame) -> DataFrame:
        terms = zip_with(
            "features",
            nested_literal(self.coefficients, "array<double>"),
            lambda x, weight: x * weight,
        )
        log_odds = aggregate(terms, lit(self.intercept), lambda acc, term: acc + term)
        return rows.withColumn("probability", logistic(log_odds))

    def importances(self) -> list[float]:
        return self.coefficients


@dataclass(frozen=True)
class Forest:
    model: RandomForestClassificationModel

    def score(self, rows: DataFrame) -> DataFrame:
        # Overriding a parameter copies the model without its training summary, which is not always serializable.
        vectors_df = rows.withColumn("_vector", array_to_vector("features"))
        scored_df = self.model.transform(
            vectors_df, {self.model.featuresCol: "_vector"}
        )
        return scored_df.select(
            *rows.columns, get(vector_to_array("probability"), 1).alias("probability")
        )

    def importances(self) -> list[float]:
        return self.model.featureImportances.toArray().tolist()


def fit_logistic_regression(training: TrainingSet) -> LinearModel:
    """Fit an L2-regularized logistic regression with balanced class weights and an unpenalized intercept.

    The objective is the summed log loss plus half the squared norm of the coefficients. Features are first rotated
    onto their principal axes. This changes neither the loss nor the penalty, but with uncorrelated features the solver
    needs about a seventh of the passes over the data.
    """
    # MLlib averages the loss over the weights, which sum to the number of rows.
    reg_param = 1 / training.counts.total
    inputs = vector_to_array("features")
    rotation = _compute_solver_axes(training.rows, inputs, reg_param)
    solver_columns = {
        "features": array_to_vector(rotation.components(inputs)),
        "weight": training.counts.balanced_weight,
    }
    estimator = LogisticRegression(
        regParam=reg_param,
        standardization=False,
        maxIter=1000,
        tol=1e-11,
        weightCol="weight",
        family="binomial",
    )
    model = estimator.fit(training.rows.withColumns(solver_columns))
    coefficients = model.coefficients.toArray() @ rotation.axes
    return LinearModel(
        coefficients.tolist(), float(model.intercept - coefficients @ rotation.mean)
    )


def _compute_solver_axes(
    rows: DataFrame, inputs: Column, reg_param: float
) -> Projection:
    """Return a projection onto the principal axes that have non-negligible variance.

    MLlib scales every feature to unit variance, which inflates the penalty on low-variance axes. These axes are mixed
    by a random orthogonal matrix, so that they are at least all scaled by a similar factor.
    """
    mean, variances, axes = compute_principal_axes(rows, inputs)
    has_variance = variances >= _NEGLIGIBLE_VARIANCE * variances[0]
    low_variance = has_variance & (variances < reg_param)
    mixing_matrix, _ = np.linalg.qr(
        np.random.default_rng(SEED).normal(
            size=(low_variance.sum(), low_variance.sum())
        )
    )
    axes[low_variance] = mixing_matrix @ axes[low_variance]
    return Projection(mean.tolist(), axes[has_variance].tolist())


def fit_random_forest(
    training: TrainingSet, trees: int = 100, max_rows: int | None = FOREST_ROWS
) -> Forest | Groves:
    """Fit fully grown trees on bootstrap samples with balanced class weights. The fit is reproducible across clusters.

    ``max_rows`` caps the training rows, and therefore the model size: larger inputs are downsampled to the rows with
    the smallest ``video_id`` hashes. Pass None to use all rows.
    """
    train_df = training.rows.withColumn("weight", training.counts.balanced_weight)
    row_count = training.counts.total
    if max_rows is not None and row_count > max_rows:
        # A limit moves its rows to a single partition, so apply it to the hashes only.
        video_hash = xxhash64("video_id")
        (max_hash,) = (
            train_df.select(video_hash.alias("draw"))
            .orderBy("draw")
            .limit(max_rows)
            .agg(F.max("draw"))
            .first()
        )
        train_df = train_df.filter(video_hash <= max_hash)
        row_count = max_rows
    if row_count <= SMALL_FOREST_ROWS:
        return Forest(
            _grow_forest(
                _repartition_by_video(train_df, MIN_FOREST_PARTITIONS), trees, SEED
            )
        )
    spark = train_df.sparkSession
    partitions = max(2, math.ceil(row_count / FOREST_PARTITION_ROWS))
    partitioned_df = checkpoint(_repartition_by_video(train_df, partitions))

    def fit_subforest(tree_offset: int) -> Grove:
        # MLlib adds the partition index to the seed, so space the seeds apart to avoid repeating bootstrap draws.
        seed = SEED + tree_offset * partitions
        return Grove.from_mllib(
            spark,
            _grow_forest(partitioned_df, min(GROVE_TREES, trees - tree_offset), seed),
        )

    parallelism = spark.sparkContext.defaultParallelism
    return Groves(
        tuple(
            run_concurrently(
                spark, fit_subforest, range(0, trees, GROVE_TREES), parallelism
            )
        )
    )


def _repartition_by_video(rows: DataFrame, partitions: int) -> DataFrame:
    return rows.repartition(partitions, "video_id").sortWithinPartitions("video_id")


def _grow_forest(
    rows: DataFrame, trees: int, seed: int
) -> RandomForestClassificationModel:
    estimator = RandomForestClassifier(
        numTrees=trees,
        maxDepth=MAX_FOREST_DEPTH,
        cacheNodeIds=True,
        seed=seed,
        weightCol="weight",
    )
    return estimator.fit(rows)


def fit_boosted_trees(
    training: TrainingSet, settings: BoostSettings = BoostSettings()
) -> TreeEnsemble:
    """Fit gradient-boosted trees on log loss, with positives weighted by negatives / positives."""
    estimator = GBTClassifier(
        maxIter=settings.trees,
        maxDepth=settings.max_depth,
        stepSize=settings.learning_rate,
        minInstancesPerNode=settings.min_leaf_rows,
        seed=SEED,
        weightCol="weight",
        checkpointInterval=TREES_PER_CHECKPOINT,
    )
    model = estimator.fit(
        training.rows.withColumn("weight", training.counts.boosting_weight)
    )
    return TreeEnsemble.from_mllib(training.rows.sparkSession, model)


Learner = Callable[[TrainingSet], Classifier]

LEARNERS: dict[str, Learner] = {
    "logistic_regression": fit_logistic_regression,
    "random_forest": fit_random_forest,
    "boosted_trees": fit_boosted_trees,
}
