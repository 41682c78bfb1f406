"""Hyperparameter tuning and early stopping for gradient-boosted trees."""

from __future__ import annotations

import logging
import math
import threading
import time
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import product
from statistics import fmean

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    exp,
    get,
    greatest,
    lit,
    log1p,
    posexplode,
)

from trendspark.errors import NotTrainableError
from trendspark.functions.literals import nested_literal
from trendspark.learning.classifiers import (
    BoostSettings,
    TrainingSet,
    fit_boosted_trees,
)
from trendspark.learning.journal import FitCheckpointStore
from trendspark.learning.layout import (
    SINGLE_FIT_LAYOUT,
    GRID_SEARCH_LAYOUT,
    PartitionLayout,
)
from trendspark.learning.preparation import Preprocessor
from trendspark.learning.splitting import (
    ClassCounts,
    get_test_split,
    get_train_split,
    with_folds,
    with_split,
)
from trendspark.learning.trees import TreeEnsemble, logistic
from trendspark.operators.evaluation import model_scorecard
from trendspark.session import run_concurrently

log = logging.getLogger(__name__)

EARLY_STOPPING_PATIENCE = 20
# Small jobs are dominated by scheduler delay, so it takes several concurrent fits to saturate a core.
FITS_PER_CORE = 5
# Long tasks already saturate their cores, and additional fits would only evict each other's cached data.
LARGE_FITS_PER_CORE = 1.5
# Each running fit holds a driver thread and its own binned copy of the training data on the executors.
MAX_CONCURRENT_FITS = 32

# Fits a preprocessor on a DataFrame, or loads it from the checkpoint store.
Preparer = Callable[[DataFrame, FitCheckpointStore], Preprocessor]


def build_param_grid(
    trees: Iterable[int], max_depths: Iterable[int], learning_rates: Iterable[float]
) -> tuple[BoostSettings, ...]:
    return tuple(
        BoostSettings(*values) for values in product(trees, max_depths, learning_rates)
    )


class TrainingSplit:
    """Labelled training data and its fitted preprocessor, shared across fits that each use the checkpoint store."""

    def __init__(
        self,
        rows: DataFrame,
        prepare: Preparer,
        checkpoints: FitCheckpointStore = FitCheckpointStore(),
        layout: PartitionLayout = SINGLE_FIT_LAYOUT,
    ):
        self.preparation = prepare(rows, checkpoints)
        self.journal = checkpoints.section("models", self.preparation.input_names)
        self._rows = rows
        self._layout = layout
        self._training = None
        self._laying_out = threading.Lock()

    def fit(self, settings: BoostSettings) -> TreeEnsemble:
        return self.journal.trees(
            settings, lambda: fit_boosted_trees(self._training_set(), settings)
        )

    def _training_set(self) -> TrainingSet:
        with self._laying_out:
            if self._training is None:
                num_features = len(self.preparation.input_names)
                self._training = TrainingSet.of(
                    self._rows, num_features, self._layout, self.preparation.apply
                )
            return self._training


@dataclass(frozen=True)
class Trial:
    """Cross-validation results for one hyperparameter combination."""

    settings: BoostSettings
    fold_aucs: tuple[float, ...]
    validated_videos: int

    @property
    def mean_auc(self) -> float:
        return fmean(self.fold_aucs)


def select_best_trial(trials: Iterable[Trial]) -> Trial:
    """Return the trial with the highest mean ROC AUC. Ties go to the simpler model."""
    return min(trials, key=lambda trial: (-trial.mean_auc, trial.settings))


@dataclass(frozen=True)
class FitTask:
    """A single fit, with ``fold`` held out, covering settings that differ only in their number of trees.

    A smaller boosted ensemble is a prefix of a larger one, so only the largest in ``family`` needs to be fitted.
    """

    family: tuple[BoostSettings, ...]
    fold: int

    @property
    def settings(self) -> BoostSettings:
        return max(self.family)

    @property
    def cost(self) -> int:
        """The number of sequential passes over the data. MLlib makes one per level of each tree."""
        return self.settings.trees * max(1, self.settings.max_depth)


def plan_fits(grid: Iterable[BoostSettings], folds: int) -> list[FitTask]:
    """Return the fits needed to evaluate ``grid``, most expensive first to avoid stragglers."""
    groups: dict[BoostSettings, list[BoostSettings]] = {}
    for settings in sorted(set(grid)):
        groups.setdefault(replace(settings, trees=0), []).append(settings)
    fits = (
        FitTask(tuple(group), fold)
        for group, fold in product(groups.values(), range(folds))
    )
    return sorted(fits, key=lambda fit: -fit.cost)


def compute_fit_parallelism(
    costs: Sequence[int],
    tasks_per_pass: int,
    cores: int,
    fits_per_core: float = FITS_PER_CORE,
) -> int:
    """Return the number of fits to run concurrently.

    Use enough for all fits to finish by the time the most expensive one does, unless fewer saturate the cluster. Fits
    that saturate it on their own still run in pairs, so that one progresses while the other waits for straggler tasks.
    """
    ideal_parallelism = math.ceil(sum(costs) / max(costs, default=1))
    cluster_capacity = max(2, math.ceil(fits_per_core * cores / tasks_per_pass))
    return max(1, min(ideal_parallelism, cluster_capacity, MAX_CONCURRENT_FITS))


def cross_validate(
    train_df: DataFrame,
    prepare: Preparer,
    grid: Sequence[BoostSettings],
    folds: int,
    checkpoints: FitCheckpointStore = FitCheckpointStore(),
) -> list[Trial]:
    """Evaluate each combination in ``grid`` by exact ROC AUC on stratified folds, refitting the preprocessor per fold.

    Each fit is saved to ``checkpoints`` as soon as it completes, so restarting a search or extending its grid
    runs only the missing fits.
    """
    spark = train_df.sparkSession
    counts = ClassCounts.of(train_df)
    if min(counts.negatives, counts.positives) < folds:
        raise NotTrainableError(
            f"Each of {folds} folds needs both labels, but the rows hold {counts}"
        )
    folds_df = with_folds(train_df, folds)

    def build_training_split(fold: int) -> TrainingSplit:
        fold_checkpoints = checkpoints.section(f"fold-{fold}-of-{folds}")
        return TrainingSplit(
            folds_df.filter(col("fold") != fold),
            prepare,
            fold_checkpoints,
            GRID_SEARCH_LAYOUT,
        )

    splits = run_concurrently(spark, build_training_split, range(folds))
    fits = plan_fits(grid, folds)
    log_odds = _run_fits(spark, fits, splits, counts.total * (folds - 1) // folds)

    def score_fold(fold: int) -> DataFrame:
        fold_fits = [fit for fit in fits if fit.fold == fold]
        names = nested_literal(
            [f"{settings} {fold}" for fit in fold_fits for settings in fit.family],
            "array<string>",
        )
        validation_df = splits[fold].preparation.apply(
            folds_df.filter(col("fold") == fold)
        )
        return validation_df.select(
            "label",
            posexplode(concat(*map(log_odds.get, fold_fits))).alias("at", "log_odds"),
        ).select(
            get(names, "at").alias("model_name"),
            "label",
            logistic(col("log_odds")).alias("probability"),
        )

    metrics_df = model_scorecard(reduce(DataFrame.union, map(score_fold, range(folds))))
    metrics = {row.model_name: row for row in metrics_df.collect()}
    metrics_by_settings = {
        settings: [metrics[f"{settings} {fold}"] for fold in range(folds)]
        for settings in grid
    }
    return [
        Trial(
            settings,
            tuple(row.roc_auc for row in fold_metrics),
            sum(row.scored_rows for row in fold_metrics),
        )
        for settings, fold_metrics in metrics_by_settings.items()
    ]


def _run_fits(
    spark: SparkSession,
    fits: list[FitTask],
    parts: list[TrainingSplit],
    rows_per_fit: int,
) -> dict[FitTask, Column]:
    """Run each fit or load it from its checkpoint, and return its log odds for each entry in its ``family``."""
    pending = [
        fit for fit in fits if not parts[fit.fold].journal.has_trees(fit.settings)
    ]
    num_cells = rows_per_fit * len(parts[0].preparation.input_names)
    cores = spark.sparkContext.defaultParallelism
    fits_per_core = (
        FITS_PER_CORE
        if num_cells <= GRID_SEARCH_LAYOUT.min_cells
        else LARGE_FITS_PER_CORE
    )
    num_threads = compute_fit_parallelism(
        [fit.cost for fit in pending],
        GRID_SEARCH_LAYOUT.partitions(num_cells),
        cores,
        fits_per_core,
    )
    log.info(
        "Search: %d of %d fits are left to run, %d at a time",
        len(pending),
        len(fits),
        num_threads,
    )

    def run_fit(fit: FitTask) -> Column:
        start_time = time.monotonic()
        trees = parts[fit.fold].fit(fit.settings)
        if fit in pending:
            log.info(
                "Search: fold %d of %s took %.1f seconds",
                fit.fold,
                fit.settings,
                time.monotonic() - start_time,
            )
        return trees.staged_log_odds(
            col("features"), [settings.trees for settings in fit.family]
        )

    return dict(zip(fits, run_concurrently(spark, run_fit, fits, num_threads)))


@dataclass(frozen=True)
class EarlyStoppingResult:
    """Per-round validation losses up to the stopping point, and the model truncated to the best round."""

    preparation: Preprocessor
    trees: TreeEnsemble
    losses: tuple[float, ...]
    best_round: int
    fit_videos: int
    validation_videos: int


class EarlyStoppingSplit(TrainingSplit):
    """An 80/20 train/validation split of ``train_df`` for early stopping."""

    def __init__(
        self,
        train_df: DataFrame,
        prepare: Preparer,
        checkpoints: FitCheckpointStore = FitCheckpointStore(),
    ):
        split_df = with_split(train_df)
        self._validation = get_test_split(split_df)
        self._sizes = dict(split_df.groupBy("split").count().collect())
        super().__init__(
            get_train_split(split_df), prepare, checkpoints.section("watched")
        )

    def stop_early(
        self, settings: BoostSettings, patience: int = EARLY_STOPPING_PATIENCE
    ) -> EarlyStoppingResult:
        """Fit with early stopping after ``patience`` rounds without improvement in validation loss.

        MLlib supports neither patience nor resuming a fit, so all trees are fitted once and the model is truncated.
        """
        trees = self.fit(settings)
        if "test" not in self._sizes:
            raise NotTrainableError(
                "There are too few videos to hold any back for early stopping"
            )
        losses = _compute_log_losses(trees, self.preparation.apply(self._validation))
        best_round = find_best_round(losses, patience)
        loss_history = tuple(losses[: best_round + patience])
        return EarlyStoppingResult(
            self.preparation,
            trees.first(best_round),
            loss_history,
            best_round,
            self._sizes["train"],
            self._sizes["test"],
        )


def find_best_round(losses: Sequence[float], patience: int) -> int:
    """Return the earliest round (1-based) with the lowest loss, stopping after ``patience`` non-improving rounds."""
    best_round = 1
    for round_number, loss in enumerate(losses, start=1):
        if round_number <= best_round + patience and loss < losses[best_round - 1]:
            best_round = round_number
    return best_round


def _compute_log_losses(trees: TreeEnsemble, features_df: DataFrame) -> list[float]:
    log_odds = trees.staged_log_odds(col("features"), range(1, len(trees.tree_ids) + 1))
    negative_margin = (1 - 2 * col("label")) * col("log_odds")
    loss = greatest(negative_margin, lit(0.0)) + log1p(exp(-F.abs(negative_margin)))
    by_round = features_df.select(
        "label", posexplode(log_odds).alias("at", "log_odds")
    ).groupBy("at")
    return [mean for _, mean in sorted(by_round.agg(avg(loss)).collect())]
