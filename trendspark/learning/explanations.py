"""Shapley attribution of a planned video's score to its title, thumbnail and channel features."""

from __future__ import annotations

from itertools import permutations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import get

from trendspark.functions.vectors import map_vectors
from trendspark.learning.model import TrendModel
from trendspark.learning.scaling import NUMERIC_PREFIX
from trendspark.learning.styles import PCA_COLUMNS
from trendspark.schemas import CHANNEL_COUNTERS

# The feature name prefixes of each group.
FEATURE_GROUPS = {
    "title": (f"{NUMERIC_PREFIX}title_emb_", "title_emb_pca__"),
    "thumbnail": (
        *(NUMERIC_PREFIX + name for name in (*PCA_COLUMNS, "image_emb_")),
        "cat__thumbnail_cluster_",
    ),
    "channel": tuple(NUMERIC_PREFIX + name for name in CHANNEL_COUNTERS),
}
EXPLANATION_COLUMNS = (
    "base_score",
    *(f"{group}_effect" for group in FEATURE_GROUPS),
    "full_score",
)


def explain_scores(model: TrendModel, df: DataFrame) -> DataFrame:
    """Add the :data:`EXPLANATION_COLUMNS`: each row's exact Shapley values for the three feature groups, in log odds.

    Masking a group sets its numeric features to the model's defaults and its indicators to zero. ``base_score`` masks
    all groups and ``full_score`` masks none. Each effect is a group's marginal contribution averaged over all group
    orderings, so the effects sum to ``full_score - base_score``.
    """
    feature_names = model.preparation.input_names
    find_leaves = model.trees.leaf_finder()
    defaults = {
        NUMERIC_PREFIX + entry.feature: entry.scaled_default
        for entry in model.preparation.scaling.features
    }
    baseline = np.array([defaults.get(name, 0.0) for name in feature_names])
    group_bits = [1 << index for index in range(len(FEATURE_GROUPS))]
    feature_bits = np.array(
        [
            sum(
                bit * name.startswith(prefixes)
                for bit, prefixes in zip(group_bits, FEATURE_GROUPS.values())
            )
            for name in feature_names
        ]
    )

    def explain_batch(matrix: np.ndarray) -> np.ndarray:
        masked_inputs = (
            np.where(feature_bits & ~coalition, baseline, matrix)
            for coalition in range(2 ** len(FEATURE_GROUPS))
        )
        scores = [find_leaves(inputs).cumsum(axis=1)[:, -1] for inputs in masked_inputs]

        def compute_shapley_value(bit: int) -> np.ndarray:
            coalitions = (
                sum(order[: order.index(bit)]) for order in permutations(group_bits)
            )
            return np.mean(
                [
                    scores[coalition | bit] - scores[coalition]
                    for coalition in coalitions
                ],
                axis=0,
            )

        return np.column_stack(
            [scores[0], *map(compute_shapley_value, group_bits), scores[-1]]
        )

    explained_df = model.prepare(df).withColumn(
        "_explanation", map_vectors("features", len(feature_names), explain_batch)
    )
    output_columns = (
        get("_explanation", index).alias(name)
        for index, name in enumerate(EXPLANATION_COLUMNS)
    )
    return explained_df.select(*df.columns, *output_columns)
