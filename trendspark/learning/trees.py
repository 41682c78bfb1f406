"""Gradient-boosted trees as a flat node table, the format used to store and deploy models."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.util import JavaMLWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, exp, get

from trendspark.errors import ModelStoreError
from trendspark.functions.vectors import map_vectors
from trendspark.session import scratch_path
from trendspark.sources.locations import Location

NODES_TYPE = "array<struct<tree int, node int, slot int, threshold double, below int, above int, leaf double, gain double>>"


class Node(NamedTuple):
    """A tree node: a ``leaf`` value, or a split that goes to ``below`` if ``features[slot] < threshold``."""

    tree: int
    node: int
    slot: int | None = None
    threshold: float | None = None
    below: int | None = None
    above: int | None = None
    leaf: float | None = None
    gain: float | None = None


@dataclass(frozen=True)
class TreeEnsemble:
    """An ensemble of trees over ``width`` features, each rooted at node 0. Their predictions sum to the log odds."""

    nodes: tuple[Node, ...]
    width: int

    @classmethod
    def from_mllib(
        cls, spark: SparkSession, model: GBTClassificationModel
    ) -> TreeEnsemble:
        """Convert an MLlib GBT model to an equivalent node table."""
        with saved_nodes(spark, model) as nodes_df:
            split_exprs = (
                "split.featureIndex",
                "get(split.leftCategoriesOrThreshold, 0)",
                "leftChild",
                "rightChild",
            )
            rows = nodes_df.selectExpr(
                "treeID", "id", *split_exprs, "prediction", "gain * impurityStats[0]"
            ).collect()
        weights, nodes = model.treeWeights, []
        for tree, node, feature, threshold, left, right, prediction, gain in rows:
            if left < 0:
                # MLlib's margin is half the log odds.
                nodes.append(Node(tree, node, leaf=2 * weights[tree] * prediction))
            else:
                # MLlib splits on <= while Node splits on <, so use the next float above the threshold.
                nodes.append(
                    Node(
                        tree,
                        node,
                        feature,
                        math.nextafter(threshold, math.inf),
                        left,
                        right,
                        gain=gain,
                    )
                )
        return cls(tuple(sorted(nodes)), model.numFeatures)

    @property
    def tree_ids(self) -> list[int]:
        return sorted({node.tree for node in self.nodes})

    def first(self, count: int) -> TreeEnsemble:
        """Return the ensemble truncated to the first ``count`` boosting rounds."""
        selected_ids = set(self.tree_ids[:count])
        return TreeEnsemble(
            tuple(node for node in self.nodes if node.tree in selected_ids), self.width
        )

    def importances(self) -> list[float]:
        """Return each feature's importance as a fraction of the total split gain."""
        gains = np.zeros(self.width)
        for node in self.nodes:
            if node.leaf is None:
                gains[node.slot] += node.gain or 0.0
        return (gains / (gains.sum() or 1.0)).tolist()

    def require_sound(self) -> TreeEnsemble:
        """Raise ``ModelStoreError`` unless every path from a root uses valid feature indices and ends in a leaf."""
        by_id = {(node.tree, node.node): node for node in self.nodes}
        level = {(tree, 0) for tree in self.tree_ids}
        for _ in self.nodes:
            if not level <= by_id.keys():
                break
            splits = [by_id[key] for key in level if by_id[key].leaf is None]
            if any(
                split.threshold is None or split.slot not in range(self.width)
                for split in splits
            ):
                break
            level = {
                (split.tree, child)
                for split in splits
                for child in (split.below, split.above)
            }
            if not level:
                return self
        raise ModelStoreError(
            f"The trees are incomplete or do not fit {self.width} inputs"
        )

    def staged_log_odds(self, features: Column, rounds: Sequence[int]) -> Column:
        """Compute the log odds after each of the given boosting rounds in a single traversal."""
        predict_leaves = self.leaf_finder()
        last_trees = np.array(rounds) - 1
        return map_vectors(
            features,
            self.width,
            lambda matrix: predict_leaves(matrix).cumsum(axis=1)[:, last_trees],
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add the positive-class ``probability`` predicted from each row's ``features``."""
        log_odds = self.staged_log_odds(col("features"), [len(self.tree_ids)])
        return df.withColumn("probability", logistic(get(log_odds, 0)))

    def leaf_finder(self) -> Callable[[np.ndarray], np.ndarray]:
        """Build a vectorized function that returns the leaf value for each row and tree.

        All trees are traversed together, one level at a time. Leaves point to themselves.
        """
        lookup = {
            (node.tree, node.node): index for index, node in enumerate(self.nodes)
        }
        roots = np.array([lookup[tree, 0] for tree in self.tree_ids])
        is_split = np.array([node.leaf is None for node in self.nodes])
        feature_indices = np.array([node.slot or 0 for node in self.nodes]) * is_split
        thresholds = np.array([node.threshold or 0.0 for node in self.nodes])
        leaf_values = np.array([node.leaf or 0.0 for node in self.nodes])
        children = np.array(
            [
                [lookup.get((n.tree, child), 0) for child in (n.below, n.above)]
                for n in self.nodes
            ]
        )
        left, right = np.where(is_split, children.T, np.arange(len(self.nodes)))

        def predict_leaves(matrix: np.ndarray) -> np.ndarray:
            idx = np.tile(roots, (len(matrix), 1))
            while is_split[idx].any():
                idx = np.where(
                    np.take_along_axis(matrix, feature_indices[idx], axis=1)
                    < thresholds[idx],
                    left[idx],
                    right[idx],
                )
            return leaf_values[idx]

        return predict_leaves


@contextmanager
def saved_nodes(spark: SparkSession, model: JavaMLWritable) -> Iterator[DataFrame]:
    """Yield a DataFrame with one row per ensemble node. PySpark only exposes tree internals in the saved model."""
    temp_dir = Location(spark, scratch_path(spark, "trees"))
    with temp_dir.temporary():
        model.write().session(spark).save(f"{temp_dir.uri}/model")
        yield spark.read.parquet(f"{temp_dir.uri}/model/data").select(
            "treeID", "nodeData.*"
        )


def logistic(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
