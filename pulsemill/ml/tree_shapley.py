"""Exact Shapley values of boosted trees' log-odds, as defined by Lundberg, Erion and Lee (2018).

A split on an absent feature averages its branches, weighted by cover (their fraction of training rows).
Each leaf is then weighted by one factor per feature on its path: the cover fraction if the feature is
absent, or a 0/1 indicator of whether the row follows the path if it is present. The Shapley value of this
product is a polynomial integral, which a few Gauss-Legendre points evaluate exactly for a batch of rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Row, SparkSession

from pulsemill.functions.columns import ColumnOrName
from pulsemill.ml.shapley import Explanation
from pulsemill.runtime import files
from pulsemill.runtime.batches import map_vectors

# The margin (weighted sum) of Spark's boosted trees is half the log-odds.
_LOG_ODDS_PER_MARGIN = 2.0


class Branch(NamedTuple):
    """One branch of a split. Values at or below the threshold, or in the listed categories, go left."""

    left_values: list[float]
    is_categorical: bool
    goes_left: bool
    share: float

    def is_taken(self, values: np.ndarray) -> np.ndarray:
        is_left = (
            np.isin(values, self.left_values)
            if self.is_categorical
            else values <= self.left_values[0]
        )
        return is_left == self.goes_left


class Leaf(NamedTuple):
    """A leaf's contribution to the log-odds, and the branches on its decision path keyed by feature index."""

    value: float
    turns: dict[int, list[Branch]]


def save_trees(
    spark: SparkSession, model: GBTClassificationModel, path: str
) -> list[Leaf]:
    """Save the model with its splits, leaf values and training row counts, and read its leaves back."""
    files.publish(spark, path, model.save)
    return read_leaves(spark, model, path)


def read_leaves(
    spark: SparkSession, model: GBTClassificationModel, path: str
) -> list[Leaf]:
    """Read the leaves of the model saved at ``path``. Spark only exposes node row counts in the saved model."""
    nodes = defaultdict(dict)
    for tree_id, node in (
        spark.read.parquet(f"{path}/data").select("treeID", "nodeData").collect()
    ):
        nodes[tree_id][node.id] = node
    return [
        leaf
        for tree_id, weight in enumerate(model.treeWeights)
        for leaf in _iter_leaves(nodes[tree_id], 0, _LOG_ODDS_PER_MARGIN * weight, {})
    ]


def _iter_leaves(
    nodes: dict[int, Row],
    node_id: int,
    weight: float,
    branches: dict[int, list[Branch]],
) -> Iterator[Leaf]:
    node = nodes[node_id]
    if node.leftChild < 0:
        yield Leaf(weight * node.prediction, branches)
        return
    feature_idx, left_values, n_categories = node.split
    for child, goes_left in ((node.leftChild, True), (node.rightChild, False)):
        branch = Branch(
            left_values,
            n_categories >= 0,
            goes_left,
            nodes[child].rawCount / node.rawCount,
        )
        yield from _iter_leaves(
            nodes,
            child,
            weight,
            branches | {feature_idx: [*branches.get(feature_idx, []), branch]},
        )


def tree_shapley(features: ColumnOrName, leaves: Sequence[Leaf]) -> Explanation:
    """Compute Shapley values of each row's log-odds. A feature that no tree splits on gets 0."""
    points, point_weights = np.polynomial.legendre.leggauss(
        max(len(leaf.turns) for leaf in leaves) // 2 + 1
    )
    inclusion_probs = (points[:, None, None] + 1) / 2
    point_weights = point_weights / 2

    def explain_batch(rows: np.ndarray) -> np.ndarray:
        rows = np.asfortranarray(rows)
        values = np.zeros(rows.shape[::-1])
        for leaf in (leaf for leaf in leaves if leaf.turns):
            cover = _compute_cover_fractions(leaf)[:, None]
            on_path = np.array(
                [
                    np.all(
                        [branch.is_taken(rows[:, feature_idx]) for branch in branches],
                        axis=0,
                    )
                    for feature_idx, branches in leaf.turns.items()
                ]
            )
            factors = cover + inclusion_probs * (on_path - cover)
            integrals = (
                point_weights[:, None, None]
                * factors.prod(axis=1, keepdims=True)
                / factors
            ).sum(axis=0)
            values[list(leaf.turns)] += leaf.value * (on_path - cover) * integrals
        return values.T

    base_value = sum(
        leaf.value * _compute_cover_fractions(leaf).prod() for leaf in leaves
    )
    return Explanation(float(base_value), map_vectors(features, explain_batch))


def _compute_cover_fractions(leaf: Leaf) -> np.ndarray:
    return np.array(
        [
            np.prod([branch.share for branch in branches])
            for branches in leaf.turns.values()
        ]
    )
