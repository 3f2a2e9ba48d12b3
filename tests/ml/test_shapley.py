"""Tests for Shapley values against a reference implementation of their definition."""

from functools import partial

import numpy as np
import pytest

from pulsemill.kinds import FeatureType
from pulsemill.ml.classifiers import fit_boosted_trees, score_trees
from pulsemill.ml.shapley import (
    exact_shapley,
    sampled_shapley,
    summarize_shapley_values,
)
from pulsemill.ml.tree_shapley import save_trees, tree_shapley
from tests.helpers import plain
from tests.helpers.tables import evaluate, create_df, collect_tuples


def predict(rows):
    return 1 / (1 + np.exp(-rows.sum(axis=1) - rows[:, 0] * rows[:, 1]))


def test_exact_shapley_matches_reference(spark):
    rows, background = np.random.default_rng(0).normal(size=(2, 3, 5))

    def evaluate_coalition(row, coalition):
        return predict(
            np.where([feature in coalition for feature in range(5)], row, background)
        ).mean()

    base_value, shapley_col = exact_shapley("x", predict, background)
    expected = np.array(
        [plain.shapley_values(partial(evaluate_coalition, row), 5) for row in rows]
    )
    assert base_value == pytest.approx(predict(background).mean())
    assert evaluate(
        spark, "array<double>", rows.tolist(), shapley_col
    ) == pytest.approx(expected, abs=1e-12)


def test_sampled_shapley_approximates_exact_values_and_sums_to_prediction(spark):
    rows, background = np.random.default_rng(0).normal(size=(2, 4, 14))
    base_value, sampled_col = sampled_shapley("x", predict, background, seed=1)
    estimates = np.array(evaluate(spark, "array<double>", rows.tolist(), sampled_col))
    exact = np.array(
        evaluate(
            spark,
            "array<double>",
            rows.tolist(),
            exact_shapley("x", predict, background).values,
        )
    )
    assert 0 < np.abs(estimates - exact).max() < 0.02
    assert base_value + estimates.sum(axis=1) == pytest.approx(predict(rows), abs=1e-9)


def test_tree_shapley_matches_reference(spark, tmp_path):
    rng = np.random.default_rng(0)
    x = rng.normal(size=400)
    y = rng.normal(size=400)
    colour = rng.choice(list("rgbk"), 400)
    label = (
        x * y + np.isin(colour, ["r", "k"]) + rng.normal(0, 0.3, 400) > 0.5
    ).astype(float)
    columns = (x.tolist(), y.tolist(), [1.0] * 400, colour.tolist(), label.tolist())
    df = create_df(
        spark,
        "x double, y double, flat double, colour string, label double",
        zip(*columns, strict=True),
    )
    spec = dict.fromkeys(["x", "y", "flat"], FeatureType.QUANTITATIVE) | {
        "colour": FeatureType.CATEGORICAL
    }
    model = fit_boosted_trees(df.coalesce(1), spec, "label", seed=1, trees=3, depth=4)
    base_value, shapley_col = tree_shapley(
        "features", save_trees(spark, model.stages[-1], str(tmp_path / "trees"))
    )
    nodes = {
        (tree_id, node.id): node
        for tree_id, node in spark.read.parquet(
            str(tmp_path / "trees" / "data")
        ).collect()
    }
    tree_weights = model.stages[-1].treeWeights

    def evaluate_subtree(tree_id, node_id, row, coalition):
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            return node.prediction
        feature, left_values, n_categories = node.split
        goes_left = (
            row[feature] in left_values
            if n_categories >= 0
            else row[feature] <= left_values[0]
        )
        left_prob = (
            float(goes_left)
            if feature in coalition
            else nodes[tree_id, node.leftChild].rawCount / node.rawCount
        )
        left_pred, right_pred = (
            evaluate_subtree(tree_id, child, row, coalition)
            for child in (node.leftChild, node.rightChild)
        )
        return left_prob * left_pred + (1 - left_prob) * right_pred

    def evaluate_coalition(row, coalition):
        return 2 * sum(
            weight * evaluate_subtree(tree_id, 0, row, coalition)
            for tree_id, weight in enumerate(tree_weights)
        )

    assert nodes[0, 0].rawCount == 400
    assert any(node.split.numCategories > 0 for node in nodes.values())
    for row, probability, actual in collect_tuples(
        score_trees(df.limit(20), model, "p").select("features", "p", shapley_col)
    ):
        assert actual == pytest.approx(
            plain.shapley_values(partial(evaluate_coalition, row), 4), abs=1e-12
        )
        assert base_value + sum(actual) == pytest.approx(
            np.log(probability / (1 - probability))
        )
        assert actual[2] == 0


@pytest.mark.parametrize("n_values", [20, 300])
def test_trees_use_categorical_splits_at_any_cardinality(spark, n_values):
    df = (
        spark.range(3 * n_values)
        .selectExpr(f"id % {n_values} + 1000 AS code", "double(id % 2) AS label")
        .coalesce(1)
    )
    model = fit_boosted_trees(
        df, {"code": FeatureType.CATEGORICAL}, "label", seed=1, trees=1, depth=1
    )
    assert score_trees(df, model, "p").filter("(p > 0.5) != (label = 1)").isEmpty()


def test_tree_shapley_is_zero_without_categorical_features_or_splits(spark, tmp_path):
    df = create_df(
        spark, "flat double, label double", [(None, 0.0), (None, 1.0)]
    ).coalesce(1)
    model = fit_boosted_trees(
        df, {"flat": FeatureType.QUANTITATIVE}, "label", seed=1, trees=1
    )
    base_value, shapley_col = tree_shapley(
        "features", save_trees(spark, model.stages[-1], str(tmp_path / "trees"))
    )
    assert base_value == 0
    assert (
        collect_tuples(score_trees(df, model, "p").select("p", shapley_col))
        == [(0.5, [0.0])] * 2
    )


def test_summary_ranks_features_by_signed_mean_without_duplicates(spark):
    df = create_df(
        spark,
        "feature string, shapley_value double",
        [("b", 9.0), ("b", -9.0), ("a", 0.0), ("c", -1.0)],
    )
    assert sorted(collect_tuples(summarize_shapley_values(df, k=2))) == [
        (1, "c", -1.0),
        (2, "a", 0.0),
        (3, "b", 0.0),
    ]
    assert sorted(collect_tuples(summarize_shapley_values(df, k=1))) == [
        (1, "c", -1.0),
        (3, "b", 0.0),
    ]
