"""Tests for linear regression and training run history."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from pulsemill.kinds import FeatureType
from pulsemill.ml import linear
from pulsemill.ml.design import DesignMatrix
from pulsemill.ml.history import (
    TrainingRun,
    compare_runs,
    learning_curves,
    read_history,
    record_runs,
)
from pulsemill.ml.stages import load_model, save_model
from tests.helpers import plain
from tests.helpers.tables import assert_same_rows, create_df, collect_tuples

FEATURES = np.random.default_rng(0).random((60, 3)) * [1, 1, 0]
TARGET = FEATURES @ [2.0, -1.0, 5.0] + 0.5


def design(spark, features, target):
    return create_df(
        spark,
        "features array<double>, target double",
        zip(features.tolist(), target.tolist(), strict=True),
    )


@pytest.fixture(scope="module")
def error(spark):
    return linear.SquaredError.of(design(spark, FEATURES, TARGET), 3)


def test_fit_recovers_true_weights(error):
    model, run = linear.fit_linear(error, linear.ADAM, steps=1500, rate=0.02)
    assert model.get("weights") == pytest.approx([2, -1, 0, 0.5], abs=1e-3)
    assert run.metrics[1500]["r2"] == pytest.approx(1)


@pytest.mark.parametrize("method", [linear.ADAM, linear.GRADIENT_DESCENT])
def test_optimizer_steps_match_row_level_reference(spark, method):
    model, _ = linear.fit_linear(
        linear.SquaredError.of(design(spark, FEATURES, TARGET), 3),
        method,
        steps=3,
        rate=0.1,
    )
    assert model.get("weights") == pytest.approx(
        plain.compute_linear_weight_history(FEATURES, TARGET, method, 0.1, 3)[-1],
        abs=1e-12,
    )


@pytest.mark.parametrize("n_levels", [5, 1500])
def test_one_hot_model_matches_dense_reference_and_round_trips_at_any_cardinality(
    spark, tmp_path, n_levels
):
    rng = np.random.default_rng(0)
    raw = np.column_stack(
        [
            np.arange(1600) % n_levels / 2 - 1,
            rng.integers(3, size=1600),
            rng.random((1600, 2)),
        ]
    )
    df = create_df(
        spark, "wide double, narrow double, x double, y double", raw.tolist()
    )
    spec = dict.fromkeys(["wide", "narrow"], FeatureType.CATEGORICAL) | dict.fromkeys(
        "xy", FeatureType.QUANTITATIVE
    )
    design_model = DesignMatrix(spec=spec, targetCol="y").fit(df)
    model, _ = linear.fit_linear(
        linear.SquaredError.of(design_model.transform(df), design_model.width),
        linear.GRADIENT_DESCENT,
        3,
        0.1,
    )

    x, y = ((column - column.min()) / np.ptp(column) for column in raw.T[2:])
    features = np.column_stack(
        [x, *(column[:, None] == np.unique(column) for column in raw.T[:2])]
    )
    weights = plain.compute_linear_weight_history(
        features, y, linear.GRADIENT_DESCENT, 0.1, 3
    )[-1]
    assert model.get("weights") == pytest.approx(weights, abs=1e-12)
    assert sorted(collect_tuples(design_model.slots(spark)))[:4] == [
        (0, "x"),
        (1, "wide=-1"),
        (2, "wide=-0.5"),
        (3, "wide=0"),
    ]
    assert bool(design_model.get("longSizes")) == (n_levels > 5)

    save_model(spark, PipelineModel([design_model, model]), str(tmp_path / "model"))
    scored_df = (
        load_model(spark, str(tmp_path / "model"))
        .transform(df)
        .orderBy("x")
        .select("features", "prediction")
    )
    actual_features, predictions = map(
        np.array, zip(*collect_tuples(scored_df), strict=True)
    )
    assert np.allclose(actual_features, features[np.argsort(x)])
    assert predictions == pytest.approx(actual_features @ weights[:-1] + weights[-1])
    unseen_loss = linear.SquaredError.of(
        design_model.transform(df.withColumn("wide", df.wide + 0.1)), design_model.width
    )
    features[:, 1 : 1 + n_levels] = 0
    assert unseen_loss.at(weights)[0] == pytest.approx(
        np.mean((features @ weights[:-1] + weights[-1] - y) ** 2)
    )


def test_fit_uses_initial_weights_and_reports_validation_metrics(spark, error):
    initial_weights = linear.init_normal_weights(3, seed=42)
    validation_loss = linear.SquaredError.of(
        design(spark, FEATURES[:7], np.full(7, 0.3)), 3
    )
    model, run = linear.fit_linear(
        error, steps=1, rate=0.001, start=initial_weights, validation=validation_loss
    )
    *coefficients, intercept = model.get("weights")
    assert np.abs(model.get("weights") - initial_weights) == pytest.approx(
        [0.001, 0.001, 0, 0.001]
    )
    assert run.metrics[1]["valid_rmse"] == pytest.approx(
        np.sqrt(np.mean((FEATURES[:7] @ coefficients + intercept - 0.3) ** 2))
    )
    assert run.metrics[1]["valid_r2"] is None


@pytest.mark.parametrize(
    "settings", [{"rate": 0}, {"steps": -1}, {"method": "newton"}, {"start": [0.0]}]
)
def test_invalid_settings_raise_value_error(error, settings):
    with pytest.raises(ValueError):
        linear.fit_linear(error, **settings)


def test_strongest_feature_breaks_ties_by_lowest_index(spark):
    df = design(
        spark,
        np.column_stack([FEATURES[:, 2], 1 - FEATURES[:, 0], FEATURES[:, 0]]),
        TARGET,
    )
    loss = linear.SquaredError.of(df, 3)
    assert loss.strongest_feature() == (
        1,
        pytest.approx(-np.corrcoef(FEATURES[:, 0], TARGET)[0, 1]),
    )
    assert loss.line(0) == pytest.approx((0.0, TARGET.mean(), TARGET.std()))


def test_record_runs_appends_to_history(spark, tmp_path):
    first_run = TrainingRun(
        {"rate": 0.1},
        {1: {"loss": 3.0, "other": None}, 2: {"loss": 1.0}, 3: {"loss": 2.0}},
    )
    second_run = TrainingRun({}, {1: {"loss": 9.0}})
    curve_df = learning_curves(
        record_runs(spark, str(tmp_path), [first_run]), ["loss", "other"]
    ).drop("run_id")
    assert_same_rows(curve_df, [(1, 3.0, None), (2, 1.0, None), (3, 2.0, None)])
    assert collect_tuples(record_runs(spark, str(tmp_path), [second_run])) == [
        (second_run.run_id, [], 1, "loss", 9.0)
    ]
    comparison_df = compare_runs(read_history(spark, str(tmp_path)), "loss", ["rate"])
    assert_same_rows(
        comparison_df,
        [
            (first_run.run_id, "0.1", 3, 3.0, 2.0, 1.0),
            (second_run.run_id, None, 1, 9.0, 9.0, 9.0),
        ],
    )
