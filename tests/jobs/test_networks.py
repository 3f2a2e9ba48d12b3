"""Tests for the stored feed network on the impression log, and for the user classifier."""

from functools import partial

import numpy as np
import pytest

from pulsemill.jobs.user_classifier import run_user_classifier
from pulsemill.plans.networks import queries
from tests.helpers import plain
from tests.helpers.tables import (
    assert_same_rows,
    to_pandas,
    read_parquet_pandas,
    read_parquet_records,
)


@pytest.fixture(scope="module")
def stored(small_data_dir):
    return next(
        row
        for row in read_parquet_records(small_data_dir, "network_models")
        if row["model_name"] == "feed_net"
    )


@pytest.fixture(scope="module")
def log(small_data_dir):
    return read_parquet_pandas(small_data_dir, "impressions").sort_values(
        "impression_id"
    )


@pytest.fixture(scope="module")
def inputs(stored, log):
    return log[stored["input_columns"]].fillna(0).to_numpy()


@pytest.fixture(scope="module")
def examples(stored, log, inputs):
    is_known_class = log.object_type.isin(stored["class_names"]).to_numpy()
    return inputs[is_known_class], np.array(
        [stored["class_names"].index(name) for name in log.object_type[is_known_class]]
    )


def compute_loss_and_accuracy(layers, weights, inputs, labels):
    accuracy = np.mean(plain.logits(layers, weights, inputs).argmax(axis=1) == labels)
    return plain.cross_entropy(layers, weights, inputs, labels), accuracy


def test_gradient(spark, small_data_dir, stored, examples):
    args = (stored["layers"], stored["weights"], *examples)
    expected = [
        (*entry, len(examples[1]), *compute_loss_and_accuracy(*args))
        for entry in enumerate(plain.loss_gradient(*args))
    ]
    assert_same_rows(queries.network_gradient(spark, small_data_dir), expected)


def test_training(spark, small_data_dir, stored, examples):
    steps = (
        to_pandas(queries.network_training(spark, small_data_dir))
        .set_index("step")
        .sort_index()
    )
    assert steps.index.tolist() == list(range(51))
    assert steps.weights[0].tolist() == stored["weights"]
    for step in (1, 25, 50):
        previous_weights = steps.weights[step - 1]
        expected_weights = previous_weights - 0.01 * plain.loss_gradient(
            stored["layers"], previous_weights, *examples
        )
        assert steps.weights[step] == pytest.approx(expected_weights, abs=1e-12)
        assert (steps.loss[step], steps.accuracy[step]) == pytest.approx(
            compute_loss_and_accuracy(stored["layers"], expected_weights, *examples)
        )


def test_scoring(spark, small_data_dir, stored, log, inputs):
    logits = plain.logits(stored["layers"], stored["weights"], inputs)
    predicted_classes = [
        stored["class_names"][index] for index in logits.argmax(axis=1)
    ]
    expected = zip(
        log.impression_id,
        logits.tolist(),
        plain.softmax(logits).tolist(),
        predicted_classes,
        strict=True,
    )
    assert_same_rows(queries.network_scoring(spark, small_data_dir), expected)


def test_shapley_values(spark, small_data_dir, stored, inputs):
    def coalition_value(row, coalition):
        masked_inputs = np.where(
            [feature in coalition for feature in range(6)], row, inputs.mean(axis=0)
        )
        return plain.softmax(
            plain.logits(stored["layers"], stored["weights"], masked_inputs)
        )[..., 1]

    result = to_pandas(queries.network_shapley(spark, small_data_dir)).sort_values(
        "impression_id"
    )
    values = np.stack(result.shapley_values)
    assert result.probability.to_numpy() == pytest.approx(
        coalition_value(inputs, range(6)), abs=1e-12
    )
    assert result.base_value.to_numpy() + values.sum(axis=1) == pytest.approx(
        result.probability.to_numpy(), abs=1e-12
    )
    for row, actual in zip(inputs[::100], values[::100], strict=True):
        assert actual == pytest.approx(
            plain.shapley_values(partial(coalition_value, row), 6), abs=1e-12
        )


def test_user_classifier_beats_majority_baseline_and_reproduces_predictions_after_reload(
    spark, data_dir
):
    train_output = to_pandas(queries.user_classifier_train(spark, data_dir))
    test_split = train_output[train_output.split == "test"]
    assert (
        len(train_output)
        == read_parquet_pandas(data_dir, "impressions")
        .user_id.value_counts()
        .head(100)
        .sum()
    )
    assert len(test_split) / len(train_output) == pytest.approx(0.3, abs=0.03)
    assert (
        test_split.predicted_user == test_split.user_id
    ).mean() > test_split.user_id.value_counts(normalize=True).max() + 0.15
    expected = train_output.drop(columns="split").assign(
        is_correct=train_output.predicted_user == train_output.user_id
    )
    assert_same_rows(
        queries.user_classifier_predict(spark, data_dir),
        expected.itertuples(index=False),
        tolerance=0,
    )


def test_user_classifier_records_loss_and_accuracy_history(
    spark, small_data_dir, tmp_path
):
    paths = (str(tmp_path), f"{small_data_dir}/impressions.parquet")
    with pytest.raises(FileNotFoundError, match="no version"):
        run_user_classifier(spark, "predict", *paths)
    train_output = to_pandas(run_user_classifier(spark, "train", *paths, steps=20))
    predictions = to_pandas(run_user_classifier(spark, "predict", *paths))
    history = read_parquet_pandas(tmp_path, "history")
    assert sorted(history[history.metric == "loss"].step) == list(range(21))
    assert (
        history[history.metric == "test_accuracy"].value.item()
        == train_output[train_output.split == "test"].is_correct.mean()
    )
    assert (
        predictions.is_correct.mean()
        in history[history.metric == "accuracy"].value.tolist()
    )


@pytest.mark.parametrize(
    "bad",
    [
        {"mode": "fit"},
        {"model_folder": ""},
        {"impressions_path": "/absent"},
        {"rate": -1},
    ],
)
def test_user_classifier_rejects_invalid_arguments(
    spark, small_data_dir, tmp_path, bad
):
    valid_args = {
        "mode": "train",
        "model_folder": str(tmp_path),
        "impressions_path": f"{small_data_dir}/impressions.parquet",
    }
    with pytest.raises(ValueError):
        run_user_classifier(spark, **(valid_args | bad))
