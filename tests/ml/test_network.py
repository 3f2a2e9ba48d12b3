"""Tests for the neural network's forward pass, gradients, training and scoring."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from pulsemill.ml import network_training
from pulsemill.ml.network import NetworkClassifier, NetworkModel, load_network
from pulsemill.ml.perceptron import Network, class_counts
from pulsemill.ml.stages import load_model, save_model
from tests.helpers import plain
from tests.helpers.tables import NAN, create_df, collect_tuples

LAYERS = [2, 8, 2]
POINTS = np.random.default_rng(0).uniform(-1, 1, (400, 2))
QUADRANT_LABELS = (POINTS.prod(axis=1) > 0).astype(int)


@pytest.fixture(scope="module")
def points(spark):
    """Points labelled by the sign of x * y (not linearly separable), plus two rows with invalid labels."""
    rows = [
        *zip(POINTS.tolist(), QUADRANT_LABELS.tolist(), strict=True),
        ([9.0, 9.0], 7),
        ([9.0, 9.0], None),
    ]
    return create_df(spark, "features array<double>, label int", rows)


def make_classifier(**settings):
    return NetworkClassifier(
        **(
            {"layers": LAYERS, "classNames": ["0", "1"], "maxIter": 2, "stepSize": 0.5}
            | settings
        )
    )


def test_weights_are_stored_per_unit_with_bias_last():
    network = Network([2, 2, 1], np.array([1, 2, 3, -4, -5, 6, 10, 100, 0.5]))
    inputs = np.array([[1.0, 1.0], [0.0, 0.0]])
    assert (
        network.logits(inputs).tolist()
        == network.repeatable_logits(inputs).tolist()
        == [[60.5], [630.5]]
    )


def test_totals_match_reference_loss_and_gradient():
    network = Network.random([2, 5, 4, 2], seed=1)
    n_rows, loss, n_correct, *gradient = network.totals(
        POINTS, class_counts(QUADRANT_LABELS, 2, float)
    )
    arguments = (network.layers, network.weights, POINTS)
    assert (n_rows, n_correct) == (
        400,
        (plain.logits(*arguments).argmax(axis=1) == QUADRANT_LABELS).sum(),
    )
    assert loss / n_rows == pytest.approx(
        plain.cross_entropy(*arguments, QUADRANT_LABELS)
    )
    assert gradient / n_rows == pytest.approx(
        plain.loss_gradient(*arguments, QUADRANT_LABELS), abs=1e-12
    )


def test_large_logits_do_not_overflow_and_inactive_relu_has_zero_gradient():
    network = Network([1, 1, 2], np.array([1.0, 0.0, 1.0, 1e6, -1.0, 0.0]))
    assert network.totals(np.zeros((1, 1)), np.array([[0.0], [1.0]])).tolist() == [
        1,
        1e6,
        0,
        0,
        0,
        0,
        1,
        0,
        -1,
    ]


def test_repeatable_logits_are_identical_across_batch_sizes():
    network = Network.random([300, 70, 9], seed=1)
    inputs = np.random.default_rng(0).random((37, 300))
    per_row_logits = np.vstack([network.repeatable_logits(row[None]) for row in inputs])
    assert np.array_equal(network.repeatable_logits(inputs), per_row_logits)


@pytest.mark.parametrize(
    ("solver", "shard_examples"), [("descent", 1), ("counted", 1000), ("counted", 50)]
)
def test_gradient_descent_weights_rows_equally(
    points, monkeypatch, solver, shard_examples
):
    monkeypatch.setattr(network_training, "SHARD_EXAMPLES", shard_examples)
    skewed_df = points.coalesce(1).union(points.filter("label = 1").repartition(5))
    inputs = np.vstack([POINTS, POINTS[QUADRANT_LABELS == 1]])
    labels = [*QUADRANT_LABELS, *[1] * QUADRANT_LABELS.sum()]
    weights = Network.random(LAYERS, seed=0).weights
    for _ in range(2):
        weights = weights - 0.5 * plain.loss_gradient(LAYERS, weights, inputs, labels)
    model = make_classifier(solver=solver, localSteps=1).fit(skewed_df)
    assert model.get("weights") == pytest.approx(weights, abs=1e-12)
    assert model.run.metrics[2]["loss"] == pytest.approx(
        plain.cross_entropy(LAYERS, weights, inputs, labels)
    )


@pytest.mark.parametrize("n_distinct", [300, 21_000])
def test_sharded_training_converges_with_heavily_duplicated_example(
    spark, monkeypatch, n_distinct
):
    monkeypatch.setattr(network_training, "SHARD_EXAMPLES", 3000)
    inputs = np.random.default_rng(1).uniform(-1, 1, (n_distinct, 2))
    inputs = np.vstack([inputs, np.repeat(inputs[:1], n_distinct // 2, axis=0)])
    labels = (inputs.prod(axis=1) > 0).astype(int)
    df = create_df(
        spark,
        "features array<double>, label int",
        zip(inputs.tolist(), labels.tolist(), strict=True),
    )
    model = make_classifier(solver="counted", maxIter=450, localSteps=100).fit(df)
    accuracy = np.mean(model.network.logits(inputs).argmax(axis=1) == labels)
    assert list(model.run.metrics) == list(range(451))
    assert model.run.metrics[450]["accuracy"] == pytest.approx(accuracy)
    assert accuracy > 0.95


def test_explain_is_exact_for_wide_network_unless_sampling_is_requested(spark):
    input_cols = [f"x{index}" for index in range(13)]
    inputs = np.random.default_rng(0).normal(size=(2, 13))
    weights = Network.random([13, 2], seed=0).weights.reshape(2, 14)
    weights[:, 5] = 0
    model = NetworkModel(
        layers=[13, 2],
        weights=weights.ravel().tolist(),
        classNames=["a", "b"],
        inputCols=input_cols,
    )
    df = create_df(
        spark, ", ".join(f"{name} double" for name in input_cols), inputs.tolist()
    )
    exact, sampled = (
        model.explain(df, 1, n_samples).first().shapley_values[5]
        for n_samples in (None, 200)
    )
    assert abs(exact) < 1e-15 < abs(sampled) < 0.01


def test_model_averaging_converges_without_training_on_validation_rows(points):
    split_df = points.coalesce(2).withColumn("held", F.hash("features") % 4 == 0)
    classifier = make_classifier(
        solver="adam",
        maxIter=8,
        stepSize=0.05,
        batchSize=8,
        validationIndicatorCol="held",
    )
    model = classifier.fit(split_df)
    flipped_label_model = classifier.fit(
        split_df.withColumn("label", F.expr("if(held, 1 - label, label)"))
    )
    validation_df = model.transform(split_df.filter("held AND label < 2"))
    accuracy = validation_df.agg(F.avg(F.expr("int(predicted_class = label)"))).first()[
        0
    ]
    assert list(model.run.metrics) == list(range(1, 9))
    assert model.run.metrics[8]["valid_accuracy"] == pytest.approx(accuracy)
    assert accuracy > 0.9
    assert flipped_label_model.get("weights") == model.get("weights")


def test_stops_early_when_training_accuracy_plateaus(points):
    model = make_classifier(solver="adam", maxIter=30, stepSize=1e-12, patience=2).fit(
        points.coalesce(1)
    )
    assert list(model.run.metrics) == [1, 2, 3]


@pytest.mark.parametrize(
    "settings",
    [
        {"layers": [2]},
        {"layers": [2, 0, 2]},
        {"layers": [2, 3]},
        {"stepSize": 0},
        {"initialWeights": [1.0]},
        {"solver": "newton"},
    ],
)
def test_fit_rejects_invalid_settings(points, settings):
    with pytest.raises(ValueError):
        make_classifier(**settings).fit(points)


def test_save_and_load_preserves_predictions(spark, points, tmp_path):
    model = make_classifier().fit(points)
    save_model(spark, PipelineModel([model]), str(tmp_path / "model"))
    assert collect_tuples(
        load_model(spark, str(tmp_path / "model")).transform(points)
    ) == collect_tuples(model.transform(points))


def test_transform_handles_missing_inputs_ties_and_thresholds(spark):
    df = create_df(spark, "x double", [(NAN,), (None,), (1.0,)])
    settings = {
        "layers": [1, 2],
        "weights": [0.0, 0.0, 1.0, 0.0],
        "classNames": ["a", "b"],
        "inputCols": ["x"],
    }
    for thresholds, expected in ((None, "aab"), ([0.1, 0.9], "aaa")):
        scored_df = NetworkModel(**settings, thresholds=thresholds).transform(df)
        assert "".join(row.predicted_class for row in scored_df.collect()) == expected


def test_loading_missing_model_fails_fast(spark, tmp_path):
    with pytest.raises(LookupError, match="no stored network"):
        load_network(create_df(spark, "model_name string", [("other",)]), "image_net")
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path))


def make_wide_examples(spark, n_rows):
    features = "transform(sequence(1, 1024), slot -> float(sin(id * slot))) AS features"
    return spark.range(n_rows, numPartitions=1).selectExpr(
        features, "int(id % 2) AS label"
    )


def test_training_limits_arrow_batch_bytes_for_wide_rows(spark, monkeypatch):
    original_pack = network_training._pack_blocks
    n_oversized = spark.sparkContext.accumulator(0)

    def count_oversized(batches):
        for batch in batches:
            n_oversized.add(int(batch.nbytes > 2**23))
            yield batch

    monkeypatch.setattr(
        network_training,
        "_pack_blocks",
        lambda batches: original_pack(count_oversized(batches)),
    )
    original_limit = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    wide_df = make_wide_examples(spark, 1000).withColumn(
        "features", F.concat("features", "features")
    )
    make_classifier(layers=[2048, 2], solver="adam", maxIter=1).fit(wide_df)
    assert n_oversized.value == 0
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == original_limit
    )


def test_blocks_are_filled_across_arrow_batch_boundaries(spark):
    examples_df = make_wide_examples(spark, 4500).withColumn(
        "is_held_out", F.col("label") == 1
    )
    with network_training.cached_blocks(examples_df) as blocks_df:
        blocks = network_training._unpack_blocks(blocks_df.toArrow().to_batches())
    sizes = [(block.is_held_out, len(block.labels)) for block in blocks]
    assert sizes == [(False, 2048), (True, 2048), (False, 202), (True, 202)]
