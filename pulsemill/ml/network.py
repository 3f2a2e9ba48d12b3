"""A multilayer ReLU classifier as a pipeline stage. Spark's built-in perceptron only has sigmoid hidden layers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemill.functions.columns import literal_array
from pulsemill.functions.numbers import fill_missing
from pulsemill.functions.vectors import (
    argmax,
    to_array_column,
    softmax,
    vocabulary_position,
)
from pulsemill.ml import network_training as training
from pulsemill.ml.features import FEATURES
from pulsemill.ml.history import TrainingRun
from pulsemill.ml.optimizers import validate_schedule
from pulsemill.ml.perceptron import Network, softmax_rows
from pulsemill.ml.shapley import exact_shapley, sampled_shapley
from pulsemill.ml.stages import Stage, param
from pulsemill.operators.profiling import vector_mean
from pulsemill.runtime.batches import map_vectors, small_batches
from pulsemill.runtime.session import ensure_min_partitions

# Accuracy must rise by more than this to count as an improvement for early stopping.
_MIN_IMPROVEMENT = 0.002


class _NetworkParams(Stage):
    layers = param("layers", "the sizes from input to output")
    classNames = param(
        "classNames", "the text of the label value that each output stands for"
    )
    inputCols = param(
        "inputCols",
        "numeric columns to take, missing values as 0; without any, 'features' is taken",
    )

    def inputs(self, df: DataFrame) -> Column:
        """Return the network's input features as an array column."""
        columns = self.get("inputCols")
        return (
            F.array(*[fill_missing(name, 0.0) for name in columns])
            if columns
            else to_array_column(df, FEATURES)
        )

    def class_index(self, label_col: str) -> Column:
        """Return the class index of each label, or -1 for unknown labels."""
        return vocabulary_position(label_col, self.get("classNames")) - 1

    def examples(
        self,
        df: DataFrame,
        label_col: str,
        precision: str = "double",
        validation_col: str | None = None,
    ) -> DataFrame:
        """Return the features, class index and validation flag for rows whose label is in ``classNames``."""
        return df.filter(
            F.col(label_col).cast("string").isin(self.get("classNames"))
        ).select(
            self.inputs(df).cast(f"array<{precision}>").alias(FEATURES),
            self.class_index(label_col).alias(training.LABEL),
            (
                F.col(validation_col).eqNullSafe(True)
                if validation_col
                else F.lit(False)
            ).alias(training.HELD_OUT),
        )


class NetworkClassifier(_NetworkParams, Estimator):
    """Trains a dense network with mean cross-entropy loss. Rows whose label is not in ``classNames`` are skipped.

    Solvers:

    * ``descent`` takes ``maxIter`` full-batch gradient steps, with one pass over the data per step.
    * ``counted`` also takes ``maxIter`` steps, but runs ``localSteps`` per pass on shards of deduplicated,
      count-weighted rows and averages the shards' weights after each pass. It suits long training runs on
      data with many duplicates.
    * ``adam`` runs ``maxIter`` epochs of mini-batch training and evaluates the validation set after each.
    """

    labelCol = param("labelCol", "column whose text is one of classNames")
    solver = param("solver", "'descent', 'counted' or 'adam'")
    maxIter = param("maxIter", "number of steps, or of epochs")
    stepSize = param("stepSize", "learning rate")
    localSteps = param("localSteps", "steps that a shard takes between two averagings")
    batchSize = param("batchSize", "rows per mini-batch")
    patience = param(
        "patience",
        "if given, stop once this many epochs have not raised the train accuracy",
    )
    seed = param("seed", "seed of the start weights and the mini-batch order")
    initialWeights = param(
        "initialWeights", "weights to start from in place of random ones"
    )
    precision = param(
        "precision", "'double', or 'float' for gradients at about twice the speed"
    )
    validationIndicatorCol = param(
        "validationIndicatorCol",
        "boolean column; rows where it is true are not learned",
    )
    defaults = {
        "inputCols": [],
        "labelCol": training.LABEL,
        "solver": "descent",
        "maxIter": 50,
        "stepSize": 0.01,
        "localSteps": 400,
        "batchSize": 128,
        "patience": None,
        "seed": 0,
        "initialWeights": None,
        "precision": "double",
        "validationIndicatorCol": None,
    }

    def _fit(self, df: DataFrame) -> NetworkModel:
        solver = self.choice("solver", "descent", "counted", "adam")
        precision = self.choice("precision", "double", "float")
        validate_schedule(self.get("maxIter"), self.get("stepSize"))
        initial_network = self._start(by_fan_in=solver == "adam")
        examples_df = self.examples(
            df, self.get("labelCol"), precision, self.get("validationIndicatorCol")
        )

        logged_params = ["layers", "solver", "maxIter", "stepSize", "seed"]
        logged_params += {
            "adam": ["batchSize", "patience"],
            "counted": ["localSteps"],
        }.get(solver, [])
        run = TrainingRun(
            {"model": "network", **{name: self.get(name) for name in logged_params}}
        )
        train_fn = {
            "descent": self._descend,
            "counted": self._descend_shards,
            "adam": self._train_epochs,
        }[solver]
        cache_fn = (
            training.counted_shards if solver == "counted" else training.cached_blocks
        )
        with small_batches(df.sparkSession), cache_fn(examples_df) as cached_df:
            network = train_fn(cached_df, initial_network, run)
        model = self._copyValues(
            NetworkModel(weights=network.weights.tolist(), fittedWith=run.params)
        )
        model.run = run
        return model

    def _start(self, by_fan_in: bool) -> Network:
        layers = self.get("layers")
        weights = self.get("initialWeights")
        network = (
            Network(layers, np.array(weights))
            if weights
            else Network.random(layers, self.get("seed"), by_fan_in)
        )
        if layers[-1] != len(self.get("classNames")):
            raise ValueError(
                f"{layers[-1]} outputs cannot stand for {len(self.get('classNames'))} classes"
            )
        return network

    def _descend(
        self, blocks_df: DataFrame, initial_network: Network, run: TrainingRun
    ) -> Network:
        latest_network = initial_network
        evaluate_fn = partial(training.measure_blocks, blocks_df)
        steps = training.run_gradient_descent(
            evaluate_fn, initial_network, self.get("maxIter"), self.get("stepSize")
        )
        for step, (network, metrics) in enumerate(steps):
            latest_network = network
            run.metrics[step] = {"loss": metrics.loss, "accuracy": metrics.accuracy}
        return latest_network

    def _descend_shards(
        self, shards_df: DataFrame, initial_network: Network, run: TrainingRun
    ) -> Network:
        network, history = training.run_sharded_gradient_descent(
            shards_df,
            initial_network,
            *map(self.get, ("maxIter", "stepSize", "localSteps")),
        )
        run.metrics.update(
            enumerate(
                {"loss": metrics.loss, "accuracy": metrics.accuracy}
                for metrics in history
            )
        )
        return network

    def _train_epochs(
        self, blocks_df: DataFrame, initial_network: Network, run: TrainingRun
    ) -> Network:
        latest_network = initial_network
        hyperparams = map(self.get, ("maxIter", "stepSize", "batchSize", "seed"))
        best_epoch = 1
        for epoch, (network, metrics, valid_metrics) in enumerate(
            training.train_epochs(blocks_df, initial_network, *hyperparams), start=1
        ):
            latest_network = network
            run.metrics[epoch] = {"loss": metrics.loss, "accuracy": metrics.accuracy}
            if valid_metrics:
                run.metrics[epoch] |= {
                    "valid_loss": valid_metrics.loss,
                    "valid_accuracy": valid_metrics.accuracy,
                }
            if (
                metrics.accuracy
                > run.metrics[best_epoch]["accuracy"] + _MIN_IMPROVEMENT
            ):
                best_epoch = epoch
            if epoch - best_epoch == self.get("patience"):
                break
        return latest_network


class NetworkModel(_NetworkParams, Model):
    """Adds ``logits``, softmax ``probabilities`` and ``predicted_class``. Ties go to the first class."""

    weights = param(
        "weights",
        "layer by layer and unit by unit: a unit's input weights, then its bias",
    )
    thresholds = param(
        "thresholds",
        "if given, the class with the largest probability over its threshold wins",
    )
    fittedWith = param("fittedWith", "the parameters that the weights were fitted with")
    defaults = {"inputCols": [], "thresholds": None, "fittedWith": {}}

    # Training history of a newly fitted model; not persisted when the model is saved.
    run: TrainingRun | None = None

    @property
    def network(self) -> Network:
        """The layers and weights as a NumPy-backed ``Network`` for use in Spark tasks."""
        return Network(self.get("layers"), np.array(self.get("weights"), dtype=float))

    def explain(
        self, df: DataFrame, class_index: int, samples: int | None = None, seed: int = 0
    ) -> DataFrame:
        """Add ``probability``, ``base_value`` and per-feature ``shapley_values`` for one class.

        ``base_value`` is the prediction for the mean feature vector. Shapley values are exact by default,
        or estimated by sampling if ``samples`` is given.
        """
        network = self.network
        inputs = self.inputs(df)
        means = dict(
            vector_mean(df.select(inputs.alias(FEATURES)), FEATURES)
            .select("slot", "mean")
            .collect()
        )
        background = np.array(
            [[means.get(slot, 0.0) for slot in range(network.layers[0])]]
        )
        shapley_fn = (
            exact_shapley
            if samples is None
            else partial(sampled_shapley, seed=seed, samples=samples)
        )
        base_value, shapley_values = shapley_fn(
            inputs,
            lambda rows: softmax_rows(network.logits(rows))[:, class_index],
            background,
        )
        probability = map_vectors(
            inputs, lambda rows: softmax_rows(network.repeatable_logits(rows))
        )[class_index]
        outputs = {
            "probability": probability,
            "base_value": F.lit(base_value),
            "shapley_values": shapley_values,
        }
        return ensure_min_partitions(df).withColumns(outputs)

    def _transform(self, df: DataFrame) -> DataFrame:
        scored_df = df.withColumn(
            "logits", map_vectors(self.inputs(df), self.network.repeatable_logits)
        )
        scored_df = scored_df.withColumn("probabilities", softmax("logits"))
        predicted_index = argmax(
            _scale_by_thresholds(self.get("thresholds"), self.get("layers")[-1])
        )
        return scored_df.withColumn(
            "predicted_class",
            F.get(literal_array(self.get("classNames"), "string"), predicted_index),
        )


def _scale_by_thresholds(thresholds: Sequence[float] | None, n_classes: int) -> Column:
    if thresholds is None:
        return F.col("logits")
    if len(thresholds) != n_classes or min(thresholds) <= 0:
        raise ValueError(f"expected {n_classes} positive thresholds, got {thresholds}")
    return F.zip_with(
        "probabilities",
        literal_array(thresholds, "double"),
        lambda p, threshold: p / threshold,
    )


def load_network(models_df: DataFrame, name: str) -> NetworkModel:
    """Load a network by name from a table of ``(model_name, input_columns, class_names, layers, weights)``."""
    row = models_df.filter(F.col("model_name") == name).first()
    if row is None:
        raise LookupError(f"there is no stored network named {name!r}")
    return NetworkModel(
        layers=row.layers,
        weights=row.weights,
        classNames=row.class_names,
        inputCols=row.input_columns,
    )
