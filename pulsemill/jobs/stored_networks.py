"""Continue training a stored neural network on a table."""

from __future__ import annotations

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from pulsemill.ml.network import load_network
from pulsemill.ml.network_training import (
    cached_blocks,
    run_gradient_descent,
    measure_blocks,
)
from pulsemill.ml.stages import save_model
from pulsemill.runtime.batches import create_local_dataframe
from pulsemill.sources.tables import read_table
from pulsemill.sources.versions import VersionStore


def run_network_training(
    spark: SparkSession,
    rows_path: str,
    label: str,
    networks_path: str,
    network_name: str,
    model_folder: str,
    steps: int = 50,
    rate: float = 0.01,
) -> DataFrame:
    """Run full-batch gradient descent from a stored network's weights and save the result as a new model version.

    Returns ``(step, loss, accuracy, weights)`` starting at step 0. No model is saved if there are no labelled rows.
    """
    model = load_network(read_table(spark, networks_path), network_name)
    with cached_blocks(model.examples(read_table(spark, rows_path), label)) as blocks:
        history = list(
            run_gradient_descent(
                partial(measure_blocks, blocks), model.network, steps, rate
            )
        )
    if history:
        final_network, _ = history[-1]
        trained_model = model.copy({model.weights: final_network.weights.tolist()})
        save_model(
            spark,
            PipelineModel([trained_model]),
            VersionStore(spark, model_folder).next_path(),
        )
    rows = [
        (step, metrics.loss, metrics.accuracy, network.weights.tolist())
        for step, (network, metrics) in enumerate(history)
    ]
    return create_local_dataframe(
        spark, rows, "step int, loss double, accuracy double, weights array<double>"
    )
