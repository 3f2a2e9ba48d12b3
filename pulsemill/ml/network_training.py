"""Data-parallel training of dense networks.

Training is synchronous: each pass sends the weights to the tasks and aggregates their partial sums.
Tasks are stateless between passes, so losing an executor only requires recomputing its cached blocks.

An *examples* table has ``features`` (an array of floats or doubles), ``label`` (a class index) and
``is_held_out``, which marks the rows used only for evaluation.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemill.ml.features import FEATURES
from pulsemill.ml.optimizers import Adam, validate_schedule
from pulsemill.ml.perceptron import Network, class_counts
from pulsemill.operators.ranking import count_by
from pulsemill.runtime.batches import iter_row_chunks, sum_partitions, to_matrix
from pulsemill.runtime.workspace import cached, materialize

LABEL = "label"
HELD_OUT = "is_held_out"

# Maximum rows per block, chosen so that a layer's activations fit in the CPU cache.
BLOCK_ROWS = 2048
# Minimum number of shards for aggregated examples, and the target number of distinct examples per shard.
MIN_SHARDS = 4
SHARD_EXAMPLES = 512


class FitMetrics(NamedTuple):
    """Row count, mean loss, accuracy and mean gradient of a network on a set of examples."""

    n_rows: int
    loss: float
    accuracy: float
    gradient: np.ndarray

    @classmethod
    def from_totals(cls, totals: np.ndarray | None) -> FitMetrics | None:
        """Convert the sums from ``Network.totals`` to means, or return None if there are no rows."""
        if totals is None or not totals[0]:
            return None
        means = totals[1:] / totals[0]
        return cls(round(totals[0]), float(means[0]), float(means[1]), means[2:])


EvaluateFn = Callable[[Network], FitMetrics | None]


def compute_network_gradient(
    examples: DataFrame, network: Network
) -> FitMetrics | None:
    """Compute the mean cross-entropy, accuracy and gradient over the training rows in a single scan."""
    return FitMetrics.from_totals(
        sum_partitions(
            examples,
            lambda batches: _compute_split_totals(
                network, _split_into_blocks(batches), False
            ),
        )
    )


def cached_blocks(examples: DataFrame) -> AbstractContextManager[DataFrame]:
    """Cache examples as dense binary blocks that NumPy can read without per-value conversion."""
    return cached(
        examples.mapInArrow(
            _pack_blocks,
            f"dtype string, inputs binary, labels binary, {HELD_OUT} boolean",
        )
    )


def measure_blocks(
    blocks: DataFrame, network: Network, held_out: bool = False
) -> FitMetrics | None:
    """Evaluate a network in one pass over ``cached_blocks``. No gradient is computed for held-out rows."""
    totals = sum_partitions(
        blocks,
        lambda batches: _compute_split_totals(
            network, _unpack_blocks(batches), held_out
        ),
    )
    return FitMetrics.from_totals(totals)


def counted_shards(examples: DataFrame) -> AbstractContextManager[DataFrame]:
    """Cache heavily duplicated examples as ``(features, label, n_rows)``, with one shard per partition.

    These counts are sufficient to compute the loss and its gradient. A frequent example's count is
    split across several shards, so that each shard approximates the distribution of the whole table.
    """
    counts_df = materialize(count_by(examples, [FEATURES, LABEL], ~F.col(HELD_OUT)))
    n_distinct, n_rows = counts_df.agg(F.count("*"), F.sum("n_rows")).first()
    n_shards = max(MIN_SHARDS, math.ceil(n_distinct / SHARD_EXAMPLES))
    n_splits = F.least(
        F.ceil(F.col("n_rows") * (n_distinct / (n_rows or 1))), F.lit(n_shards)
    )
    salted_df = counts_df.withColumn("piece", F.explode(F.sequence(F.lit(1), n_splits)))
    shard_id = F.pmod(F.hash(FEATURES, LABEL) + F.col("piece"), F.lit(n_shards)).cast(
        "int"
    )
    sharded_df = salted_df.repartitionById(n_shards, shard_id)
    return cached(
        sharded_df.select(FEATURES, LABEL, (F.col("n_rows") / n_splits).alias("n_rows"))
    )


def run_sharded_gradient_descent(
    shards: DataFrame, start: Network, steps: int, rate: float, local_steps: int
) -> tuple[Network, list[FitMetrics]]:
    """Run ``steps`` gradient steps on ``counted_shards``; return the network and the initial and per-step metrics.

    In each round, which is one Spark job, every shard takes ``local_steps`` full-batch steps on its own
    counts. The shards' weights (McMahan et al., 2017) and per-step metrics are then averaged, weighted by
    row count. With one local step this is equivalent to ``run_gradient_descent``.
    """
    validate_schedule(steps, rate)
    if local_steps < 1:
        raise ValueError(
            f"the number of local steps must be positive, got {local_steps}"
        )
    network = start
    history = []
    for round_steps in [
        *(
            min(local_steps, steps - completed)
            for completed in range(0, steps, local_steps)
        ),
        0,
    ]:
        totals = sum_partitions(
            shards, partial(_train_shard, network, round_steps, rate)
        )
        if totals is None:
            break
        metric_totals, weights = np.split(totals, [-len(start.weights)])
        history += map(FitMetrics.from_totals, metric_totals.reshape(-1, 3))
        network = Network(network.layers, weights / metric_totals[0])
    return network, history


def run_gradient_descent(
    evaluate: EvaluateFn, start: Network, steps: int, rate: float
) -> Iterator[tuple[Network, FitMetrics]]:
    """Yield the network and its metrics before training and after each full-batch gradient step.

    Rows are weighted equally regardless of partitioning. Yields nothing for empty input.
    """
    validate_schedule(steps, rate)
    network = start
    for _ in range(steps + 1):
        metrics = evaluate(network)
        if metrics is None:
            return
        yield network, metrics
        network = Network(network.layers, network.weights - rate * metrics.gradient)


def train_epochs(
    blocks: DataFrame,
    start: Network,
    epochs: int,
    rate: float,
    batch_size: int,
    seed: int,
) -> Iterator[tuple[Network, FitMetrics, FitMetrics | None]]:
    """Train with mini-batch Adam, yielding the network, mean training metrics and held-out metrics per epoch.

    Each partition trains on its own rows, then the weights and Adam states are averaged across
    partitions, weighted by row count (McMahan et al., 2017). An epoch is thus one Spark job regardless
    of its step count, and that job also computes the previous epoch's held-out metrics. Rows should be
    randomly distributed across partitions.
    """
    validate_schedule(epochs, rate)
    if batch_size < 1:
        raise ValueError(f"the batch size must be positive, got {batch_size}")
    network = start
    adam = Adam(np.zeros_like(start.weights), np.zeros_like(start.weights))
    train_metrics = None
    for epoch in range(epochs):
        totals = sum_partitions(
            blocks, partial(_run_epoch, network, adam, rate, batch_size, [seed, epoch])
        )
        if totals is None or not totals[0]:
            return
        train_totals, held_out_totals, steps, state = np.split(totals, [3, 6, 7])
        if train_metrics:
            yield network, train_metrics, FitMetrics.from_totals(held_out_totals)
        weights, first_moment, second_moment = (state / train_totals[0]).reshape(3, -1)
        network = Network(network.layers, weights)
        adam = Adam(first_moment, second_moment, float(steps[0] / train_totals[0]))
        train_metrics = FitMetrics.from_totals(train_totals)
    if train_metrics:
        yield network, train_metrics, measure_blocks(blocks, network, held_out=True)


def _train_shard(
    start: Network, steps: int, rate: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    """Yield a shard's totals before each step (once if ``steps`` is 0), then its weights scaled by row count."""
    if not (batches := list(batches)):
        return
    shard = pa.Table.from_batches(batches)
    inputs, input_indices = np.unique(
        _input_matrix(shard[FEATURES]), axis=0, return_inverse=True
    )
    counts = np.zeros((start.layers[-1], len(inputs)), inputs.dtype)
    counts[shard[LABEL].to_numpy(), input_indices] = shard["n_rows"].to_numpy()
    weights = start.weights.copy()
    metric_totals = np.empty((max(steps, 1), 3))
    for step_totals in metric_totals:
        totals = Network(start.layers, weights).totals(inputs, counts)
        step_totals[:] = totals[:3]
        if steps:
            weights -= rate / totals[0] * totals[3:]
    yield np.concatenate([metric_totals.ravel(), metric_totals[0, 0] * weights])


def _run_epoch(
    start: Network,
    state: Adam,
    rate: float,
    batch_size: int,
    seed: list[int],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[np.ndarray]:
    """Yield a partition's training and held-out totals, then its step count and state scaled by row count."""
    weights = start.weights.astype(np.float32)
    rng = np.random.default_rng(seed)
    adam = Adam(
        state.mean.astype(np.float32), state.square.astype(np.float32), state.steps
    )
    train_totals = np.zeros(3)
    held_out_totals = np.zeros(3)
    for block in _unpack_blocks(batches):
        if block.is_held_out:
            held_out_totals += block.totals(start)
            continue
        for indices in iter_row_chunks(rng.permutation(len(block.labels)), batch_size):
            totals = _Block(block.inputs[indices], block.labels[indices], False).totals(
                Network(start.layers, weights)
            )
            weights -= rate * adam.direction(totals[3:].astype(np.float32) / batch_size)
            train_totals += totals[:3]
    yield np.concatenate(
        [
            train_totals,
            held_out_totals,
            train_totals[0]
            * np.concatenate([[adam.steps], weights, adam.mean, adam.square]),
        ]
    )


class _Block(NamedTuple):
    inputs: np.ndarray
    labels: np.ndarray
    is_held_out: bool

    def totals(self, network: Network) -> np.ndarray:
        counts = class_counts(self.labels, network.layers[-1], self.inputs.dtype)
        return network.totals(self.inputs, counts, with_gradient=not self.is_held_out)


def _input_matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return to_matrix(
        features,
        np.float32 if pa.types.is_float32(features.type.value_type) else np.float64,
    )


def _split_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Block]:
    for batch, is_held_out in (
        (batch, held_out) for batch in batches for held_out in (False, True)
    ):
        rows = batch.filter(pc.equal(batch[HELD_OUT], is_held_out))
        for block in (
            rows.slice(start, BLOCK_ROWS)
            for start in range(0, rows.num_rows, BLOCK_ROWS)
        ):
            yield _Block(
                _input_matrix(block[FEATURES]),
                block[LABEL].to_numpy().astype(np.int32),
                is_held_out,
            )


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for inputs, labels, is_held_out in _split_into_blocks(batches):
        packed = {
            "dtype": inputs.dtype.str,
            "inputs": inputs.tobytes(),
            "labels": labels.tobytes(),
        }
        yield pa.RecordBatch.from_pylist([packed | {HELD_OUT: is_held_out}])


def _unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Block]:
    """Merge cached chunks into full training and held-out blocks that do not depend on the Arrow batch size."""
    buffers: dict[bool, list[_Block]] = {False: [], True: []}
    for inputs, labels, is_held_out in _deserialize_chunks(batches):
        remaining = BLOCK_ROWS - sum(
            len(chunk.labels) for chunk in buffers[is_held_out]
        )
        buffers[is_held_out].append(
            _Block(inputs[:remaining], labels[:remaining], is_held_out)
        )
        if len(labels) >= remaining:
            yield _concat_blocks(buffers[is_held_out])
            buffers[is_held_out] = (
                [_Block(inputs[remaining:], labels[remaining:], is_held_out)]
                if len(labels) > remaining
                else []
            )
    yield from (_concat_blocks(chunks) for chunks in buffers.values() if chunks)


def _concat_blocks(chunks: list[_Block]) -> _Block:
    inputs, labels, held_out_flags = zip(*chunks, strict=True)
    return _Block(np.concatenate(inputs), np.concatenate(labels), held_out_flags[0])


def _deserialize_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Block]:
    for batch in batches:
        for dtype, packed_inputs, packed_labels, is_held_out in zip(
            *batch.columns, strict=True
        ):
            labels = np.frombuffer(packed_labels.as_buffer(), np.int32)
            inputs = np.frombuffer(packed_inputs.as_buffer(), dtype.as_py()).reshape(
                len(labels), -1
            )
            yield _Block(inputs, labels, is_held_out.as_py())


def _compute_split_totals(
    network: Network, blocks: Iterator[_Block], held_out: bool
) -> Iterator[np.ndarray]:
    return (block.totals(network) for block in blocks if block.is_held_out == held_out)
