"""Forward and backward passes of a dense network, run by a task on one block of rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np


@dataclass(frozen=True)
class Network:
    """A multilayer perceptron with the given layer sizes, ReLU hidden activations and logit outputs.

    ``weights`` is a flat vector ordered by layer, then by unit: each unit's input weights, then its bias.
    """

    layers: Sequence[int]
    weights: np.ndarray

    def __post_init__(self) -> None:
        if len(self.weights) != count_weights(self.layers):
            raise ValueError(
                f"layers {self.layers} need {count_weights(self.layers)} weights, got {len(self.weights)}"
            )

    @classmethod
    def random(
        cls, layers: Sequence[int], seed: int, by_fan_in: bool = False
    ) -> Network:
        """Initialize weights uniformly within +/-0.5, or +/-1/sqrt(fan_in + 1) if ``by_fan_in`` is set."""
        network = cls(
            layers,
            np.random.default_rng(seed).uniform(-0.5, 0.5, count_weights(layers)),
        )
        if by_fan_in:
            for weight_matrix in network._split(network.weights):
                weight_matrix *= 2 / np.sqrt(weight_matrix.shape[1])
        return network

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        """Return one row of logits per input row."""
        return self._signals(inputs, list(self._split(self.weights)))[-1].T

    def repeatable_logits(self, inputs: np.ndarray) -> np.ndarray:
        """Like ``logits``, but computed row by row so that floating-point rounding does not depend on the block."""
        outputs = inputs[:, None, :]
        for depth, weight_matrix in enumerate(self._split(self.weights)):
            outputs = (np.maximum(outputs, 0) if depth else outputs) @ weight_matrix[
                :, :-1
            ].T + weight_matrix[:, -1]
        return outputs[:, 0]

    def totals(
        self, inputs: np.ndarray, counts: np.ndarray, with_gradient: bool = True
    ) -> np.ndarray:
        """Return sums over a block: row count, cross-entropy, correct predictions, then the gradient.

        ``counts[c, i]`` is the number of rows of class ``c`` with features ``inputs[i]``. The computation
        uses the dtype of ``inputs``.
        """
        weight_matrices = list(
            self._split(self.weights.astype(inputs.dtype, copy=False))
        )
        *activations, logits = self._signals(inputs, weight_matrices)
        totals = np.empty(3 + (len(self.weights) if with_gradient else 0))
        totals[2] = counts[logits.argmax(axis=0), np.arange(len(inputs))].sum()
        logits -= logits.max(axis=0)
        # Clip the logits from below to avoid subnormal exponentials, which are very slow to multiply.
        exp_logits = np.exp(np.maximum(logits, np.log(np.finfo(inputs.dtype).tiny) / 2))
        exp_sum = exp_logits.sum(axis=0)
        row_counts = counts.sum(axis=0)
        totals[:2] = row_counts.sum(), row_counts @ np.log(exp_sum) - np.vdot(
            counts, logits
        )
        if with_gradient:
            error = exp_logits * (row_counts / exp_sum) - counts
            gradients = list(self._split(totals[3:]))
            for depth in reversed(range(len(weight_matrices))):
                gradients[depth][:] = error @ activations[depth].T
                if depth:
                    error = weight_matrices[depth][:, :-1].T @ error
                    error *= activations[depth][:-1] > 0
        return totals

    def _split(self, flat: np.ndarray) -> Iterator[np.ndarray]:
        """Yield one matrix view per layer of a flat vector with the same layout as ``weights``."""
        start = 0
        for fan_in, size in pairwise(self.layers):
            yield flat[start : start + size * (fan_in + 1)].reshape(size, fan_in + 1)
            start += size * (fan_in + 1)

    def _signals(
        self, inputs: np.ndarray, weight_matrices: list[np.ndarray]
    ) -> list[np.ndarray]:
        """Return each layer's input activations (one column per example, plus a bias row of ones), then the logits."""
        activations = [
            np.empty((size + 1, len(inputs)), weight_matrices[0].dtype)
            for size in self.layers[:-1]
        ]
        activations[0][:-1] = inputs.T
        for depth, activation in enumerate(activations):
            if depth:
                np.maximum(
                    np.matmul(
                        weight_matrices[depth - 1],
                        activations[depth - 1],
                        out=activation[:-1],
                    ),
                    0,
                    out=activation[:-1],
                )
            activation[-1] = 1
        return [*activations, weight_matrices[-1] @ activations[-1]]


def count_weights(layers: Sequence[int]) -> int:
    """Return the number of weights, including biases. Requires at least two layer sizes, all positive."""
    if len(layers) < 2 or min(layers) < 1:
        raise ValueError(
            f"a network needs at least two layer sizes, all positive; got {list(layers)}"
        )
    return sum((fan_in + 1) * size for fan_in, size in pairwise(layers))


def class_counts(labels: np.ndarray, n_classes: int, dtype: np.dtype) -> np.ndarray:
    """One-hot encode labels as the ``counts`` matrix that ``Network.totals`` expects."""
    return (np.arange(n_classes)[:, None] == labels).astype(dtype)


def softmax_rows(logits: np.ndarray) -> np.ndarray:
    """Apply a numerically stable softmax to each row of logits."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
