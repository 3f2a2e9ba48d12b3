"""NumPy implementation of a bidirectional LSTM that outputs one logit per sequence item.

Sequences are packed by time step, longest first, to avoid padding. Both directions share each matrix multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from pulsemill.llm.texts import counts_to_offsets
from pulsemill.ml.optimizers import Adam

_NUM_LENGTH_BUCKETS = 5


class _StepCache(NamedTuple):
    rows: np.ndarray
    inputs: np.ndarray
    gates: np.ndarray
    cell_before: np.ndarray
    squashed_cell: np.ndarray
    state: np.ndarray


@dataclass
class SequenceLabeller:
    """A dense ReLU layer followed by a bidirectional LSTM and a logistic output over both hidden states."""

    embedding: np.ndarray
    embedding_bias: np.ndarray
    gate_weights: np.ndarray
    gate_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls,
        input_size: int,
        embed_size: int,
        hidden_size: int,
        rng: np.random.Generator,
    ) -> SequenceLabeller:
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.1, shape).astype(np.float32)

        gate_params = init_weights(
            4, 2, embed_size + hidden_size, hidden_size
        ), init_weights(4, 2, 1, hidden_size)
        return cls(
            init_weights(input_size, embed_size) / 4,
            init_weights(embed_size),
            *gate_params,
            init_weights(2, 1, hidden_size),
            init_weights(1),
        )

    def embed(self, vectors: np.ndarray) -> np.ndarray:
        """Apply the dense ReLU layer to each item independently."""
        return np.maximum(vectors @ self.embedding + self.embedding_bias, 0)

    def logits(self, embedded: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return one logit per item, given the embeddings of concatenated sequences and their lengths."""
        return self._read_out(self._steps(embedded, lengths), len(embedded))

    def gradients(
        self, vectors: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> SequenceLabeller:
        """Return the mean cross-entropy gradient for every parameter, using backpropagation through time."""
        embedded = self.embed(vectors)
        steps = list(self._steps(embedded, lengths))
        d_logits = (_sigmoid(self._read_out(steps, len(labels))) - labels) / len(labels)
        grads = SequenceLabeller(*map(np.zeros_like, vars(self).values()))
        embed_size = embedded.shape[1]
        d_embedded = np.zeros((2, *embedded.shape), embedded.dtype)
        d_states, d_cells = np.zeros(
            (2, 2, len(lengths), self.output.shape[-1]), embedded.dtype
        )
        for step in reversed(steps):
            n_active = step.rows.shape[1]
            in_gate, forget_gate, out_gate, candidate = step.gates
            d_step_logits = d_logits[step.rows][:, :, None]
            d_state = d_states[:, :n_active] + d_step_logits * self.output
            d_cell = d_cells[:, :n_active] + d_state * out_gate * (
                1 - step.squashed_cell**2
            )
            d_in_gate = d_cell * (2 * candidate - 1)
            d_forget_gate = d_cell * step.cell_before
            d_out_gate = d_state * step.squashed_cell
            d_candidate = 2 * d_cell * in_gate
            d_gates = (
                np.stack([d_in_gate, d_forget_gate, d_out_gate, d_candidate])
                * step.gates
                * (1 - step.gates)
            )
            d_inputs = (d_gates @ self.gate_weights.mT).sum(axis=0)
            d_embedded[[[0], [1]], step.rows] = d_inputs[..., :embed_size]
            d_states[:, :n_active] = d_inputs[..., embed_size:]
            d_cells[:, :n_active] = d_cell * forget_gate
            grads.output += d_step_logits.mT @ step.state
            grads.gate_weights += step.inputs.mT @ d_gates
            grads.gate_bias += d_gates.sum(axis=2, keepdims=True)
        d_dense = d_embedded.sum(axis=0) * (embedded > 0)
        grads.embedding += vectors.T @ d_dense
        grads.embedding_bias += d_dense.sum(axis=0)
        grads.output_bias += d_logits.sum()
        return grads

    def _steps(self, embedded: np.ndarray, lengths: np.ndarray) -> Iterator[_StepCache]:
        """Run both directions at once. The candidate uses ``2 * sigmoid - 1`` (a tanh), so all gates share one call."""
        state = cell = np.zeros(
            (2, len(lengths), self.output.shape[-1]), embedded.dtype
        )
        for rows in _iter_packed_indices(lengths):
            n_active = rows.shape[1]
            inputs = np.concatenate([embedded[rows], state[:, :n_active]], axis=2)
            in_gate, forget_gate, out_gate, candidate = gates = _sigmoid(
                inputs @ self.gate_weights + self.gate_bias
            )
            prev_cell = cell[:, :n_active]
            cell = forget_gate * prev_cell + in_gate * (2 * candidate - 1)
            tanh_cell = np.tanh(cell)
            state = out_gate * tanh_cell
            yield _StepCache(rows, inputs, gates, prev_cell, tanh_cell, state)

    def _read_out(
        self, steps: Iterator[_StepCache] | list[_StepCache], n_items: int
    ) -> np.ndarray:
        logits_by_direction = np.zeros((2, n_items), self.output.dtype)
        for step in steps:
            logits_by_direction[[[0], [1]], step.rows] = (step.state * self.output).sum(
                axis=2
            )
        return logits_by_direction.sum(axis=0) + self.output_bias


def train_labeller(
    sequences: Sequence[tuple[np.ndarray, np.ndarray]],
    steps: int,
    seed: int,
    batch_size: int = 48,
    learning_rate: float = 0.02,
    embed_size: int = 32,
    hidden_size: int = 16,
) -> SequenceLabeller:
    """Train a labeller on ``(vectors, labels)`` pairs using Adam, with the learning rate decaying linearly to zero.

    Sequences are bucketed by length because a batch's run time is determined by its longest sequence.
    """
    rng = np.random.default_rng(seed)
    model = SequenceLabeller.untrained(
        sequences[0][0].shape[1], embed_size, hidden_size, rng
    )
    optimizers = {name: Adam() for name in vars(model)}
    length_order = np.argsort([len(labels) for _, labels in sequences], kind="stable")
    buckets = np.array_split(length_order, min(_NUM_LENGTH_BUCKETS, len(sequences)))
    for step in range(steps):
        batch_indices = rng.choice(buckets[step % len(buckets)], batch_size)
        vectors, labels = zip(
            *(sequences[index] for index in batch_indices), strict=True
        )
        lengths = np.array([len(sequence_labels) for sequence_labels in labels])
        grads = model.gradients(
            np.vstack(vectors, dtype=np.float32), lengths, np.concatenate(labels)
        )
        for name, weights in vars(model).items():
            weights -= (
                learning_rate
                * (1 - step / steps)
                * optimizers[name].direction(vars(grads)[name])
            )
    return model


def _iter_packed_indices(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the forward and backward item indices of the active sequences at each time step."""
    longest_first = np.argsort(-lengths, kind="stable")
    starts = counts_to_offsets(lengths)[longest_first]
    endpoints = np.stack([starts, starts + lengths[longest_first] - 1])
    directions = np.array([[1], [-1]])
    for first_step, end_step in pairwise([0, *np.unique(lengths)]):
        active_endpoints = endpoints[:, : np.count_nonzero(lengths >= end_step)]
        yield from (
            active_endpoints + step * directions for step in range(first_step, end_step)
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
