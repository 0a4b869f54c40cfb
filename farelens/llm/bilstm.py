"""A small bidirectional LSTM in NumPy for binary sequence labelling."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from farelens.llm.calibration import logistic

# Indexes the forward and backward directions, which are stacked along the first array axis.
_DIRECTION_INDEX = np.arange(2)[:, None]


@dataclass(frozen=True)
class Batch:
    """Concatenated sequences, with a row of `features` and a label (NaN if unknown) per element."""

    offsets: np.ndarray
    features: np.ndarray
    labels: np.ndarray


class BiLstm:
    """A tanh embedding, one LSTM per direction, and a logistic output layer over their states."""

    def __init__(
        self, n_features: int, embedding: int = 32, hidden: int = 16, dtype=np.float32
    ):
        shapes = {
            "embed": (n_features, embedding),
            "input": (2, embedding, 4 * hidden),
            "recurrent": (2, hidden, 4 * hidden),
            "output": (2, hidden, 1),
        }
        rng = np.random.default_rng(0)
        weights = {
            name: rng.normal(0, dims[-2] ** -0.5, dims) for name, dims in shapes.items()
        }
        weights |= {
            "gate_bias": np.zeros((2, 1, 4 * hidden)),
            "output_bias": np.zeros(1),
        }
        self.weights = {name: array.astype(dtype) for name, array in weights.items()}
        self._hidden = hidden

    def embed(self, features: np.ndarray) -> np.ndarray:
        """Return each element's dense embedding, which is independent of its neighbours."""
        return np.tanh(features @ self.weights["embed"])

    def predict(self, offsets: np.ndarray, embedded: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each element, given its whole sequence."""
        return self._read_out(self._states(offsets, embedded))

    def train(
        self, batches: Iterable[Batch], steps: int, learning_rate: float = 0.02
    ) -> None:
        """Run `steps` Adam updates, one per batch, decaying the learning rate linearly to zero."""
        first_moments = {
            name: np.zeros_like(array) for name, array in self.weights.items()
        }
        second_moments = {
            name: np.zeros_like(array) for name, array in self.weights.items()
        }
        for step, batch in zip(range(1, steps + 1), batches):
            step_size = (
                learning_rate
                * (1 - (step - 1) / steps)
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, gradient in self.gradients(batch).items():
                first_moments[name] += 0.1 * (gradient - first_moments[name])
                second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
                self.weights[name] -= (
                    step_size
                    * first_moments[name]
                    / (np.sqrt(second_moments[name]) + 1e-4)
                )

    def gradients(self, batch: Batch) -> dict[str, np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss over the labelled elements."""
        weights, cache = self.weights, []
        embedded = self.embed(batch.features)
        states = self._states(batch.offsets, embedded, cache)
        is_labelled = ~np.isnan(batch.labels)
        d_logits = np.where(
            is_labelled, self._read_out(states) - batch.labels, 0
        ) / max(is_labelled.sum(), 1)
        d_logits = d_logits.astype(states.dtype)[:, None]

        d_outputs = d_logits * weights["output"].mT
        d_preactivations = np.zeros(
            (2, len(embedded), 4 * self._hidden), dtype=states.dtype
        )
        d_recurrent = np.zeros_like(weights["recurrent"])
        d_state_next, d_cell_next = np.zeros(
            (2, 2, len(batch.offsets), self._hidden), states.dtype
        )
        for rows, prev_state, prev_cell, gates, candidate, tanh_cell in reversed(cache):
            n_active = rows.shape[1]
            input_gate, forget_gate, output_gate = np.split(gates, 3, axis=2)
            d_state = d_outputs[_DIRECTION_INDEX, rows] + d_state_next[:, :n_active]
            d_cell = (
                d_state * output_gate * (1 - tanh_cell**2) + d_cell_next[:, :n_active]
            )
            d_gates = np.dstack(
                [d_cell * candidate, d_cell * prev_cell, d_state * tanh_cell]
            )
            d_step = np.dstack(
                [
                    d_gates * gates * (1 - gates),
                    d_cell * input_gate * (1 - candidate**2),
                ]
            )
            d_preactivations[_DIRECTION_INDEX, rows] = d_step
            d_recurrent += prev_state.mT @ d_step
            d_state_next[:, :n_active] = d_step @ weights["recurrent"].mT
            d_cell_next[:, :n_active] = d_cell * forget_gate

        d_embedded = (d_preactivations @ weights["input"].mT).sum(axis=0) * (
            1 - embedded**2
        )
        return {
            "embed": batch.features.T @ d_embedded,
            "input": embedded.T @ d_preactivations,
            "recurrent": d_recurrent,
            "output": states.mT @ d_logits,
            "gate_bias": d_preactivations.sum(axis=1, keepdims=True),
            "output_bias": d_logits.sum(axis=0),
        }

    def _states(
        self, offsets: np.ndarray, embedded: np.ndarray, cache: list | None = None
    ):
        hidden = self._hidden
        input_projection = embedded @ self.weights["input"] + self.weights["gate_bias"]
        states = np.zeros((2, len(embedded), hidden), dtype=input_projection.dtype)
        state = cell = np.zeros((2, len(offsets), hidden), dtype=input_projection.dtype)
        for rows in _time_steps(offsets):
            prev_state = state[:, : rows.shape[1]]
            prev_cell = cell[:, : rows.shape[1]]
            preactivations = (
                input_projection[_DIRECTION_INDEX, rows]
                + prev_state @ self.weights["recurrent"]
            )
            gates = logistic(preactivations[..., :-hidden])
            candidate = np.tanh(preactivations[..., -hidden:])
            cell = (
                gates[..., :hidden] * candidate + gates[..., hidden:-hidden] * prev_cell
            )
            tanh_cell = np.tanh(cell)
            state = states[_DIRECTION_INDEX, rows] = gates[..., -hidden:] * tanh_cell
            if cache is not None:
                cache.append((rows, prev_state, prev_cell, gates, candidate, tanh_cell))
        return states

    def _read_out(self, states: np.ndarray) -> np.ndarray:
        logits = (states @ self.weights["output"]).sum(axis=(0, 2))
        return logistic(logits + self.weights["output_bias"])


def _time_steps(offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the row indices that each direction reads at each time step. Sequences are sorted
    longest first, so the active ones always form a prefix and no padding is needed."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    start_rows = np.stack([offsets[order], offsets[order + 1] - 1])
    direction = np.array([[1], [-1]])
    active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    for step, n_active in enumerate(active_counts.tolist()):
        yield start_rows[:, :n_active] + step * direction
