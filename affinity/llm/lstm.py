"""NumPy implementation of a bidirectional LSTM for sequence labelling, including training.

Sequences are concatenated into one matrix without padding. They are processed together, longest first, so each
time step is a single matrix product over the active sequences in both directions.
"""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from affinity.functions.arrays import concat_ranges


class _Schedule(NamedTuple):
    """Packed sequence layout: the row order for each direction, and the slice of that order for each time step."""

    order: np.ndarray
    steps: list[slice]

    @classmethod
    def of(cls, lengths: np.ndarray) -> "_Schedule":
        longest_first = np.argsort(-lengths, kind="stable")
        ends = np.cumsum(lengths)[longest_first]
        lengths = lengths[longest_first]
        n_active = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        seq_idx = concat_ranges(np.zeros_like(n_active), n_active)
        time = np.repeat(np.arange(len(n_active)), n_active)
        order = np.stack([(ends - lengths)[seq_idx] + time, ends[seq_idx] - 1 - time])
        return cls(
            order,
            [slice(*bounds) for bounds in pairwise([0, *np.cumsum(n_active).tolist()])],
        )

    def summed_by_row(self, packed_values: np.ndarray) -> np.ndarray:
        """Sum the values from both directions, restoring the original row order."""
        total = np.zeros_like(packed_values[0])
        for order, values in zip(self.order, packed_values):
            total[order] += values
        return total


class _ForwardCache(NamedTuple):
    embedded: np.ndarray
    gates: np.ndarray
    cells: np.ndarray
    states: np.ndarray
    logits: np.ndarray


class BiLstm(NamedTuple):
    """Model weights. Recurrent layer weights have a leading axis of size 2: forward and backward."""

    embedding: np.ndarray
    embedding_bias: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    gate_bias: np.ndarray
    state_readout: np.ndarray
    input_readout: np.ndarray

    @classmethod
    def random(cls, n_features: int, width: int, rng: np.random.Generator) -> "BiLstm":
        def init(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.5 / np.sqrt(shape[-2]), shape).astype(np.float32)

        # Gate order is input, forget, output, candidate. The forget bias starts at 1 to help retain cell state.
        gate_bias = np.tile(np.repeat(np.float32([0, 1, 0, 0]), width), (2, 1, 1))
        recurrent = init(2, width, 4 * width), init(2, width, 4 * width), gate_bias
        return cls(
            init(n_features, width),
            np.zeros(width, np.float32),
            *recurrent,
            init(2, width, 1),
            init(width, 1)
        )

    def logits(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the log-odds of label 1 for each row of the concatenated sequences with the given lengths."""
        return self._forward(features, _Schedule.of(lengths)).logits[:, 0]

    def gradient(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> "BiLstm":
        """Compute the gradient of the mean cross-entropy loss using backpropagation through time."""
        schedule = _Schedule.of(lengths)
        embedded, gates, cells, states, logits = self._forward(features, schedule)
        d_logits = (_sigmoid(logits) - labels[:, None]) / len(labels)
        d_states = d_logits[schedule.order] @ self.state_readout.mT
        d_cells = np.zeros_like(cells)
        d_gates = np.zeros_like(gates)
        prev_states = np.zeros_like(states)
        for step, curr in reversed(list(enumerate(schedule.steps))):
            prev = (
                _previous_step_slice(schedule.steps[step - 1], curr) if step else None
            )
            input_gate, forget_gate, output_gate, candidate = _split(gates[:, curr])
            cell_tanh = np.tanh(cells[:, curr])
            d_cell = d_cells[:, curr] + d_states[:, curr] * output_gate * (
                1 - cell_tanh**2
            )
            d_input_gate, d_forget_gate, d_output_gate, d_candidate = _split(
                d_gates[:, curr]
            )
            d_input_gate[:] = d_cell * candidate * input_gate * (1 - input_gate)
            d_output_gate[:] = (
                d_states[:, curr] * cell_tanh * output_gate * (1 - output_gate)
            )
            d_candidate[:] = d_cell * input_gate * (1 - candidate**2)
            if prev:
                d_forget_gate[:] = (
                    d_cell * cells[:, prev] * forget_gate * (1 - forget_gate)
                )
                d_cells[:, prev] = d_cell * forget_gate
                d_states[:, prev] += d_gates[:, curr] @ self.from_state.mT
                prev_states[:, curr] = states[:, prev]
        d_embedded = (
            schedule.summed_by_row(d_gates @ self.from_input.mT)
            + d_logits @ self.input_readout.T
        )
        d_embedded *= 1 - embedded**2
        return BiLstm(
            embedding=features.T @ d_embedded,
            embedding_bias=d_embedded.sum(axis=0),
            from_input=embedded[schedule.order].mT @ d_gates,
            from_state=prev_states.mT @ d_gates,
            gate_bias=d_gates.sum(axis=1, keepdims=True),
            state_readout=states.mT @ d_logits[schedule.order],
            input_readout=embedded.T @ d_logits,
        )

    def _forward(self, features: np.ndarray, schedule: _Schedule) -> _ForwardCache:
        embedded = np.tanh(features @ self.embedding + self.embedding_bias)
        gates = embedded[schedule.order] @ self.from_input
        gates += self.gate_bias
        cells, states = np.zeros((2, 2, *embedded.shape), embedded.dtype)
        width = embedded.shape[1]
        for step, curr in enumerate(schedule.steps):
            prev = (
                _previous_step_slice(schedule.steps[step - 1], curr) if step else None
            )
            if prev:
                gates[:, curr] += states[:, prev] @ self.from_state
            gates[:, curr, :-width] = _sigmoid(gates[:, curr, :-width])
            gates[:, curr, -width:] = np.tanh(gates[:, curr, -width:])
            input_gate, forget_gate, output_gate, candidate = _split(gates[:, curr])
            cells[:, curr] = input_gate * candidate + (
                forget_gate * cells[:, prev] if prev else 0
            )
            states[:, curr] = output_gate * np.tanh(cells[:, curr])
        logits = (
            schedule.summed_by_row(states @ self.state_readout)
            + embedded @ self.input_readout
        )
        return _ForwardCache(embedded, gates, cells, states, logits)


def train(
    sequences: Sequence[np.ndarray],
    labels: Sequence[np.ndarray],
    width: int = 16,
    steps: int = 700,
    batch_size: int = 16,
    learning_rate: float = 0.02,
    weight_decay: float = 0.05,
    seed: int = 0,
) -> BiLstm:
    """Train on feature matrices and per-row boolean labels, using AdamW with linear learning rate decay."""
    rng = np.random.default_rng(seed)
    model = BiLstm.random(sequences[0].shape[1], width, rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in model] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch = rng.integers(len(sequences), size=batch_size)
        features, targets = (
            np.concatenate([arrays[i] for i in batch]) for arrays in (sequences, labels)
        )
        gradients = model.gradient(
            features, np.array([len(labels[i]) for i in batch]), targets
        )
        lr = learning_rate * (1 - (step - 1) / steps)
        for weights, grad, first_moment, second_moment in zip(
            model, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6)
            )
            weights -= lr * (update + weight_decay * weights)
    return model


def _previous_step_slice(prev: slice, curr: slice) -> slice:
    """Return the part of the previous time step's slice that covers the sequences still active."""
    return slice(prev.start, prev.start + curr.stop - curr.start)


def _split(gates: np.ndarray) -> list[np.ndarray]:
    width = gates.shape[-1] // 4
    return [gates[..., start : start + width] for start in range(0, 4 * width, width)]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
