"""Batched double-precision inference for all the windows and networks in a task."""

import math
from collections import defaultdict
from collections.abc import Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np

from closecast.constants import CLOSE_INDEX, N_FEATURES, WINDOW_ROWS
from closecast.model.lstm import MAX_GATE_ELEMENTS, LayerWidths

# A wide network's weights alone exceed the CPU cache, so amortize each pass over at least this many windows.
_MIN_BATCH_WINDOWS = 256


class Workload(NamedTuple):
    """A network and its input: predict ``steps`` closes from the ``window_rows`` rows at each index in ``starts``."""

    widths: LayerWidths
    weights: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    steps: int = 1
    window_rows: int = WINDOW_ROWS


def predict(workloads: Sequence[Workload]) -> list[np.ndarray]:
    """Return the predicted scaled closes for each workload, with one row per window and one column per step.

    After the first step, the window slides over copies of its last row with the close replaced by each prediction.
    Large workloads are split and small ones of the same shape are batched together, without affecting the results.
    """
    results, batches_by_shape = [], defaultdict(list)
    for workload in workloads:
        results.append(np.empty((len(workload.starts), workload.steps)))
        batch_size = max(
            64, _batch_capacity(workload.widths) // workload.steps // 16 * 16
        )
        for i in range(0, len(workload.starts), batch_size):
            batch = _WindowBatch(
                workload,
                workload.starts[i : i + batch_size],
                results[-1][i : i + batch_size],
            )
            batches_by_shape[
                workload.widths,
                batch.owners.shape,
                len(batch.beginnings),
                workload.window_rows,
            ].append(batch)
    with np.errstate(over="ignore", invalid="ignore"):
        for (widths, (steps, n_windows), *_), batches in batches_by_shape.items():
            for group in batched(
                batches, max(1, _batch_capacity(widths) // (steps * n_windows))
            ):
                _unroll(
                    _NetworkBatch(
                        widths, np.array([batch.weights for batch in group], np.float64)
                    ),
                    group,
                )
    return results


def _batch_capacity(widths: LayerWidths) -> int:
    return max(_MIN_BATCH_WINDOWS, MAX_GATE_ELEMENTS // (4 * max(widths)))


def _pad_positions(positions: np.ndarray) -> np.ndarray:
    """Pad the positions to a bucket size by repeating them, so that batches of similar length share a shape.

    A single position is padded to two, because the rounding of a matrix-vector product depends on memory layout.
    """
    multiple = 2 if len(positions) <= 4 else 16
    return np.resize(positions, math.ceil(len(positions) / multiple) * multiple)


class _WindowBatch:
    """A batch of windows from one workload, with the output buffer for their predictions.

    The window for step k (zero-based) is the observed rows from ``start + k`` followed by up to k predicted rows.
    Windows with the same start index share their LSTM states, so their observed rows are processed only once.
    ``beginnings`` holds the distinct start indices, and ``owners`` maps each (step, window) pair to an index into it.
    """

    def __init__(self, workload: Workload, starts: np.ndarray, closes: np.ndarray):
        self.weights = workload.weights
        self.closes = closes
        self.window_rows = workload.window_rows
        self.rows = workload.rows[starts.min() : starts.max() + workload.window_rows]
        self.starts = _pad_positions(starts - starts.min())
        unique_starts, self.owners = np.unique(
            self.starts + np.arange(workload.steps)[:, None], return_inverse=True
        )
        self.beginnings = _pad_positions(unique_starts)


class _NetworkBatch:
    """A batch of networks with the same shape.

    Their ``state`` buffer stacks (1, input, both hidden states, 1, both cell states) for each network and window.
    """

    def __init__(self, widths: LayerWidths, weights: np.ndarray):
        layer_1, layer_2, self._dense = widths.layers(weights)
        # Pre-scale the weights so one exp2 call gives both sigmoid(x) = 1 / (1 + exp(-x)) and tanh(x) = 2 sigmoid(2x) - 1.
        gate_scales = np.array([-1, -1, -2, -1]) / math.log(2)
        self._first = (
            np.roll(layer_1, 1, axis=1) * gate_scales.repeat(widths.units_1)
        ).mT
        self._second = (layer_2 * gate_scales.repeat(widths.units_2)).mT
        self._edges = np.cumsum([1 + N_FEATURES, *widths, 1, *widths]).tolist()

    def blank_memory(self, n_windows: int) -> np.ndarray:
        state = np.zeros((self._edges[-1], len(self._dense), n_windows))
        state[[0, self._edges[2]]] = 1
        return state

    def read_row(self, state: np.ndarray, row: np.ndarray) -> None:
        h1_start, h2_start, bias_index, c1_start, c2_start, _ = self._edges
        state[1:h1_start] = row
        _lstm_step(
            self._first,
            state[:h2_start],
            state[c1_start:c2_start],
            state[h1_start:h2_start],
        )
        _lstm_step(
            self._second,
            state[h1_start:c1_start],
            state[c2_start:],
            state[h2_start:bias_index],
        )

    def output(self, state: np.ndarray) -> np.ndarray:
        return sum(self._dense.swapaxes(0, 1) * state[self._edges[1] : self._edges[3]])


def _lstm_step(
    weights: np.ndarray, inputs: np.ndarray, cell: np.ndarray, hidden: np.ndarray
) -> None:
    """Advance a layer's cell and hidden state by one time step in place. Gates hold 1 / sigmoid, hence the divisions."""
    gates = np.empty((4 * len(cell), *cell.shape[1:]))
    np.matmul(weights, inputs.swapaxes(0, 1), out=gates.swapaxes(0, 1))
    np.exp2(gates, out=gates)
    gates += 1.0
    input_gate, forget_gate, candidate, output_gate = gates.reshape(4, *cell.shape)
    cell /= forget_gate
    cell += (2.0 / candidate - 1.0) / input_gate
    np.divide(np.tanh(cell), output_gate, out=hidden)


def _unroll(networks: _NetworkBatch, pieces: Sequence[_WindowBatch]) -> None:
    (steps, n_windows), window_rows = pieces[0].owners.shape, pieces[0].window_rows
    inputs = np.hstack([batch.rows.T for batch in pieces]).astype(np.float64, order="C")
    offsets = np.cumsum([0] + [len(batch.rows) for batch in pieces[:-1]])[:, None]
    unique_starts = offsets + [batch.beginnings for batch in pieces]
    state_indices = np.stack(
        [batch.owners + i * unique_starts.shape[1] for i, batch in enumerate(pieces)],
        axis=1,
    )

    shared_state = networks.blank_memory(unique_starts.shape[1])
    prefix_states = []
    for n_read, n_remaining in enumerate(reversed(range(window_rows))):
        networks.read_row(
            shared_state, inputs.take(unique_starts + n_read, axis=1, mode="clip")
        )
        if n_remaining < steps:
            prefix_states.insert(
                0,
                shared_state.reshape(len(shared_state), -1).take(
                    state_indices[n_remaining], axis=1
                ),
            )

    state = np.concatenate(
        [
            *prefix_states,
            networks.blank_memory(n_windows * max(steps - window_rows, 0)),
        ],
        axis=2,
    )
    last_rows = inputs.take(
        offsets + [batch.starts for batch in pieces] + window_rows - 1, axis=1
    )
    closes = [networks.output(state[..., :n_windows])]
    for n_pending in reversed(range(1, steps)):
        state, last_rows[CLOSE_INDEX] = state[..., n_windows:].copy(), closes[-1]
        if n_pending >= window_rows:
            state[..., (window_rows - 1) * n_windows : window_rows * n_windows] = (
                networks.blank_memory(n_windows)
            )
        networks.read_row(state, np.tile(last_rows, n_pending))
        closes.append(networks.output(state[..., :n_windows]))
    for batch, batch_closes in zip(pieces, np.stack(closes, axis=2)):
        batch.closes[:] = batch_closes[: len(batch.closes)]
