"""Network architecture and weight layout: two LSTM layers and a linear output layer.

Weights are stored as one flat vector. Each layer stores W, U and b in row-major order, forming a single matrix over
the concatenated vector (input, hidden state, 1), with gates in the order input, forget, candidate, output (Hochreiter
and Schmidhuber 1997; Gers et al. 2000).
"""

from typing import NamedTuple

import numpy as np

from closecast.constants import N_FEATURES

# Gate values computed per batch: large enough to amortize NumPy's call overhead, small enough to fit in the CPU cache.
MAX_GATE_ELEMENTS = 65536


class LayerWidths(NamedTuple):
    """The number of units in each of the two LSTM layers."""

    units_1: int
    units_2: int

    @property
    def shapes(self) -> list[tuple[int, int]]:
        """The weight matrix shapes of the two LSTM layers and the output layer."""
        units_1, units_2 = self
        return [
            (N_FEATURES + units_1 + 1, 4 * units_1),
            (units_1 + units_2 + 1, 4 * units_2),
            (units_2 + 1, 1),
        ]

    @property
    def n_weights(self) -> int:
        return sum(rows * columns for rows, columns in self.shapes)

    def layers(self, weights: np.ndarray) -> list[np.ndarray]:
        """Split the last axis of ``weights`` into matrix views for the two LSTM layers and the output layer."""
        shapes = self.shapes
        flat_layers = np.split(
            weights,
            np.cumsum([rows * columns for rows, columns in shapes[:-1]]),
            axis=-1,
        )
        return [
            layer.reshape(*weights.shape[:-1], *shape)
            for layer, shape in zip(flat_layers, shapes)
        ]


def init_weights(widths: LayerWidths, rng: np.random.Generator) -> np.ndarray:
    """Initialize Glorot-uniform input weights, orthogonal recurrent weights, and zero biases (1 for forget gates)."""

    def glorot_uniform(fan_in: int, fan_out: int) -> np.ndarray:
        return rng.uniform(-1, 1, (fan_in, fan_out)) * np.sqrt(6 / (fan_in + fan_out))

    parts = []
    for n_inputs, units in zip((N_FEATURES, widths.units_1), widths):
        q, r = np.linalg.qr(rng.standard_normal((4 * units, units)))
        parts += [
            glorot_uniform(n_inputs, 4 * units),
            (q * np.sign(r.diagonal())).T,
            np.repeat([0, 1, 0, 0], units),
        ]
    parts += [glorot_uniform(widths.units_2, 1), np.zeros(1)]
    return np.concatenate([part.ravel() for part in parts]).astype(np.float32)
