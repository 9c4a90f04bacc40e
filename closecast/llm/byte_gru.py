"""A bidirectional GRU (Cho et al. 2014) that predicts a label for every byte of a text.

Texts are split into fixed-length segments so that each NumPy call processes thousands of them. Arrays are
time-major. The gate order is update, reset, candidate.
"""

from typing import NamedTuple

import numpy as np

from closecast.llm.tokens import Texts

SEGMENT_BYTES = 64
PADDING = 256

_INFERENCE_BATCH_SIZE = 1024
# This logit saturates the update gate at zero, so padding leaves the hidden state unchanged and gets no gradient.
_CLOSED_GATE_LOGIT = -60.0


class Weights(NamedTuple):
    """GRU parameters. Except for ``bias``, the first axis is the direction: forward, then backward."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def initial(cls, units: int, n_labels: int, rng: np.random.Generator) -> "Weights":
        inputs = rng.normal(0, 0.3, (2, 3, PADDING + 1, units))
        inputs[:, 0] -= 1
        inputs[:, 0, PADDING] = _CLOSED_GATE_LOGIT
        recurrent = rng.normal(0, 0.5 / np.sqrt(units), (2, 3, units, units))
        outputs = rng.normal(0, 0.5 / np.sqrt(units), (2, n_labels, units))
        return cls(
            *(
                array.astype(np.float32)
                for array in (inputs, recurrent, outputs, np.zeros((n_labels, 1)))
            )
        )


def segment_texts(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into right-padded segments. Returns a (time, segment) array of byte IDs and each segment's text index."""
    lengths = np.diff(texts.bounds)
    segment_counts = -(-lengths // SEGMENT_BYTES)
    byte_ids = np.full(segment_counts.sum() * SEGMENT_BYTES, PADDING, np.int16)
    run_lengths = np.column_stack(
        [lengths, segment_counts * SEGMENT_BYTES - lengths]
    ).ravel()
    byte_ids[np.repeat(np.tile([True, False], len(lengths)), run_lengths)] = texts.data
    return byte_ids.reshape(-1, SEGMENT_BYTES).T, np.repeat(
        np.arange(len(segment_counts)), segment_counts
    )


def _time_steps(direction: int, seq_len: int) -> range:
    return range(seq_len)[:: -1 if direction else 1]


def _gru_step(
    weights: Weights, direction: int, byte_ids: np.ndarray, state: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Run one time step for all segments. Returns the next state, the gates and the candidate's recurrent projection."""
    gates = weights.inputs[direction].take(byte_ids, axis=1)
    recurrent_proj = state @ weights.recurrent[direction]
    sigmoid_gates, candidate = gates[:2], gates[2]
    sigmoid_gates += recurrent_proj[:2]
    sigmoid_gates *= 0.5
    np.tanh(sigmoid_gates, out=sigmoid_gates)
    sigmoid_gates *= 0.5
    sigmoid_gates += 0.5
    candidate += gates[1] * recurrent_proj[2]
    np.tanh(candidate, out=candidate)
    next_state = candidate - state
    next_state *= gates[0]
    next_state += state
    return next_state, gates, recurrent_proj[2]


def predict_byte_probabilities(
    weights: Weights, byte_ids: np.ndarray, cache: dict | None = None
) -> np.ndarray:
    """Return (time, label, segment) probabilities, zero at padding. If given, ``cache`` stores activations for backpropagation."""
    byte_ids = np.ascontiguousarray(byte_ids, np.intp)
    seq_len, n_segments = byte_ids.shape
    logits = np.tile(weights.bias, (seq_len, 1, n_segments))
    for direction in (0, 1):
        state = np.zeros((n_segments, weights.inputs.shape[-1]), logits.dtype)
        for t in _time_steps(direction, seq_len):
            next_state, gates, candidate_proj = _gru_step(
                weights, direction, byte_ids[t], state
            )
            logits[t] += weights.outputs[direction] @ next_state.T
            if cache is not None:
                cache[direction, t] = state, next_state, gates, candidate_proj
            state = next_state
    logits -= logits.max(axis=1, keepdims=True)
    probs = np.exp(logits, out=logits)
    probs *= (byte_ids != PADDING)[:, None] / probs.sum(axis=1, keepdims=True)
    return probs


def predict_text_probabilities(weights: Weights, texts: Texts) -> np.ndarray:
    """Return (text, label) probabilities averaged over each text's bytes, or zeros for an empty text."""
    byte_ids, text_indices = segment_texts(texts)
    prob_sums = np.zeros((texts.n_texts, len(weights.bias)))
    for start in range(0, len(text_indices), _INFERENCE_BATCH_SIZE):
        batch = slice(start, start + _INFERENCE_BATCH_SIZE)
        np.add.at(
            prob_sums,
            text_indices[batch],
            predict_byte_probabilities(weights, byte_ids[:, batch])
            .sum(axis=0)
            .T.astype(float),
        )
    return prob_sums / np.maximum(np.diff(texts.bounds), 1)[:, None]


def compute_gradients(
    weights: Weights, byte_ids: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean per-byte cross-entropy loss using backpropagation through time."""
    cache = {}
    d_logits = predict_byte_probabilities(weights, byte_ids, cache)
    is_byte = byte_ids != PADDING
    d_logits[:, labels, np.arange(len(labels))] -= is_byte
    d_logits /= int(is_byte.sum())
    grads = Weights(*map(np.zeros_like, weights))
    grads.bias[:, 0] = d_logits.sum(axis=(0, 2))
    units = weights.inputs.shape[-1]
    for direction in (0, 1):
        d_inputs = np.empty((3, *byte_ids.shape, units), d_logits.dtype)
        d_state = 0
        for t in reversed(_time_steps(direction, len(byte_ids))):
            state, next_state, (update, reset, candidate), candidate_proj = cache[
                direction, t
            ]
            grads.outputs[direction] += d_logits[t] @ next_state
            d_state = d_state + d_logits[t].T @ weights.outputs[direction]
            d_candidate = d_state * update * (1 - candidate * candidate)
            d_update = d_state * (candidate - state) * update * (1 - update)
            d_reset = d_candidate * candidate_proj * reset * (1 - reset)
            d_recurrent_proj = np.stack([d_update, d_reset, d_candidate])
            d_inputs[:, t] = d_recurrent_proj
            d_recurrent_proj[2] *= reset
            grads.recurrent[direction] += state.T @ d_recurrent_proj
            d_state = d_state * (1 - update) + (
                d_recurrent_proj @ weights.recurrent[direction].mT
            ).sum(axis=0)
        flat_indices = (
            byte_ids.astype(np.intp)[..., None] * units + np.arange(units)
        ).ravel()
        for gate in range(3):
            grad_sums = np.bincount(
                flat_indices, d_inputs[gate].ravel(), (PADDING + 1) * units
            )
            grads.inputs[direction, gate] = grad_sums.reshape(-1, units)
    return grads


def make_balanced_batches(
    targets: np.ndarray, steps: int, batch_size: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return at least ``steps`` class-balanced batches of at least ``batch_size`` indices, covering every segment.

    Minority classes are oversampled. As the dataset grows, the batch size increases first, then the batch count.
    """
    label_counts = np.bincount(targets)
    samples_per_label = max(
        label_counts.max(), -(-steps * batch_size // len(label_counts))
    )
    indices_by_label = [
        np.resize(rng.permutation(np.flatnonzero(targets == label)), samples_per_label)
        for label in range(len(label_counts))
    ]
    interleaved = np.column_stack(indices_by_label).ravel()
    return np.array_split(
        interleaved,
        max(steps, len(interleaved) // max(batch_size, _INFERENCE_BATCH_SIZE)),
    )


def fit(
    texts: Texts,
    labels: np.ndarray,
    units: int,
    steps: int,
    batch_size: int,
    learning_rate: float,
    seed: int,
) -> Weights:
    """Train on all text segments with Adam and learning rate decay, using ``make_balanced_batches``."""
    rng = np.random.default_rng(seed)
    byte_ids, text_indices = segment_texts(texts)
    targets = labels[text_indices]
    weights = Weights.initial(units, labels.max() + 1, rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    batches = make_balanced_batches(targets, steps, batch_size, rng)
    for step, batch in enumerate(batches, 1):
        grads = compute_gradients(weights, byte_ids[:, batch], targets[batch])
        step_size = (
            learning_rate
            * min(1, 2 * (1 - (step - 1) / len(batches)))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, first_moment, second_moment in zip(
            weights, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad * grad - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return weights
