"""A bidirectional GRU (Cho et al., 2014) that classifies each byte in a window.

Windows are batched as the columns of a byte matrix, so each time step is vectorized across the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_N_GATES = 3
_DIRECTIONS = (slice(None), slice(None, None, -1))


class GRUWeights(NamedTuple):
    """GRU parameters. The first axis is the direction, except in ``bias``. Gate order is reset, update, candidate."""

    inputs: np.ndarray
    """Per-byte input to each gate, including the gate bias. Shape: (direction, gate, byte value, unit)."""

    recurrent: np.ndarray
    """Hidden-to-hidden weights. Shape: (direction, gate, unit, unit)."""

    outputs: np.ndarray
    """Output projection weights. Shape: (direction, label, unit)."""

    bias: np.ndarray
    """Output bias. Shape: (label, 1)."""


class _StepCache(NamedTuple):
    before: np.ndarray
    reset: np.ndarray
    update: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


def init_weights(n_units: int, n_labels: int, rng: np.random.Generator) -> GRUWeights:
    """Initialize small random weights, with update gates biased toward retaining the hidden state."""
    input_weights = rng.normal(0, 0.1, (2, _N_GATES, 256, n_units))
    input_weights[:, 1] += np.linspace(-1, 1.5, n_units)
    recurrent_weights = rng.normal(
        0, 0.5 / np.sqrt(n_units), (2, _N_GATES, n_units, n_units)
    )
    output_weights = rng.normal(0, 1 / np.sqrt(n_units), (2, n_labels, n_units))
    return GRUWeights(
        *(
            param.astype(np.float32)
            for param in (
                input_weights,
                recurrent_weights,
                output_weights,
                np.zeros((n_labels, 1)),
            )
        )
    )


def predict_probabilities(
    weights: GRUWeights, windows: np.ndarray, caches: list | None = None
) -> np.ndarray:
    """Return softmax probabilities with shape (position, label, window).

    If ``caches`` is given, each direction's per-step activations are appended to it.
    """
    scores = np.tile(weights.bias, (len(windows), 1, windows.shape[1]))
    for direction, order in enumerate(_DIRECTIONS):
        steps = _run_forward(
            weights.inputs[direction], weights.recurrent[direction], windows[order]
        )
        if caches is not None:
            caches.append(steps := list(steps))
        for score, step in zip(scores[order], steps):
            score += weights.outputs[direction] @ step.state.T
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def compute_gradients(
    weights: GRUWeights, windows: np.ndarray, mask: np.ndarray, labels: np.ndarray
) -> GRUWeights:
    """Compute gradients of the mean cross-entropy where ``mask`` is true, using backpropagation through time."""
    caches: list[list[_StepCache]] = []
    d_logits = predict_probabilities(weights, windows, caches)
    d_logits[:, labels, np.arange(len(labels))] -= 1
    d_logits *= mask[:, None, :] / mask.sum()
    direction_grads = [
        _backpropagate(
            weights.recurrent[direction],
            weights.outputs[direction],
            windows[order],
            caches[direction],
            d_logits[order],
        )
        for direction, order in enumerate(_DIRECTIONS)
    ]
    return GRUWeights(
        *map(np.stack, zip(*direction_grads)), d_logits.sum(axis=(0, 2))[:, None]
    )


def train(
    weights: GRUWeights,
    batches: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]],
    n_steps: int,
    learning_rate: float = 0.03,
) -> GRUWeights:
    """Train ``weights`` in place on ``(windows, mask, labels)`` batches, using Adam with linear learning rate decay."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step, batch in zip(range(1, n_steps + 1), batches):
        grads = compute_gradients(weights, *batch)
        clip_scale = 1 / max(
            1.0, float(np.sqrt(sum((grad**2).sum() for grad in grads)))
        )
        step_size = (
            learning_rate
            * (1 - (step - 1) / n_steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, first_moment, second_moment in zip(
            weights, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (clip_scale * grad - first_moment)
            second_moment += 0.01 * ((clip_scale * grad) ** 2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-7)
    return weights


def _run_forward(
    input_weights: np.ndarray, recurrent_weights: np.ndarray, windows: np.ndarray
) -> Iterator[_StepCache]:
    """Yield per-step activations for one direction. Gates use ``(1 + tanh) / 2`` as a fast form of the sigmoid."""
    state = np.zeros(
        (windows.shape[1], recurrent_weights.shape[-1]), input_weights.dtype
    )
    for byte_values in windows:
        input_proj = input_weights.take(byte_values, axis=1)
        hidden_proj = state @ recurrent_weights
        gates, candidate = input_proj[:2], input_proj[2]
        gates += hidden_proj[:2]
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        candidate += gates[0] * hidden_proj[2]
        np.tanh(candidate, out=candidate)
        prev_state, state = state, state - candidate
        state *= gates[1]
        state += candidate
        yield _StepCache(
            prev_state, gates[0], gates[1], hidden_proj[2], candidate, state
        )


def _backpropagate(
    recurrent_weights: np.ndarray,
    output_weights: np.ndarray,
    windows: np.ndarray,
    steps: list[_StepCache],
    d_logits: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the gradients of the input, recurrent and output weights for one direction."""
    d_input_proj = np.empty(
        (_N_GATES, len(steps), *steps[0].state.shape), recurrent_weights.dtype
    )
    d_recurrent, d_outputs, d_state = (
        np.zeros_like(values)
        for values in (recurrent_weights, output_weights, steps[0].state)
    )
    recurrent_transposed = np.ascontiguousarray(recurrent_weights.transpose(0, 2, 1))
    for t, step in reversed(list(enumerate(steps))):
        d_outputs += d_logits[t] @ step.state
        d_state += d_logits[t].T @ output_weights
        d_new = d_state * (1 - step.update)
        d_candidate = d_new * (1 - step.candidate**2)
        d_reset = d_candidate * step.recalled * 2 * step.reset * (1 - step.reset)
        d_update = d_new * (step.before - step.candidate) * 2 * step.update
        d_input_proj[:, t] = d_reset, d_update, d_candidate
        d_hidden_proj = np.stack([d_reset, d_update, d_candidate * step.reset])
        d_recurrent += step.before.T @ d_hidden_proj
        d_state = d_state * step.update + (d_hidden_proj @ recurrent_transposed).sum(
            axis=0
        )

    sort_order = windows.ravel().argsort(kind="stable")
    unique_bytes, starts = np.unique(windows.ravel()[sort_order], return_index=True)
    d_inputs = np.zeros(
        (_N_GATES, 256, recurrent_weights.shape[-1]), recurrent_weights.dtype
    )
    d_inputs[:, unique_bytes] = np.add.reduceat(
        d_input_proj.reshape(_N_GATES, windows.size, -1).take(sort_order, 1),
        starts,
        axis=1,
    )
    return d_inputs, d_recurrent, d_outputs
