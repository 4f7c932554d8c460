"""A byte-level bidirectional GRU, with gradients computed by backpropagation through time.

The gates use hard sigmoid and the candidate state uses softsign, which are much cheaper than sigmoid and tanh.
Both directions are computed in the same vectorized operations, along an axis of length two.
"""

from __future__ import annotations

import numpy as np

from holdfast.llm.arrays import scatter_add_rows
from holdfast.llm.learning import Weights, softmax

PAD = 256
_N_SYMBOLS = PAD + 1


def init_weights(hidden_size: int, n_classes: int, rng: np.random.Generator) -> Weights:
    """Initialize the weights, with the gates biased to start partly open.

    ``input`` and ``recurrent`` stack the update gate, the reset gate and the candidate state along the first axis.
    """
    weights = {
        "input": rng.normal(0, 0.1, (3, 2 * _N_SYMBOLS, hidden_size))
        + np.array([0.3, 0.7, 0])[:, None, None],
        "recurrent": rng.normal(
            0, 0.3 / hidden_size**0.5, (3, 2, hidden_size, hidden_size)
        ),
        "output": rng.normal(0, 1 / hidden_size**0.5, (2, n_classes, hidden_size)),
        "bias": np.zeros((n_classes, 1)),
    }
    return {name: value.astype(np.float32) for name, value in weights.items()}


def _bidirectional_inputs(symbols: np.ndarray) -> np.ndarray:
    """Return indices into the ``input`` embedding table, with shape (step, direction, sequence)."""
    return np.stack([symbols, symbols[::-1] + _N_SYMBOLS], axis=1, dtype=np.intp)


def _forward(
    weights: Weights, inputs: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Return hidden states with shape (step, direction, sequence, unit), starting with the zero initial state.

    If ``cache`` is given, each step's activations are appended to it for the backward pass.
    """
    states = np.empty(
        (len(inputs) + 1, *inputs.shape[1:], weights["input"].shape[-1]),
        weights["input"].dtype,
    )
    states[0] = 0
    for input_ids, state, next_state in zip(inputs, states, states[1:], strict=False):
        input_proj = weights["input"].take(input_ids, axis=1)
        hidden_proj = state @ weights["recurrent"]
        gates, candidate = input_proj[:2], input_proj[2]
        gates += hidden_proj[:2]
        gates.clip(0, 1, out=gates)
        candidate += gates[1] * hidden_proj[2]
        candidate /= np.abs(candidate) + 1
        np.subtract(candidate, state, out=next_state)
        next_state *= gates[0]
        next_state += state
        if cache is not None:
            cache.append((gates, candidate, hidden_proj[2]))
    return states


def _output_probabilities(weights: Weights, states: np.ndarray) -> np.ndarray:
    logits = weights["output"] @ states[1:].swapaxes(2, 3)
    return softmax(logits[:, 0] + logits[::-1, 1] + weights["bias"], axis=1)


def predict_positions(weights: Weights, symbols: np.ndarray) -> np.ndarray:
    """Return class probabilities with shape (position, class, sequence).

    ``symbols`` holds byte values or ``PAD`` and has shape (position, sequence).
    """
    return _output_probabilities(
        weights, _forward(weights, _bidirectional_inputs(symbols))
    )


def gradients(weights: Weights, symbols: np.ndarray, labels: np.ndarray) -> Weights:
    """Compute gradients of the mean cross-entropy over non-padding positions, given one label per sequence."""
    inputs = _bidirectional_inputs(symbols)
    cache = []
    valid_mask = (symbols != PAD)[:, None]
    states = _forward(weights, inputs, cache)
    d_logits = _output_probabilities(weights, states)
    d_logits[:, labels, np.arange(len(labels))] -= 1
    d_logits *= valid_mask / valid_mask.sum()
    d_logits_by_direction = np.stack([d_logits, d_logits[::-1]], axis=1)
    d_state_from_output = d_logits_by_direction.swapaxes(2, 3) @ weights["output"]

    d_input_proj = np.empty((3, *d_state_from_output.shape), d_logits.dtype)
    d_recurrent = np.zeros_like(weights["recurrent"])
    d_state = np.zeros_like(states[0])
    for step in reversed(range(len(inputs))):
        (gates, candidate, hidden_proj), state, d_step = (
            cache[step],
            states[step],
            d_input_proj[:, step],
        )
        d_state += d_state_from_output[step]
        d_step[2] = d_state * gates[0] * (1 - np.abs(candidate)) ** 2
        d_step[0], d_step[1] = d_state * (candidate - state), d_step[2] * hidden_proj
        d_step[:2] *= (gates > 0) & (gates < 1)
        d_hidden_proj = d_step.copy()
        d_hidden_proj[2] *= gates[1]
        d_recurrent += state.swapaxes(1, 2) @ d_hidden_proj
        d_state = d_state * (1 - gates[0]) + (
            d_hidden_proj @ weights["recurrent"].swapaxes(2, 3)
        ).sum(axis=0)
    return {
        "input": np.stack(
            [
                scatter_add_rows(
                    grad.reshape(inputs.size, -1), inputs.ravel(), 2 * _N_SYMBOLS
                )
                for grad in d_input_proj
            ]
        ),
        "recurrent": d_recurrent,
        "output": (d_logits_by_direction @ states[1:]).sum(axis=0),
        "bias": d_logits.sum(axis=(0, 2))[:, None],
    }
