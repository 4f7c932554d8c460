"""Linear-chain conditional random field (CRF) with forward-backward gradients and Viterbi decoding."""

from __future__ import annotations

import numpy as np

from holdfast.llm.learning import Adam, Weights


def _normalise(values: np.ndarray, axis: int | tuple[int, ...] = -1) -> np.ndarray:
    return values / values.sum(axis, keepdims=True)


def crf_gradients(
    weights: Weights, features: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute gradients of the mean per-step negative log-likelihood: expected minus observed feature counts.

    ``labels`` is indexed by (step, sequence), and ``features`` by (step, sequence, feature).
    """
    scores = features @ weights["emission"]
    emissions = np.exp(scores - scores.max(axis=-1, keepdims=True))
    transitions = np.exp(weights["transition"])
    forward = _normalise(emissions)
    backward = np.ones_like(emissions)
    for step in range(1, len(labels)):
        forward[step] = _normalise(forward[step - 1] @ transitions * emissions[step])
        backward[-step - 1] = _normalise(
            (backward[-step] * emissions[-step]) @ transitions.T
        )
    observed = np.eye(len(transitions))[labels]
    pair_marginals = _normalise(
        forward[:-1, ..., None] * transitions * (emissions * backward)[1:, :, None],
        (-1, -2),
    )
    residuals = _normalise(forward * backward) - observed
    return {
        "emission": np.tensordot(features, residuals, ((0, 1), (0, 1))) / labels.size,
        "transition": (
            pair_marginals - observed[:-1, ..., None] * observed[1:, :, None]
        ).sum(axis=(0, 1))
        / labels.size,
    }


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    n_labels: int,
    steps: int = 120,
    l2_penalty: float = 1e-4,
) -> Weights:
    """Fit a CRF to equal-length sequences by maximum likelihood with L2 regularisation."""
    weights = {
        "emission": np.zeros((features.shape[-1], n_labels)),
        "transition": np.zeros((n_labels, n_labels)),
    }
    optimizer = Adam(weights)
    for step in range(steps):
        gradients = crf_gradients(weights, features, labels)
        optimizer.step(
            {name: gradients[name] + l2_penalty * weights[name] for name in weights},
            0.3 * (1 - step / steps),
        )
    return weights


def viterbi(
    scores: np.ndarray, transition: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Decode the most likely labels for each sequence in the ragged array ``scores``. Ties go to the lowest label.

    Sequences are decoded as one batch, longest first, so the loop runs once per step of the longest sequence.
    """
    lengths = np.diff(offsets)
    starts = offsets[np.argsort(-lengths, kind="stable")]
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    best_scores = scores.copy()
    backpointers = np.zeros(scores.shape, np.int8)
    for step in range(1, len(active_counts)):
        positions = starts[: active_counts[step]] + step
        path_scores = best_scores[positions - 1, :, None] + transition
        backpointers[positions] = path_scores.argmax(axis=1)
        best_scores[positions] += path_scores.max(axis=1)
    labels = best_scores.argmax(axis=1)
    for step in range(len(active_counts) - 1, 0, -1):
        positions = starts[: active_counts[step]] + step
        labels[positions - 1] = backpointers[positions, labels[positions]]
    return labels
