"""A log-bilinear language model with a two-token context, trained by noise-contrastive estimation (NCE).

Follows Mnih and Teh, "A fast and simple algorithm for training neural probabilistic language models" (2012).
Each context embedding is multiplied by a position-specific matrix, and the two results are summed to give a
predicted embedding. A token's logit is the sum of its prior log-probability, its bias and the dot product of
its target embedding with the predicted embedding.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from holdfast.llm.arrays import scatter_add_rows
from holdfast.llm.learning import Weights, sigmoid

_ROWS_PER_PRODUCT = 256


def init_weights(
    vocab_size: int, embedding_dim: int, rng: np.random.Generator
) -> Weights:
    """Create the initial weights. The last row of ``context`` is the embedding for start-of-text padding."""
    weights = {
        "context": rng.normal(0, 0.1, (vocab_size + 1, embedding_dim)),
        "position": np.stack([np.eye(embedding_dim)] * 2),
        "target": rng.normal(0, 0.1, (vocab_size, embedding_dim)),
        "bias": np.zeros(vocab_size),
    }
    return {name: value.astype(np.float32) for name, value in weights.items()}


def _predict_embeddings(projected: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    return projected[0].take(contexts[0], axis=0) + projected[1].take(
        contexts[1], axis=0
    )


def contrastive_gradients(
    weights: Weights, contexts: np.ndarray, targets: np.ndarray, noise: np.ndarray
) -> Weights:
    """Compute gradients of the mean NCE loss. ``noise`` holds one row of samples from the prior per target.

    The prior cancels out of the data-versus-noise log odds, and no sum over the vocabulary is needed.
    """
    vocab_size = len(weights["bias"])
    candidates = np.column_stack([targets, noise])
    predicted = _predict_embeddings(weights["context"] @ weights["position"], contexts)
    embeddings = weights["target"].take(candidates, axis=0)
    biases = weights["bias"] - float(np.log(noise.shape[1]))
    d_logits = sigmoid(
        np.einsum("ij,ikj->ik", predicted, embeddings) + biases[candidates]
    )
    d_logits[:, 0] -= 1

    d_predicted = np.einsum("ik,ikj->ij", d_logits, embeddings)
    d_projected = np.stack(
        [
            scatter_add_rows(d_predicted, token_ids, vocab_size + 1)
            for token_ids in contexts
        ]
    )
    d_embeddings = np.einsum("ik,ij->ikj", d_logits, predicted).reshape(
        candidates.size, -1
    )
    gradient_sums = {
        "context": (d_projected @ weights["position"].swapaxes(1, 2)).sum(axis=0),
        "position": weights["context"].T @ d_projected,
        "target": scatter_add_rows(d_embeddings, candidates.ravel(), vocab_size),
        "bias": np.bincount(candidates.ravel(), d_logits.ravel(), vocab_size),
    }
    return {name: value / len(targets) for name, value in gradient_sums.items()}


@dataclass(frozen=True)
class NormalisedModel:
    """Trained weights with the exact normalising constant for every context, so that probabilities sum to one."""

    projected: np.ndarray
    target: np.ndarray
    offset: np.ndarray
    log_normaliser: np.ndarray

    @classmethod
    def of(cls, weights: Weights, prior: np.ndarray) -> NormalisedModel:
        """Precompute the normalisers as a matrix product, since unnormalised probabilities factor by context position."""
        projected = weights["context"] @ weights["position"]
        offset = weights["bias"] + np.log(prior)
        target = weights["target"].T.astype(np.float64)
        prev_token_factors = np.exp(projected[1] @ target + offset).T
        batches = np.array_split(
            projected[0], -(-len(projected[0]) // _ROWS_PER_PRODUCT)
        )
        log_normalisers = [
            np.log(np.exp(batch @ target) @ prev_token_factors).astype(np.float32)
            for batch in batches
        ]
        return cls(
            projected, weights["target"], offset, np.concatenate(log_normalisers)
        )

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        scores = np.einsum(
            "ij,ij->i",
            _predict_embeddings(self.projected, contexts),
            self.target.take(targets, axis=0),
        )
        return (
            scores
            + self.offset[targets]
            - self.log_normaliser[contexts[0], contexts[1]]
        )
