"""Gradient checking with finite differences."""

from collections.abc import Callable

import numpy as np
import pytest

from holdfast.llm.learning import Weights


def assert_gradients_match_numerical(
    gradients: Weights, loss_fn: Callable[[], float], weights: Weights
) -> None:
    """Check ``gradients`` against central differences in random directions. ``loss_fn`` must read ``weights``."""
    assert gradients.keys() == weights.keys()
    for name, original in list(weights.items()):
        for direction in np.random.default_rng(0).normal(size=(3, *original.shape)):
            losses = []
            for step in (1e-6, -1e-6, 0):
                weights[name] = original + step * direction
                losses.append(loss_fn())
            assert (gradients[name] * direction).sum() == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, rel=1e-4
            ), name
