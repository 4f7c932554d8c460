"""Vectorized batch scoring for calibrated scorecards.

Each category is looked up once for all ensemble members. The arithmetic matches the SQL in ``classifiers``,
including the order of operations, so both produce bit-identical results.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Scorecard(NamedTuple):
    """A scorecard with ``(feature, center, spread, weight)`` numeric terms and ``(margin, probability)`` knots."""

    intercept: float
    numeric: Sequence[tuple[str, float, float, float]]
    weights: Mapping[str, Mapping[str, float]]
    knots: Sequence[tuple[float, float]]

    def probabilities(
        self,
        numeric_values: Mapping[str, np.ndarray],
        encoded: Mapping[str, tuple],
        n_rows: int,
    ) -> np.ndarray:
        margin = np.full(n_rows, self.intercept, float)
        for name, center, scale, weight in self.numeric:
            margin += weight * (numeric_values[name] - center) / scale
        for name, weights in sorted(self.weights.items()):
            categories, codes = encoded[name]
            margin += np.array(
                [*(weights.get(category, 0.0) for category in categories), 0.0]
            ).take(codes)
        x, y = np.array([*self.knots, self.knots[-1]], float).T
        segment_idx = np.searchsorted(x[1:-1], margin, side="right")
        x0 = x[segment_idx]
        y0 = y[segment_idx]
        x1 = x[segment_idx + 1]
        y1 = y[segment_idx + 1]
        return np.select(
            [margin <= x0, margin < x1],
            [y0, y0 + (y1 - y0) * ((margin - x0) / (x1 - x0))],
            y1,
        )


def required_features(scorecards: Sequence[Scorecard]) -> tuple[list[str], list[str]]:
    """Return the numeric and categorical feature names used by any of ``scorecards``."""
    numeric = {name for scorecard in scorecards for name, *_ in scorecard.numeric}
    return sorted(numeric), sorted(
        {name for scorecard in scorecards for name in scorecard.weights}
    )


def mean_probability(scorecards: Sequence[Scorecard], batch: pa.Table) -> pa.Array:
    """Return each row's mean calibrated probability across ``scorecards``, or null if a numeric feature is null."""
    (numeric, categorical), null_mask, numeric_values, encoded = (
        required_features(scorecards),
        np.zeros(len(batch), bool),
        {},
        {},
    )
    for name in numeric:
        numeric_values[name] = batch[name].to_numpy()
        null_mask |= batch[name].is_null().to_numpy()
    for name in categorical:
        categories = sorted(
            {
                category
                for scorecard in scorecards
                for category in scorecard.weights.get(name, ())
            }
        )
        codes = pc.index_in(
            batch[name], pa.array(categories, batch[name].type)
        ).fill_null(len(categories))
        encoded[name] = categories, codes.to_numpy().astype(np.intp)
    with np.errstate(all="ignore"):
        total = sum(
            scorecard.probabilities(numeric_values, encoded, len(batch))
            for scorecard in scorecards
        )
    return pa.array(total / len(scorecards), mask=null_mask)
