"""Tests for the large-table learners: parity with MLlib and brute force, and number of passes over the data."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from holdfast import SUBSCRIBERS, Settings, Split
from holdfast.models import trees
from holdfast.models.registry import publish
from holdfast.operators.sampling import with_folds

SPEC = replace(
    SUBSCRIBERS,
    numeric=("age", "monthly_charge"),
    categorical=("gender", "contract", "state"),
)
SETTINGS = Settings(SPEC, split=Split(folds=3))


@pytest.fixture(scope="module")
def customers() -> pd.DataFrame:
    # Synthetic customer data. One state appears in only a single row.
    rng, n_rows = np.random.default_rng(0), 3000
    pdf = pd.DataFrame(
        {
            "customer_id": [f"c{i}" for i in range(n_rows)],
            "age": rng.integers(18, 40, n_rows).astype(float),
            "monthly_charge": rng.gamma(4, 15, n_rows),
            "gender": rng.choice(["Male", "Female"], n_rows),
            "contract": rng.choice(["Month-to-Month", "One Year", "Two Year"], n_rows),
            "state": ["alone", *rng.choice(list("bcdef"), n_rows - 1).tolist()],
        }
    )
    margin = (
        3 * (pdf.contract == "Month-to-Month") + pdf.monthly_charge / 40 - pdf.age / 8
    )
    return pdf.assign(label=(rng.logistic(size=n_rows) < margin).astype("int32"))


def test_pack_unpack_preserves_high_cardinality_one_hot_features():
    codes = np.arange(-1, 600)
    numeric_values = np.linspace(0, 3, 601)
    bins = trees.Bins([None, 600, 2], [[1.0, 2.0], [], []])
    matrix = bins.unpack(bins.pack([numeric_values, codes, codes % 2]), range(603))
    assert np.array_equal(
        matrix[0], (numeric_values > 1).astype(int) + (numeric_values > 2)
    )
    assert np.array_equal(matrix[1:601], codes == np.arange(600)[:, None])
    assert np.array_equal(matrix[601:], [codes % 2 == 0, codes % 2 == 1])


@pytest.fixture(scope="module")
def subscribers(customers) -> pa.Table:
    status = np.where(
        customers.index % 10 == 9,
        "Joined",
        np.where(customers.label, "Churned", "Stayed"),
    )
    defaults = {
        field.name: field.fill if field.default is None else field.default
        for field in SPEC.fields
    }
    pdf = pd.DataFrame(
        defaults
        | dict(customers)
        | {"customer_status": status, "age": customers.age.astype("int32")}
    )
    return pa.Table.from_pandas(pdf[list(SPEC.columns)])


def generate_random_trees(bins: trees.Bins, depths) -> list[tuple]:
    """Generate a random ``(slot, cut, leaf values)`` tree for each depth, with about 10% of nodes left unsplit."""
    rng, random_trees = np.random.default_rng(1), []
    for depth in depths:
        slot = rng.integers(len(bins.sizes), size=2**depth, dtype=np.int32)
        cut = np.where(
            rng.random(2**depth) < 0.1,
            trees.NO_SPLIT,
            rng.integers(bins.sizes[slot] - 1),
        )
        random_trees.append((slot, cut.astype(np.uint8), rng.random(2**depth)))
    return random_trees


def leaves(matrix: np.ndarray, slot: np.ndarray, cut: np.ndarray) -> np.ndarray:
    node = np.ones(matrix.shape[1], int)
    while node[0] < len(slot):
        node = 2 * node + (matrix[slot[node], np.arange(len(node))] > cut[node])
    return node - len(slot)


def count_tested_splits(monkeypatch) -> list:
    calls, original_packbits = [], np.packbits
    monkeypatch.setattr(
        np, "packbits", lambda mask: calls.append(1) or original_packbits(mask)
    )
    return calls


def test_scoring_evaluates_shared_splits_once_and_matches_naive_traversal(monkeypatch):
    rng = np.random.default_rng(0)
    bins = trees.Bins([None, 5], [np.arange(7), []])
    inputs = [rng.uniform(-1, 7, 1003), rng.integers(-1, 5, 1003)]
    forest = generate_random_trees(bins, [*range(13)] * 3)
    matrix = bins.unpack(bins.pack(inputs), range(6))
    split_evaluations = count_tested_splits(monkeypatch)
    margins = trees.Ensemble(bins, forest, np.zeros(6), boosted=False).margins(inputs)
    assert 0 < len(split_evaluations) <= bins.sizes.sum()
    assert np.array_equal(
        margins,
        sum(
            leaf_values[leaves(matrix, slot, cut)] for slot, cut, leaf_values in forest
        ),
    )
