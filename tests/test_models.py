"""Tests for the learners against brute-force results, and for model persistence."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Estimator

from holdfast import SUBSCRIBERS, Costs, Settings
from holdfast.jobs import JOBS
from holdfast.models.bundle import ModelBundle
from holdfast.models.classifiers import (
    CalibratedClassifier,
    LinearClassifier,
    NumericTerm,
)
from holdfast.operators.cleaning import training_frame
from holdfast.operators.sampling import with_folds
from holdfast.sources.folder import ResultStore
from holdfast.sources.tables import read_table


def compute_balanced_weights(labels: pd.Series) -> np.ndarray:
    return (len(labels) / (2 * labels.map(labels.value_counts()))).to_numpy()


RANDOM_FOREST_PARAMS = {
    "maxDepth": 12,
    "featureSubsetStrategy": "sqrt",
    "bootstrap": True,
}
GBT_PARAMS = {"lossType": "logistic", "weightCol": None}


@pytest.mark.parametrize(
    ("name", "promised"),
    {
        "decision_tree": {"maxDepth": 6, "weightCol": "weight"},
        "random_forest": RANDOM_FOREST_PARAMS | {"numTrees": 100, "weightCol": None},
        "random_forest_balanced": RANDOM_FOREST_PARAMS
        | {"numTrees": 400, "weightCol": "weight"},
        "gradient_boosting": GBT_PARAMS
        | {"maxIter": 100, "maxDepth": 3, "stepSize": 0.1, "subsamplingRate": 1},
        "subsampled_boosting": GBT_PARAMS
        | {
            "maxIter": 400,
            "maxDepth": 5,
            "stepSize": 0.05,
            "subsamplingRate": 0.9,
            "featureSubsetStrategy": "0.9",
        },
    }.items(),
)
def test_tree_jobs_use_expected_hyperparameters(
    spark, tiny_data, monkeypatch, name, promised
):
    captured_params, original_fit = {}, Estimator.fit

    def fit_small_model(estimator, df):
        captured_params.update(
            {param.name: value for param, value in estimator.extractParamMap().items()}
        )
        overrides = {"numTrees": 10, "maxIter": 3, "maxDepth": 1}
        return original_fit(
            estimator,
            df,
            {
                estimator.getParam(k): v
                for k, v in overrides.items()
                if estimator.hasParam(k)
            },
        )

    monkeypatch.setattr(Estimator, "fit", fit_small_model)
    pdf = JOBS[name](spark, tiny_data).toPandas()
    assert {
        param_name: captured_params.get(param_name) for param_name in promised
    } == promised
    mean = np.average(
        pdf.churn_probability,
        weights=compute_balanced_weights(pdf.label) if promised["weightCol"] else None,
    )
    assert mean == pytest.approx(
        0.5 if promised["weightCol"] else pdf.label.mean(), abs=0.05
    )


def test_calibration_interpolates_between_knots_and_clamps_out_of_range(spark):
    identity = LinearClassifier(0.0, [NumericTerm("x", 0.0, 1.0, 1.0)])
    model = CalibratedClassifier(
        [(identity, [(-1.0, 0.2), (1.0, 0.4), (2.0, 1.0)]), (identity, [(5.0, 0.0)])]
    )
    expected = {
        -9.0: 0.1,
        -1.0: 0.1,
        0.0: 0.15,
        1.0: 0.2,
        1.5: 0.35,
        2.0: 0.5,
        9.0: 0.5,
    }
    margins_df = spark.createDataFrame([(x,) for x in expected], "x double")
    assert dict(model.predict(margins_df).collect()) == pytest.approx(expected)
    assert dict(
        CalibratedClassifier([]).predict(margins_df).collect()
    ) == dict.fromkeys(expected)


def test_loads_latest_complete_version_with_its_settings(spark, tmp_path):
    store = ResultStore(spark, str(tmp_path))
    settings = Settings(replace(SUBSCRIBERS, numeric=("age",)), Costs(2, 9))
    for name in ("first", "second", "unfinished"):
        ModelBundle(name, 0.13, LinearClassifier(0.5), settings).save(store)
    max(tmp_path.glob("*/card/_SUCCESS")).unlink()
    loaded = ModelBundle.load(store)
    assert (loaded.name, loaded.threshold, loaded.settings) == (
        "second",
        0.13,
        settings,
    )
