"""Tests for drift, reason codes, offer targeting and changeovers, using cases small enough to verify by hand."""

import math

import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from holdfast import Field, SettingsError, TableSpec
from holdfast.models.classifiers import LinearClassifier, NumericTerm
from holdfast.models.reasons import top_reason_codes
from holdfast.operators.drift import feature_drift
from holdfast.operators.lookup import CategoryLookup
from holdfast.operators.targeting import select_profitable_targets
from holdfast.plans import scoring

SMALL_SPEC = TableSpec(
    fields=(
        Field("customer_id"),
        Field("age", "double"),
        Field("plan"),
        Field("customer_status"),
    ),
    numeric=("age",),
    categorical=("plan",),
    banned=("customer_id",),
)


def create_customers_df(spark, *rows):
    rows_with_ids = [(f"c{i}", *row) for i, row in enumerate(rows)]
    return spark.createDataFrame(
        rows_with_ids, "customer_id string, age double, plan string"
    )


def test_drift_is_null_when_current_data_is_empty(spark):
    drift_df = feature_drift(
        create_customers_df(spark, (1.0, "a")), create_customers_df(spark), SMALL_SPEC
    )
    assert sorted(drift_df.collect()) == [
        ("age", 1, 0, None, None),
        ("plan", 1, 0, None, None),
    ]


def test_reason_code_contributions_are_relative_to_peer_mean(spark):
    weights = CategoryLookup.of_rows("double", [("plan", "risky", 2.0)])
    model = LinearClassifier(5.0, [NumericTerm("age", 100.0, 10.0, 1.0)], weights)
    peers_df = create_customers_df(
        spark, (70.0, "risky"), (50.0, "risky"), (40.0, "unseen"), (0.0, "unseen")
    )
    assert sorted(
        top_reason_codes(model, peers_df, peers_df, SMALL_SPEC, 3).collect()
    ) == [
        ("c0", 1, "age", None, 70.0, 3.0),
        ("c0", 2, "plan", "risky", None, 1.0),
        ("c1", 1, "age", None, 50.0, 1.0),
        ("c1", 2, "plan", "risky", None, 1.0),
    ]
    assert top_reason_codes(model, peers_df, peers_df, SMALL_SPEC, 1).count() == 2


def test_higher_customer_value_lowers_break_even_probability(spark):
    rows = [
        ("large", 0.1, 400.0),
        ("even", 0.25, 100.0),
        ("free", 1.0, 0.0),
        ("credit", 1.0, -900.0),
    ]
    scored_df = spark.createDataFrame(
        rows, "id string, churn_probability double, worth double"
    )
    targets_df = select_profitable_targets(
        scored_df.withColumn("will_churn", F.lit(False)), "id", F.col("worth"), 25
    )
    assert targets_df.collect() == [("large", 0.1, 0.0625, 15.0, False)]


@pytest.mark.parametrize(
    ("job", "options"),
    [
        (scoring.value_target_list, {"save_rate": 1.5}),
        (scoring.value_target_list, {"offer_cost": 0}),
        (scoring.budget_target_list, {"share": 10}),
        (scoring.score_reasons, {"n_reasons": 0}),
    ],
)
def test_rejects_invalid_job_options(spark, tiny_data, job, options):
    with pytest.raises(SettingsError):
        job(spark, tiny_data, **options)
