"""Test evaluation metrics against hand-computed examples and invariants that hold for any scores."""

import pytest
from pyspark.sql import functions as F

from holdfast import Costs
from holdfast.functions.metrics import ContactMetrics
from holdfast.operators import ranking, thresholds
from holdfast.operators.scores import calibration_curve

GROUP_COLUMNS = ["model"]


def create_scores_df(spark, positive_scores, negative_scores):
    rows = [
        ("m", label, float(score), False)
        for label, scores in enumerate((negative_scores, positive_scores))
        for score in scores
    ]
    return spark.createDataFrame(
        rows, "model string, label int, score double, rule_flag boolean"
    )


def test_reported_rates_use_half_up_rounding(spark):
    rows = [(32, 1, 1, 1), (20000, 3, 3, 3)]
    counts_df = spark.createDataFrame(
        rows, "n_rows int, n_positive int, contacted int, caught int"
    )
    assert counts_df.select(*ContactMetrics.of().report("flagged_share")).collect() == [
        (0.0313,),
        (0.0002,),
    ]


def test_tied_scores_get_half_credit_and_share_a_threshold(spark):
    (metrics,) = ranking.ranking_metrics(
        create_scores_df(spark, [0.9, 0.8, 0.2], [0.8, 0.3, 0.1]), GROUP_COLUMNS
    ).collect()
    assert metrics.roc_auc == pytest.approx(6.5 / 9)
    assert metrics.pr_auc == pytest.approx((1 + 2 / 3 + 3 / 5) / 3)
    assert metrics.brier == pytest.approx(1.43 / 6)


def test_roc_auc_equals_fraction_of_concordant_pairs(spark):
    positive_scores = [n * 37 % 101 / 100 for n in range(150)]
    negative_scores = [n * 13 % 83 / 100 for n in range(400)]
    n_concordant = sum(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    )
    scores_df = create_scores_df(spark, positive_scores, negative_scores)
    for df in (scores_df, scores_df.withColumn("score", F.pow("score", 3))):
        assert ranking.ranking_metrics(df, []).first().roc_auc == pytest.approx(
            n_concordant / (150 * 400)
        )


def test_score_equal_to_threshold_is_flagged(spark):
    curve_df = thresholds.cost_curve(
        create_scores_df(spark, [], [k / 100 for k in range(101)]),
        GROUP_COLUMNS,
        Costs(),
    )
    assert dict(curve_df.select("step", "contacted").collect()) == {
        k: 101 - k for k in range(1, 100)
    }


def test_cost_tie_selects_lowest_threshold(spark):
    curve_df = thresholds.cost_curve(
        create_scores_df(spark, [0.6, 0.9], [0.1, 0.29]), GROUP_COLUMNS, Costs()
    )
    assert thresholds.find_optimal_threshold(curve_df, GROUP_COLUMNS).collect() == [
        ("m", 0.3, 2, 0, 2.0, 31)
    ]


def test_cost_tie_tolerates_floating_point_error(spark):
    curve_df = thresholds.cost_curve(
        create_scores_df(spark, [0.5], [0.5, 0.5]), GROUP_COLUMNS, Costs(0.1, 0.3)
    )
    assert thresholds.find_optimal_threshold(curve_df, GROUP_COLUMNS).select(
        "threshold", "n_tied"
    ).collect() == [(0.01, 99)]


@pytest.mark.parametrize(("lowest", "stable"), [(10, False), (11, True)])
def test_threshold_is_unstable_when_deviation_equals_limit(spark, lowest, stable):
    steps = [lowest, 10, 10, 25, 40, 40, 40]
    sensitivity_df = spark.createDataFrame(
        [(step / 100,) for step in steps], "optimal_threshold double"
    )
    assert thresholds.threshold_stability(sensitivity_df, []).first().stable is stable


def test_budget_gains_prorates_ties_at_cutoff(spark):
    gains_df = ranking.budget_gains(
        create_scores_df(spark, [0.9, 0.5], [0.5, 0.5, 0.5, 0.1]),
        GROUP_COLUMNS,
        n_budgets=3,
    )
    assert sorted(gains_df.drop(*GROUP_COLUMNS).collect()) == [
        pytest.approx((1 / 3, 0.5, 2, 1.25, 0.625, 0.625, 1.875)),
        pytest.approx((2 / 3, 0.5, 4, 1.75, 0.4375, 0.875, 1.3125)),
        pytest.approx((1.0, 0.1, 6, 2.0, 1 / 3, 1.0, 1.0)),
    ]


def test_calibration_curve_assigns_boundary_scores_to_upper_bin(spark):
    curve_df = calibration_curve(
        create_scores_df(spark, [0.3, 1.0], [0.3, 0.0]), GROUP_COLUMNS
    ).drop(*GROUP_COLUMNS)
    assert sorted(curve_df.collect()) == [
        pytest.approx(expected_bin)
        for expected_bin in [
            (0.0, 1, 0.0, 0.0, 0.1),
            (0.3, 2, 0.3, 0.5, 0.1),
            (0.9, 1, 1.0, 1.0, 0.1),
        ]
    ]


def test_each_fold_is_evaluated_with_threshold_from_other_folds(spark):
    high_scores_df = create_scores_df(spark, [0.8], [0.6])
    low_scores_df = create_scores_df(spark, [0.3], [0.1])
    folds_df = high_scores_df.withColumn("fold", F.lit(1)).union(
        low_scores_df.withColumn("fold", F.lit(2))
    )
    (result,) = thresholds.cross_validated_saving(
        folds_df, GROUP_COLUMNS, "fold", Costs()
    ).collect()
    # All rows in fold 1 are flagged and none in fold 2, so the per-row savings are 7, -1, 0 and 0.
    assert result[1:] == (
        4,
        3.0,
        10.0,
        16.0,
        6.0,
        pytest.approx((4 * 41 / 3) ** 0.5),
        False,
    )
