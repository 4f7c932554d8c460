"""Build retention target lists and business metrics from model predictions.

Prediction rows have ``churn_probability``, ``will_churn`` and ``rule_baseline_would_flag``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.errors import SettingsError
from holdfast.functions.expressions import typed_literal
from holdfast.functions.metrics import ContactMetrics, class_count_aggs, flag_count_aggs
from holdfast.operators.ordered import take_top_n
from holdfast.operators.sampling import sample_size
from holdfast.session import reliable_checkpoint
from holdfast.settings import Costs


def disagrees_with_rule() -> Column:
    """Flag rows where the model and the baseline rule disagree, the only rows where the model can add value."""
    return F.col("will_churn") != F.col("rule_baseline_would_flag")


def select_within_budget(
    predictions: DataFrame, key: str, fraction: float
) -> DataFrame:
    """Select the highest-risk ``fraction`` of customers, rounded up, with ``contact_rank``. Break ties by key."""
    if not 0 <= fraction <= 1:
        raise SettingsError(f"the budget is a share between 0 and 1, not {fraction}")
    risk_scores = reliable_checkpoint(predictions.select(key, "churn_probability"))
    n_rows = risk_scores.count()
    sort_key = F.struct((-F.col("churn_probability")).alias("safety"), key)
    return take_top_n(
        risk_scores, sort_key, sample_size(n_rows, fraction), "contact_rank", n_rows
    )


def select_profitable_targets(
    predictions: DataFrame, key: str, value_saved: Column, offer_cost: float
) -> DataFrame:
    """Select customers with a positive expected gain, assuming an offer to a churner saves ``value_saved``.

    A global threshold assumes that all customers have the same value. Here each customer gets their own
    ``break_even`` probability; ``will_churn`` shows the decision at the global threshold.
    """
    if not offer_cost > 0:
        raise SettingsError(f"an offer must cost more than nothing, not {offer_cost}")
    expected_gain = F.col("churn_probability") * value_saved - offer_cost
    return predictions.filter(expected_gain > 0).select(
        key,
        "churn_probability",
        (offer_cost / value_saved).alias("break_even"),
        expected_gain.alias("expected_gain"),
        "will_churn",
    )


def compare_decisions(
    predictions: DataFrame,
    group_cols: Sequence[str],
    previous_score_col: str,
    previous_threshold: float,
) -> DataFrame:
    """Compare each group's decisions with those of a previous model, whose probability is in ``previous_score_col``."""
    was_flagged = F.col(previous_score_col) >= previous_threshold
    is_flagged = F.col("will_churn")
    score_delta = F.col("churn_probability") - F.col(previous_score_col)
    return predictions.groupBy(*group_cols).agg(
        F.count("*").alias("customers"),
        F.count_if(was_flagged & is_flagged).alias("still_flagged"),
        F.count_if(~was_flagged & is_flagged).alias("newly_flagged"),
        F.count_if(was_flagged & ~is_flagged).alias("no_longer_flagged"),
        F.avg(score_delta).alias("mean_shift"),
        F.max(F.abs(score_delta)).alias("largest_shift"),
    )


def revenue_at_risk(
    predictions: DataFrame,
    group_cols: Sequence[str],
    charge_col: str = "monthly_charge",
) -> DataFrame:
    """Aggregate monthly revenue per group: in total, for flagged customers, and weighted by churn probability."""
    return predictions.groupBy(*group_cols).agg(
        F.count("*").alias("customers"),
        F.count_if("will_churn").alias("flagged"),
        F.sum(charge_col).alias("monthly_revenue"),
        F.sum(F.when(F.col("will_churn"), F.col(charge_col)).otherwise(0.0)).alias(
            "flagged_revenue"
        ),
        F.sum(F.col("churn_probability") * F.col(charge_col)).alias("expected_loss"),
    )


def evaluate_decision_costs(
    predictions: DataFrame, outcomes: DataFrame, key: str, costs: Costs
) -> DataFrame:
    """Compute the cost of the model's and the rule's decisions, given one ``label`` per resolved ``key``."""
    is_resolved = F.isnotnull("label")
    strategies = (
        F.struct(
            F.lit(name).alias("strategy"),
            *flag_count_aggs(F.col(flag_col) & is_resolved),
        )
        for name, flag_col in (
            ("model", "will_churn"),
            ("rule", "rule_baseline_would_flag"),
        )
    )
    metrics = ContactMetrics.of()
    return (
        predictions.join(outcomes.select(key, "label"), key, "left")
        .agg(
            F.array(*strategies).alias("strategies"),
            *class_count_aggs(),
            F.count_if(is_resolved).alias("n_resolved"),
        )
        .select("*", F.inline("strategies"))
        .select(
            "strategy",
            "n_resolved",
            F.expr("n_rows - n_resolved AS n_pending"),
            "contacted",
            metrics.missed.alias("missed"),
            metrics.cost(costs).alias("expected_cost"),
            *metrics.report("recall", "precision"),
        )
    )


def apply_scenarios(scenarios: DataFrame, defaults_df: DataFrame) -> DataFrame:
    """Fill nulls and missing columns in each scenario from the single row of ``defaults_df``."""
    defaults = typed_literal(defaults_df.first().asDict(), defaults_df.schema)
    override_cols = set(scenarios.columns)
    return scenarios.withColumns(
        {
            name: (
                F.coalesce(name, defaults[name])
                if name in override_cols
                else defaults[name]
            )
            for name in defaults_df.columns
        }
    )
