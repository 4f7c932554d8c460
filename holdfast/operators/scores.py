"""Score validation and evaluation metrics that need only simple aggregations.

The evaluation operators take *scored rows*: a 0/1 ``label``, a ``score`` in [0, 1] and a boolean
``rule_flag`` holding the baseline rule's prediction. Metrics are grouped by ``group_cols``, so one
query plan can evaluate any number of models or segments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.metrics import ContactMetrics, class_count_aggs, flag_count_aggs
from holdfast.functions.numbers import safe_divide
from holdfast.functions.rules import month_to_month
from holdfast.operators.cleaning import ValidationResult, select_labelled
from holdfast.spec import SUBSCRIBERS, TableSpec

MODEL_KEYS = ("model_name",)


def split_valid_scores(
    df: DataFrame, spec: TableSpec = SUBSCRIBERS, rule: Column | None = None
) -> ValidationResult:
    """Split a table of statuses and scores into scored rows and rows whose score is not a valid probability."""
    score = F.col("score")
    is_valid = score.between(0, 1)
    rejection_reason = (
        F.when(score.isNull(), "null")
        .when(F.isnan(score), "nan")
        .otherwise("out_of_range")
    )
    return ValidationResult(
        select_labelled(df.filter(is_valid), spec).withColumn(
            "rule_flag", month_to_month() if rule is None else rule
        ),
        df.filter(score.isNull() | ~is_valid).withColumn("problem", rejection_reason),
    )


def brier_scores(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the Brier score (mean squared error), mean score and observed churn rate per group."""
    return scored_df.groupBy(*group_cols).agg(
        F.count("*").alias("n_rows"),
        F.expr("avg((score - label) * (score - label)) AS brier"),
        F.avg("score").alias("mean_score"),
        F.avg("label").alias("churn_rate"),
    )


def score_bin(n_bins: int) -> Column:
    """Return the bin index: the largest k below ``n_bins`` with ``score >= k / n_bins``."""
    # 0.29 * 100 is just under 29 in floating point, so round to the nearest k and then check the bin edge.
    nearest_edge = f"int(score * {n_bins} + 0.5)"
    return F.expr(
        f"least({nearest_edge} - int(score < {nearest_edge} / {n_bins}), {n_bins - 1})"
    )


def calibration_curve(
    scored_df: DataFrame, group_cols: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Compute the predicted and observed churn rate per non-empty score bin, with lower edge ``score_from``.

    ``calibration_error`` is the group's mean absolute difference between the two, weighted by bin size.
    """
    bins = brier_scores(
        scored_df.withColumn("score_from", score_bin(n_bins) / n_bins),
        [*group_cols, "score_from"],
    )
    group_window = Window.partitionBy(*group_cols)
    error = F.expr("sum(n_rows * abs(mean_score - churn_rate))").over(
        group_window
    ) / F.sum("n_rows").over(group_window)
    return bins.drop("brier").withColumn("calibration_error", error)


def is_predicted_churn(probability_col: str) -> Column:
    """Predict churn when the probability exceeds 0.5. Exactly 0.5 is classified as non-churn."""
    return F.col(probability_col) > 0.5


def _prediction_counts(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return scored_df.groupBy(*group_cols).agg(
        *class_count_aggs(), *flag_count_aggs(is_predicted_churn("score"))
    )


def confusion_matrix(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return ``actual, predicted, n_rows`` at the 0.5 threshold, including cells with a zero count."""
    metrics = ContactMetrics.of()
    cells = {
        (0, 0): metrics.left_alone.caught,
        (0, 1): metrics.left_alone.missed,
        (1, 0): metrics.missed,
        (1, 1): metrics.caught,
    }
    rows = (
        F.struct(
            F.lit(actual).alias("actual"),
            F.lit(predicted).alias("predicted"),
            count.alias("n_rows"),
        )
        for (actual, predicted), count in cells.items()
    )
    return _prediction_counts(scored_df, group_cols).select(
        *group_cols, F.inline(F.array(*rows))
    )


def classification_report(
    scored_df: DataFrame, group_cols: Sequence[str], spec: TableSpec = SUBSCRIBERS
) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus accuracy and macro and weighted averages."""
    churn = ContactMetrics.of()
    stay = churn.left_alone
    metric_names = ("precision", "recall", "f1")
    metric_pairs = [
        (getattr(churn, name), getattr(stay, name)) for name in metric_names
    ]
    weighted_avgs = [
        safe_divide(c * churn.positives + s * stay.positives, churn.rows)
        for c, s in metric_pairs
    ]

    def build_entry(title: str, metrics: Sequence[Column], support: Column) -> Column:
        metric_cols = (
            metric.alias(name)
            for metric, name in zip(metrics, metric_names, strict=True)
        )
        return F.struct(
            F.lit(title).alias("entry"), *metric_cols, support.alias("support")
        )

    entries = F.array(
        build_entry(spec.churned, [c for c, _ in metric_pairs], churn.positives),
        build_entry(spec.stayed, [s for _, s in metric_pairs], stay.positives),
        build_entry("accuracy", [churn.accuracy] * len(metric_names), churn.rows),
        build_entry("macro avg", [(c + s) / 2 for c, s in metric_pairs], churn.rows),
        build_entry("weighted avg", weighted_avgs, churn.rows),
    )
    return _prediction_counts(scored_df, group_cols).select(
        *group_cols, F.inline(entries)
    )
