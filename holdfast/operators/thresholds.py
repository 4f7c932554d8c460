"""Cost curves and cost-based tuning of the threshold for contacting customers.

All 99 thresholds are evaluated in a single pass. Scores are binned in steps of 0.01, which leaves at
most 100 rows per group. All later operations use those counts, so window partitions stay small
regardless of the number of customers. The counts are additive, so a streaming query can update them
incrementally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.metrics import ContactMetrics, class_count_aggs, flag_count_aggs
from holdfast.functions.numbers import percent
from holdfast.operators.reshape import null_safe_join
from holdfast.operators.scores import score_bin
from holdfast.session import reliable_checkpoint
from holdfast.settings import Costs

THRESHOLD_STEPS = 100
DEFAULT_STEP = 50

# Candidate ratios of missed-churner cost to contact cost, and the limit on the optimal threshold's
# standard deviation across those ratios for the recommendation to be considered stable.
COST_RATIOS = (2, 4, 6, 8, 10, 15, 20)
MAX_STABLE_DEVIATION = 0.15

# Critical value for a one-sided test of the saving at the 2.5% significance level.
CRITICAL_Z_SCORE = 1.96

_COUNT_COLUMNS = ("n_rows", "n_positive", "rule_contacted", "rule_caught")


def step_counts(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count rows, churners and rule decisions per ``step``, the largest k with score >= k / 100."""
    step = score_bin(THRESHOLD_STEPS).alias("step")
    return scored_df.groupBy(*group_cols, step).agg(
        *class_count_aggs(), *flag_count_aggs(F.col("rule_flag"), "rule_")
    )


def _sweep_thresholds(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute cumulative ``contacted`` and ``caught`` counts and group totals for every step, including empty ones."""
    desc_window = Window.partitionBy(*group_cols).orderBy(F.desc("step"))
    cumulative_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    group_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Fill gaps: each non-empty step covers the empty steps below it, and the highest also covers those above it.
    first_step = F.lead("step", 1, -1).over(desc_window) + 1
    last_step = F.when(
        F.lag("step").over(desc_window).isNull(), THRESHOLD_STEPS - 1
    ).otherwise(F.col("step"))
    cumulative_counts = counts.select(
        *group_cols,
        F.col("step").alias("reached"),
        F.sequence(first_step, last_step).alias("steps"),
        F.sum("n_rows").over(cumulative_window).alias("contacted"),
        F.sum("n_positive").over(cumulative_window).alias("caught"),
        *(F.sum(name).over(group_window).alias(name) for name in _COUNT_COLUMNS),
    )
    return (
        cumulative_counts.withColumn("step", F.explode("steps"))
        .filter("step > 0")
        .select(
            *group_cols,
            "step",
            F.expr(f"step / {THRESHOLD_STEPS} AS threshold"),
            F.expr("if(step <= reached, contacted, 0) AS contacted"),
            F.expr("if(step <= reached, caught, 0) AS caught"),
            *_COUNT_COLUMNS,
        )
    )


def _with_expected_cost(
    sweep: DataFrame, group_cols: Sequence[str], cost: Column
) -> DataFrame:
    cost_window = Window.partitionBy(*group_cols).orderBy(cost, "step")
    return sweep.withColumns(
        {"expected_cost": cost, "is_optimal": F.row_number().over(cost_window) == 1}
    )


def cost_curve_from_counts(
    counts: DataFrame, group_cols: Sequence[str], costs: Costs
) -> DataFrame:
    """Compute ``cost_curve`` from the output of ``step_counts``."""
    metrics = ContactMetrics.of()
    return _with_expected_cost(
        _sweep_thresholds(counts, group_cols).withColumn("missed", metrics.missed),
        group_cols,
        metrics.cost(costs),
    )


def cost_curve(
    scored_df: DataFrame, group_cols: Sequence[str], costs: Costs
) -> DataFrame:
    """Compute the contacts, misses and cost of flagging ``score >= threshold``, for 99 thresholds per group.

    ``is_optimal`` marks the minimum-cost row. Ties go to the lowest threshold.
    """
    return cost_curve_from_counts(step_counts(scored_df, group_cols), group_cols, costs)


def apply_tuned_threshold(
    curve: DataFrame, tuning_curve: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return ``curve`` with ``is_optimal`` set at the optimal threshold of ``tuning_curve``."""
    return null_safe_join(
        curve.drop("is_optimal"),
        tuning_curve.select(*group_cols, "step", "is_optimal"),
        [*group_cols, "step"],
    )


def format_curve_report(curve: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Select the unrounded cost, flagged share and recall at each threshold for plotting."""
    metrics = ContactMetrics.of()
    rate_cols = metrics.flagged_share.alias("flagged_share"), metrics.recall.alias(
        "recall"
    )
    return curve.select(*group_cols, "step", "threshold", "expected_cost", *rate_cols)


def find_optimal_threshold(curve: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each group's minimum-cost threshold. A large ``n_tied`` means the optimum is poorly identified."""
    n_tied = (
        F.count("*").over(Window.partitionBy(*group_cols, "expected_cost")).cast("int")
    )
    optimal_df = curve.withColumn("n_tied", n_tied).filter("is_optimal")
    return optimal_df.select(
        *group_cols, "threshold", "contacted", "missed", "expected_cost", "n_tied"
    )


def cost_sensitivity(
    curve: DataFrame, group_cols: Sequence[str], ratios: Sequence[int] = COST_RATIOS
) -> DataFrame:
    """Find the optimal threshold for each ``cost_ratio`` (miss cost / contact cost) in ``ratios``."""
    metrics = ContactMetrics.of()
    curve_by_ratio = curve.withColumn("cost_ratio", F.explode(F.lit(list(ratios))))
    cost = metrics.contacted + metrics.missed * F.col("cost_ratio")
    optimal_df = _with_expected_cost(
        curve_by_ratio, [*group_cols, "cost_ratio"], cost
    ).filter("is_optimal")
    return optimal_df.select(
        *group_cols,
        "cost_ratio",
        F.col("threshold").alias("optimal_threshold"),
        *metrics.report("flagged_share", "recall"),
    )


def threshold_stability(sensitivity: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Summarize the spread of the thresholds from ``cost_sensitivity`` and flag whether they are stable."""
    # Integer steps keep the sums exact, so rounding error cannot let a deviation exactly at the limit pass.
    step = F.round(F.col("optimal_threshold") * THRESHOLD_STEPS)
    n = F.count("*")
    variance = F.try_divide(
        n * F.sum(step * step) - F.sum(step) * F.sum(step), n * (n - 1)
    )
    threshold_stats = sensitivity.groupBy(*group_cols).agg(
        F.min("optimal_threshold").alias("min_threshold"),
        F.max("optimal_threshold").alias("max_threshold"),
        (F.sqrt(variance) / THRESHOLD_STEPS).alias("deviation"),
    )
    return threshold_stats.withColumn(
        "stable", F.col("deviation") < MAX_STABLE_DEVIATION
    )


def strategy_comparison(
    curve: DataFrame, group_cols: Sequence[str], costs: Costs
) -> DataFrame:
    """Compare four contact strategies: nobody, everyone, the baseline rule and the model at its optimal threshold."""
    strategies = F.expr("""stack(4, 'nobody', 0L, 0L,
                    'everyone', n_rows, n_positive,
                    'rule', rule_contacted, rule_caught,
                    'model', contacted, caught) AS (strategy, contacted, caught)""")
    metrics = ContactMetrics.of()
    cost = metrics.cost(costs)
    rule_cost = ContactMetrics.of("rule_").cost(costs)
    return (
        curve.filter("is_optimal")
        .select(*group_cols, *_COUNT_COLUMNS, strategies)
        .select(
            *group_cols,
            "strategy",
            "contacted",
            metrics.missed.alias("missed"),
            cost.alias("expected_cost"),
            *metrics.report("recall", "precision"),
            percent(cost - rule_cost, rule_cost).alias("pct_vs_rule"),
        )
    )


def segment_thresholds(
    scored_df: DataFrame, group_cols: Sequence[str], segment_col: str, costs: Costs
) -> DataFrame:
    """Find each segment's optimal threshold and cost, plus its ``shared_cost`` at the group-wide optimum."""
    counts = step_counts(scored_df, [*group_cols, segment_col])
    pooled_counts = counts.groupBy(*group_cols, "step").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
    shared_optimum = (
        cost_curve_from_counts(pooled_counts, group_cols, costs)
        .filter("is_optimal")
        .select(*group_cols, "step", F.lit(True).alias("shared"))
    )
    return (
        null_safe_join(
            cost_curve_from_counts(counts, [*group_cols, segment_col], costs),
            shared_optimum,
            [*group_cols, "step"],
            "left",
        )
        .groupBy(*group_cols, segment_col)
        .agg(
            F.max("n_rows").alias("n_rows"),
            F.max_by("threshold", "is_optimal").alias("threshold"),
            F.min("expected_cost").alias("expected_cost"),
            F.max_by("expected_cost", "shared").alias("shared_cost"),
        )
    )


def threshold_transfer(
    scored_df: DataFrame, group_cols: Sequence[str], period_col: str, costs: Costs
) -> DataFrame:
    """Backtest each period after the first, using the threshold that was optimal over all prior periods.

    ``best_cost`` is the cost at the period's own optimal threshold, and ``rule_cost`` is the baseline rule's cost.
    """
    prior_window = (
        Window.partitionBy(*group_cols, "step")
        .orderBy(period_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_metrics = ContactMetrics(
        *(
            F.sum(name).over(prior_window)
            for name in ("n_rows", "n_positive", "contacted", "caught")
        )
    )
    prior_cost_order = F.struct("earlier_cost", "step")
    return (
        cost_curve(scored_df, [*group_cols, period_col], costs)
        .withColumn("earlier_cost", prior_metrics.cost(costs))
        .filter("earlier_cost IS NOT NULL")
        .groupBy(*group_cols, period_col)
        .agg(
            F.max("n_rows").alias("n_rows"),
            F.min_by("threshold", prior_cost_order).alias("threshold"),
            F.min_by("expected_cost", prior_cost_order).alias("expected_cost"),
            F.min("expected_cost").alias("best_cost"),
            F.max(ContactMetrics.of("rule_").cost(costs)).alias("rule_cost"),
        )
    )


def cross_validated_saving(
    scored_df: DataFrame, group_cols: Sequence[str], fold_col: str, costs: Costs
) -> DataFrame:
    """Estimate the model's saving over the baseline rule, cross-validating the threshold to avoid leakage.

    ``held_out_cost`` evaluates each fold at the threshold tuned on the other folds. ``tuned_cost`` is the
    optimistic in-sample cost at the threshold tuned on all rows. The comparison is paired by row, so
    only rows where the model and the rule disagree contribute to the ``standard_error``.
    """
    counts = reliable_checkpoint(step_counts(scored_df, [*group_cols, fold_col]))
    metric_cols = ("n_rows", "n_positive", "contacted", "caught")
    totals = [
        F.sum(name).over(Window.partitionBy(*group_cols, "step"))
        for name in metric_cols
    ]
    other_fold_metrics = ContactMetrics(
        *(total - F.col(name) for total, name in zip(totals, metric_cols, strict=True))
    )
    fold_thresholds = (
        _sweep_thresholds(counts, [*group_cols, fold_col])
        .withColumns(
            {
                "others_cost": other_fold_metrics.cost(costs),
                "pooled_cost": ContactMetrics(*totals).cost(costs),
            }
        )
        .groupBy(*group_cols, fold_col)
        .agg(
            F.min_by("step", F.struct("others_cost", "step")).alias("chosen"),
            F.min("pooled_cost").alias("tuned"),
        )
    )

    def sum_by_decision(flagged_sql: str, unflagged_sql: str = "0") -> Column:
        return F.expr(f"sum(if(step >= chosen, {flagged_sql}, {unflagged_sql}))")

    grouped_counts = null_safe_join(
        counts, fold_thresholds, [*group_cols, fold_col]
    ).groupBy(*group_cols)
    summary_df = grouped_counts.agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        sum_by_decision("n_rows").alias("contacted"),
        sum_by_decision("n_positive").alias("caught"),
        sum_by_decision("n_rows - rule_contacted", "rule_contacted").alias("disputed"),
        sum_by_decision("n_positive - rule_caught", "rule_caught").alias(
            "disputed_churners"
        ),
        F.max("tuned").alias("tuned_cost"),
    )
    n = F.col("n_rows")
    cost = ContactMetrics.of().cost(costs)
    rule_cost = ContactMetrics.of("rule_").cost(costs)
    saving = rule_cost - cost
    discordant_churners = F.col("disputed_churners")
    sum_of_squares = (
        F.col("disputed") - discordant_churners
    ) * costs.contact**2 + discordant_churners * (costs.miss - costs.contact) ** 2
    standard_error = F.sqrt(
        F.greatest(sum_of_squares - saving * saving / n, F.lit(0.0))
        * F.try_divide(n, n - 1)
    )
    return summary_df.select(
        *group_cols,
        "n_rows",
        "tuned_cost",
        cost.alias("held_out_cost"),
        rule_cost.alias("rule_cost"),
        saving.alias("saving"),
        standard_error.alias("standard_error"),
        F.coalesce(saving > CRITICAL_Z_SCORE * standard_error, F.lit(False)).alias(
            "beats_rule"
        ),
    )
