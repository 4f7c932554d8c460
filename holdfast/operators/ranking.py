"""Ranking metrics for churn scores: ROC-AUC and average precision.

MLlib's evaluator handles one model at a time, bins the scores, and interpolates the precision-recall
curve, which overstates average precision. These metrics are exact and computed for all groups at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.metrics import ContactMetrics, flag_count_aggs
from holdfast.functions.numbers import safe_divide
from holdfast.operators.ordered import RangePartitioner, running_totals
from holdfast.operators.reshape import null_safe_join
from holdfast.session import broadcast_if_small, reliable_checkpoint

SCORE_BINS = 1 << 14


def _to_unit_counts(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    return scored_df.select(
        *by, "score", F.expr("1 AS n_rows"), F.expr("label AS n_positive")
    )


def _merge_score_counts(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    return counts_df.groupBy(*by, "score").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_positive").alias("n_positive")
    )


def score_counts(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` and ``n_positive`` for each distinct score, aggregating ties into a single row."""
    return _merge_score_counts(_to_unit_counts(scored_df, by), by)


def accumulate_score_counts(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``cumulative_score_counts`` from pre-aggregated ``n_rows`` and ``n_positive`` counts.

    The input is scanned once: range boundaries, offsets and running totals all use the checkpointed per-score counts.
    """
    merged_df = reliable_checkpoint(_merge_score_counts(counts_df, by))
    score = F.col("score")
    range_id = -RangePartitioner.of(merged_df, score).index(score)
    amounts = {"contacted": F.col("n_rows"), "caught": F.col("n_positive")}
    return running_totals(merged_df, by, range_id, [score.desc()], amounts)


def cumulative_score_counts(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return ``score_counts`` with the total rows (``contacted``) and positives (``caught``) at or above each score."""
    return accumulate_score_counts(_to_unit_counts(scored_df, by), by)


def _auc_aggregates() -> list[Column]:
    """Build AUC aggregates over cumulative score counts. A tied positive-negative pair counts as half concordant."""
    positives = F.sum("n_positive")
    negatives = F.expr("sum(n_rows - n_positive)")
    concordant_pairs = F.expr("sum((n_rows - n_positive) * (caught - n_positive / 2))")
    return [
        F.sum("n_rows").alias("n_rows"),
        positives.alias("n_positive"),
        F.try_divide(concordant_pairs, positives.cast("double") * negatives).alias(
            "roc_auc"
        ),
        safe_divide(F.expr("sum(n_positive * (caught / contacted))"), positives).alias(
            "pr_auc"
        ),
    ]


def metrics_from_cumulative_counts(
    cumulative_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    squared_errors = (
        "n_positive * (1 - score) * (1 - score) + (n_rows - n_positive) * score * score"
    )
    return cumulative_df.groupBy(*by).agg(
        *_auc_aggregates(),
        F.count("*").alias("n_scores"),
        F.expr(f"sum({squared_errors}) / sum(n_rows) AS brier"),
    )


def ranking_metrics(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return exact, unrounded ``n_rows, n_positive, roc_auc, pr_auc, n_scores, brier`` for each group.

    ``roc_auc`` is null if either class is missing; ``pr_auc`` (average precision) is 0 if there are no positives.
    """
    return metrics_from_cumulative_counts(cumulative_score_counts(scored_df, by), by)


def approx_ranking_metrics(
    scored_df: DataFrame,
    by: Sequence[str],
    auc_tolerance: float = 0.002,
    precision_tolerance: float = 0.005,
) -> DataFrame:
    """Estimate ROC-AUC and average precision within the given tolerances, using a histogram instead of a sort.

    Scores in the same bin are treated as tied. A worst-case error bound over all orderings within the
    bins is computed for each metric, and groups that exceed either tolerance fall back to the exact
    computation.
    """
    cumulative_window = (
        Window.partitionBy(*by)
        .orderBy(F.desc("bin"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_df = (
        scored_df.groupBy(*by, F.floor(F.col("score") * SCORE_BINS).alias("bin"))
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("label").alias("n_positive"),
            F.expr("if(min(score) < max(score), sum(label), 0) AS unordered"),
        )
        .withColumns(
            {
                "contacted": F.sum("n_rows").over(cumulative_window),
                "caught": F.sum("n_positive").over(cumulative_window),
            }
        )
    )
    # Precision at a positive is highest if the bin's negatives all score lower, and lowest if only they score higher.
    max_precision = "caught / (contacted - n_rows + n_positive)"
    min_precision = "(caught - n_positive + 1) / (contacted - n_positive + 1)"
    precision_error_bound = F.expr(
        f"sum(if(unordered > 0, unordered * ({max_precision} - {min_precision}), 0))"
    )
    pair_error_bound = F.expr("sum(unordered / 2 * (n_rows - n_positive))")
    positives = F.sum("n_positive")
    negatives = F.expr("sum(n_rows - n_positive)")
    within_tolerance = (pair_error_bound <= auc_tolerance * positives * negatives) & (
        precision_error_bound <= precision_tolerance * positives
    )
    estimates_df = reliable_checkpoint(
        cumulative_df.groupBy(*by).agg(
            *_auc_aggregates(), within_tolerance.alias("close_enough")
        )
    )

    accepted_df = estimates_df.filter("close_enough").drop("close_enough")
    rejected_df = estimates_df.filter("NOT close_enough")
    if rejected_df.isEmpty():
        return accepted_df
    fallback_df = (
        null_safe_join(
            scored_df, broadcast_if_small(rejected_df.select(*by)), by, "left_semi"
        )
        if by
        else scored_df
    )
    return accepted_df.unionByName(
        ranking_metrics(fallback_df, by).select(*accepted_df.columns)
    )


def recall_matched_threshold(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the highest threshold at which the model's recall is at least the rule's, and the contacts saved."""
    rule_counts_df = broadcast_if_small(
        scored_df.groupBy(*by).agg(*flag_count_aggs(F.col("rule_flag"), "rule_"))
    )
    return (
        null_safe_join(cumulative_score_counts(scored_df, by), rule_counts_df, by)
        .filter("caught >= rule_caught")
        .groupBy(*by, "rule_contacted", "rule_caught")
        .agg(
            F.max("score").alias("threshold"),
            F.min("contacted").alias("contacted"),
            F.min("caught").alias("caught"),
        )
        .withColumn("contacts_saved", F.expr("rule_contacted - contacted"))
    )


def budget_gains(
    scored_df: DataFrame, by: Sequence[str], n_budgets: int = 10
) -> DataFrame:
    """Compute cumulative gains for the top-scoring ``budget_share`` of rows at ``n_budgets`` evenly spaced budgets.

    Budgets are rounded up to whole rows. If the cutoff falls among rows tied at ``lowest_score``, they are
    prorated, so ``caught`` is the expected value under random tie-breaking. ``lift`` is relative to
    contacting the same number of rows at random.
    """
    totals_df = broadcast_if_small(
        scored_df.groupBy(*by).agg(
            F.count("*").alias("n"), F.sum("label").alias("churners")
        )
    )
    prev_step, last_step = (
        F.expr(f"({count_sql}) * {n_budgets} div n")
        for count_sql in ("contacted - n_rows", "contacted")
    )
    cutoffs_df = null_safe_join(
        cumulative_score_counts(scored_df, by), totals_df, by
    ).filter(prev_step < last_step)
    budget = F.expr(f"(_step * n + {n_budgets - 1}) div {n_budgets}")
    true_positives = F.col("caught") - F.col("n_positive") * (
        (F.col("contacted") - budget) / F.col("n_rows")
    )
    metrics = ContactMetrics(F.col("n"), F.col("churners"), budget, true_positives)
    return cutoffs_df.withColumn(
        "_step", F.explode(F.sequence(prev_step + 1, last_step))
    ).select(
        *by,
        F.expr(f"_step / {n_budgets} AS budget_share"),
        F.col("score").alias("lowest_score"),
        budget.alias("contacted"),
        true_positives.alias("caught"),
        metrics.precision.alias("precision"),
        metrics.recall.alias("recall"),
        (metrics.recall / metrics.flagged_share).alias("lift"),
    )
