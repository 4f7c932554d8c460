"""Jobs that evaluate baseline rules on ``subscribers`` and models on ``holdout_scores``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.metrics import ContactMetrics
from holdfast.functions.numbers import safe_divide, round_for_report
from holdfast.operators import comparison, ranking, scores, thresholds
from holdfast.operators.baselines import equality_rules, rule_scores, tenure_rules
from holdfast.operators.cleaning import fill_nulls, select_labelled
from holdfast.operators.isotonic import isotonic_blocks
from holdfast.operators.reshape import null_safe_join
from holdfast.operators.sampling import hashed_fold
from holdfast.operators.scores import MODEL_KEYS
from holdfast.session import reliable_checkpoint, run_concurrently
from holdfast.settings import DEFAULTS, Settings
from holdfast.sources.folder import ResultStore
from holdfast.sources.tables import read_table


def _read_labelled_customers(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return select_labelled(
        read_table(spark, data_dir, "subscribers", settings.spec), settings.spec
    )


def _read_valid_scores(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return scores.split_valid_scores(
        read_table(spark, data_dir, "holdout_scores", settings.spec), settings.spec
    ).accepted


def _build_cost_curve(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return thresholds.cost_curve(
        _read_valid_scores(spark, data_dir, settings), MODEL_KEYS, settings.costs
    )


def baselines(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate the four rule-based baselines that any classifier must outperform."""
    return rule_scores(_read_labelled_customers(spark, data_dir, settings))


def single_rule_search(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank all ``feature = value`` rules by cost to check whether the contract rule is the best baseline."""
    customers = fill_nulls(
        _read_labelled_customers(spark, data_dir, settings), settings.spec
    )
    return equality_rules(customers, settings.spec.categorical, settings.costs)


def tenure_rule_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    max_months: int = 120,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Evaluate the short-tenure rule for every cut-off up to ``max_months``."""
    return tenure_rules(
        _read_labelled_customers(spark, data_dir, settings), settings.costs, max_months
    )


def roc_auc(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each model's exact ROC-AUC, counting tied positive-negative pairs as 0.5."""
    metrics = ranking.ranking_metrics(
        _read_valid_scores(spark, data_dir, settings), MODEL_KEYS
    )
    return metrics.selectExpr(
        *MODEL_KEYS, "n_positive", "n_rows - n_positive AS n_negative", "roc_auc"
    )


def average_precision(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each model's exact average precision (PR-AUC)."""
    metrics = ranking.ranking_metrics(
        _read_valid_scores(spark, data_dir, settings), MODEL_KEYS
    )
    return metrics.select(*MODEL_KEYS, "n_positive", "n_scores", "pr_auc")


def approx_ranking_metrics(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate ROC-AUC to within 0.002 and average precision to within 0.005, without a sort."""
    return ranking.approx_ranking_metrics(
        _read_valid_scores(spark, data_dir, settings), MODEL_KEYS
    )


def brier_score(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each model's Brier score, the mean squared error of its predicted probabilities."""
    return scores.brier_scores(
        _read_valid_scores(spark, data_dir, settings), MODEL_KEYS
    )


def calibration_curve(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each model's predicted and observed churn rates in ten equal-width score bins."""
    return scores.calibration_curve(
        _read_valid_scores(spark, data_dir, settings), MODEL_KEYS
    )


def confusion_matrix(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each model's confusion matrix, using the more probable class as the prediction."""
    return scores.confusion_matrix(
        _read_valid_scores(spark, data_dir, settings), MODEL_KEYS
    )


def classification_report(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each model's precision, recall, F1 and support per class, with accuracy and averages."""
    return scores.classification_report(
        _read_valid_scores(spark, data_dir, settings), MODEL_KEYS, settings.spec
    )


def leaderboard(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare all models on ten metrics, at threshold 0.5 and at each model's cost-optimal threshold."""
    scored = _read_valid_scores(spark, data_dir, settings)
    return comparison.leaderboard(
        scored, thresholds.cost_curve(scored, MODEL_KEYS, settings.costs), MODEL_KEYS
    )


def score_at_threshold(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute each model's ten metrics at ``threshold``, which defaults to break-even (contact cost / miss cost)."""
    if threshold is None:
        threshold = settings.costs.contact / settings.costs.miss
    return comparison.scores_at_threshold(
        _read_valid_scores(spark, data_dir, settings),
        MODEL_KEYS,
        threshold,
        settings.costs,
    )


def segment_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    segment: str = "state",
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Evaluate each model by segment, comparing costs at the per-segment and shared thresholds."""
    scored = _read_valid_scores(spark, data_dir, settings)
    group_keys = [*MODEL_KEYS, segment]
    costs = thresholds.segment_thresholds(scored, MODEL_KEYS, segment, settings.costs)
    return null_safe_join(
        costs,
        ranking.ranking_metrics(scored, group_keys).select(*group_keys, "roc_auc"),
        group_keys,
    )


def threshold_curve(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each model's expected cost, flagged share and recall across the 99 thresholds."""
    return thresholds.format_curve_report(
        _build_cost_curve(spark, data_dir, settings), MODEL_KEYS
    )


def optimal_threshold(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the contact threshold that minimises each model's expected cost under ``settings.costs``."""
    return thresholds.find_optimal_threshold(
        _build_cost_curve(spark, data_dir, settings), MODEL_KEYS
    )


def cost_sensitivity(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Show how each model's optimal threshold varies with the assumed false negative cost."""
    return thresholds.cost_sensitivity(
        _build_cost_curve(spark, data_dir, settings), MODEL_KEYS
    )


def threshold_stability(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check whether each model's optimal threshold is stable across cost ratios."""
    return thresholds.threshold_stability(
        cost_sensitivity(spark, data_dir, settings=settings), MODEL_KEYS
    )


def strategy_comparison(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each model's cost with contacting nobody, everybody, or every month-to-month customer."""
    return thresholds.strategy_comparison(
        _build_cost_curve(spark, data_dir, settings), MODEL_KEYS, settings.costs
    )


def cross_validated_saving(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Test whether each model's saving over the baseline rule is significant, using cross-validated thresholds."""
    scored_with_folds = _read_valid_scores(spark, data_dir, settings).withColumn(
        "fold", hashed_fold(settings.spec.key, settings.split)
    )
    return thresholds.cross_validated_saving(
        scored_with_folds, MODEL_KEYS, "fold", settings.costs
    )


def budget_gains(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each model's cumulative gains at contact budgets of 10%, 20%, ..., 100% of customers."""
    return ranking.budget_gains(
        _read_valid_scores(spark, data_dir, settings), MODEL_KEYS
    )


def recall_matched_threshold(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute how many contacts each model saves when matching the baseline rule's recall."""
    return ranking.recall_matched_threshold(
        _read_valid_scores(spark, data_dir, settings), MODEL_KEYS
    )


def threshold_transfer(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest thresholds by tuning on earlier months and measuring cost on the next month."""
    monthly = _read_valid_scores(spark, data_dir, settings).withColumn(
        "month_start", F.trunc(F.to_date("scored_at"), "month")
    )
    return thresholds.threshold_transfer(
        monthly, MODEL_KEYS, "month_start", settings.costs
    )


def isotonic_map(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit an isotonic regression from raw score to observed churn rate for each model."""
    return isotonic_blocks(_read_valid_scores(spark, data_dir, settings), MODEL_KEYS)


def check_rule_dominance(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Test the claim that no model achieves higher recall than the contract rule with fewer contacts."""
    return comparison.rule_dominance(
        _build_cost_curve(spark, data_dir, settings), MODEL_KEYS
    )


def check_threshold_shift(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Test the claim that threshold 0.5 gives low recall and is far from the optimal threshold."""
    return comparison.threshold_shift(
        _build_cost_curve(spark, data_dir, settings), MODEL_KEYS
    )


def check_calibration(
    spark: SparkSession,
    data_dir: str,
    *,
    fit_before: str = "2026-05-01",
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Test the claim that calibration preserves the AUC and does not worsen the Brier score.

    Calibration is fitted on scores from before ``fit_before`` (UTC) and evaluated on the later ones.
    """
    in_fit_period = F.col("scored_at") < F.lit(fit_before).cast("timestamp_ntz")
    return comparison.calibration_effect(
        _read_valid_scores(spark, data_dir, settings), MODEL_KEYS, in_fit_period
    )


def evaluation_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Select the model with the lowest expected cost and compare it with the contract rule.

    Writes the ``leaderboard``; the best model's ``baselines``, ``threshold_curve`` and ``cost_sensitivity``;
    the returned ``summary``; and rows with an invalid score to ``quarantine``.
    """
    store = ResultStore.for_job(spark, out_dir, "evaluation_reports")
    scored, rejected = scores.split_valid_scores(
        read_table(spark, data_dir, "holdout_scores", settings.spec), settings.spec
    )
    curve = reliable_checkpoint(
        thresholds.cost_curve(scored, MODEL_KEYS, settings.costs)
    )
    *_, summary = run_concurrently(
        spark,
        lambda: store.write_table("quarantine", rejected),
        lambda: store.write_csv(
            "leaderboard", comparison.leaderboard(scored, curve, MODEL_KEYS)
        ),
        lambda: _write_best_model_reports(scored, curve, store),
    )
    return summary


def _write_best_model_reports(
    scored: DataFrame, curve: DataFrame, store: ResultStore
) -> DataFrame:
    is_best_model = F.col("model_name") == comparison.cheapest_model(curve)
    best_model_curve = curve.filter(is_best_model)
    sensitivity = thresholds.cost_sensitivity(best_model_curve, MODEL_KEYS)
    metric_names = ("precision", "recall", "flagged_share")
    summary = best_model_curve.filter("is_optimal").select(
        F.col("model_name").alias("best_model"),
        "n_rows",
        round_for_report(safe_divide("n_positive", "n_rows")).alias("churn_rate"),
        "threshold",
        "expected_cost",
        *ContactMetrics.of().report(*metric_names),
        *ContactMetrics.of("rule_").report(*metric_names, prefix="rule_"),
        thresholds.threshold_stability(sensitivity, [])
        .select("stable")
        .scalar()
        .alias("threshold_stable"),
    )
    tables = {
        "baselines": rule_scores(scored.filter(is_best_model)),
        "threshold_curve": thresholds.format_curve_report(
            best_model_curve, MODEL_KEYS
        ).sortWithinPartitions("step"),
        "cost_sensitivity": sensitivity,
    }
    return store.write_all(csv=tables, json={"summary": summary})["summary"]
