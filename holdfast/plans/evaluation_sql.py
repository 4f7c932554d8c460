"""DuckDB reference queries for the evaluation jobs. Every threshold is evaluated against every row."""

from holdfast.plans.common_sql import (
    IS_CHURNED,
    IS_LABELLED,
    BASELINE_RULE,
    SPEC,
    with_defaults,
    share,
    union_each,
)

_ACCURACY = (
    f"{share('n_rows - contacted - n_positive + 2 * caught', 'n_rows')} AS accuracy"
)
_PRECISION = f"{share('caught', 'contacted')} AS precision"
_RECALL = f"{share('caught', 'n_positive')} AS recall"
_F1 = f"{share('2 * caught', 'contacted + n_positive')} AS f1"
_FLAGGED_SHARE = f"{share('contacted', 'n_rows')} AS flagged_share"
_RULE_METRICS = f"{share('rule_caught', 'n_positive')} AS rule_recall, {share('rule_contacted', 'n_rows')} AS rule_flagged_share"


def _counts(is_flagged: str) -> str:
    return f"""count(label) AS n_rows, count(*) FILTER (label = 1) AS n_positive,
           count(*) FILTER ({is_flagged}) AS contacted, count(*) FILTER ({is_flagged} AND label = 1) AS caught,
           n_positive - caught AS missed, (contacted + 8 * missed)::DOUBLE AS expected_cost"""


def _cost_curve_query(group_by: str, source: str = "scored") -> str:
    return f"""(
    SELECT *, row_number() OVER (PARTITION BY {group_by} ORDER BY expected_cost, step) = 1 AS is_optimal
    FROM (SELECT {group_by}, k::INT AS step, k / 100 AS threshold, {_counts("score >= k / 100")},
                 count(*) FILTER (rule) AS rule_contacted, count(*) FILTER (rule AND label = 1) AS rule_caught
          FROM {source}, range(1, 100) steps(k) GROUP BY {group_by}, k))"""


def _ranking_metrics_query(group_by: str, source: str = "scored") -> str:
    """Return SQL for ROC-AUC (from positive rows' midranks), PR-AUC (from their precision) and Brier score."""
    return f"""(
    SELECT {group_by}, sum(label)::BIGINT AS n_positive, sum(1 - label)::BIGINT AS n_negative,
           count(DISTINCT score) AS n_scores,
           (sum(label * mean_rank) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS roc_auc,
           coalesce(avg(precision_here) FILTER (label = 1), 0) AS pr_auc, avg((score - label) ** 2) AS brier
    FROM (SELECT *, (rank() OVER up + count(*) OVER up) / 2 AS mean_rank, avg(label) OVER down AS precision_here
          FROM {source}
          WINDOW up AS (PARTITION BY {group_by} ORDER BY score), down AS (PARTITION BY {group_by} ORDER BY score DESC))
    GROUP BY {group_by})"""


def _round_metric(value: str) -> str:
    return f"round({value}::DECIMAL(18, 13), 4)::DOUBLE"


_CUSTOMERS_CTE = f"WITH customers AS (SELECT *, ({IS_CHURNED})::INT AS label FROM {with_defaults('subscribers')} WHERE {IS_LABELLED})"

_BASELINE_RULES = {
    "majority_class": "false",
    "flag_everyone": "true",
    "rule_month_to_month": BASELINE_RULE,
    "rule_tenure_lt_6m": "tenure_in_months < 6",
}
_BASELINE_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS name, {_counts(is_flagged)} FROM customers"
    for name, is_flagged in _BASELINE_RULES.items()
)

BASELINES = f"{_CUSTOMERS_CTE} SELECT name, {_ACCURACY}, {_PRECISION}, {_RECALL}, {_F1}, {_FLAGGED_SHARE} FROM ({_BASELINE_COUNTS})"

_EQUALITY_RULES = union_each(
    f"""SELECT '@' AS feature, category, {_counts("@ = category")}
        FROM customers, (SELECT DISTINCT @ AS category FROM customers WHERE @ IS NOT NULL) GROUP BY category""",
    SPEC.categorical,
)

SINGLE_RULE_SEARCH = f"""{_CUSTOMERS_CTE}
SELECT feature, category, contacted AS flagged, {_PRECISION}, {_RECALL}, expected_cost,
       rank() OVER (ORDER BY expected_cost)::INT AS cost_rank
FROM ({_EQUALITY_RULES})
"""

TENURE_RULE_SWEEP = f"""{_CUSTOMERS_CTE}
SELECT months::INT AS months, {_PRECISION}, {_RECALL}, {_FLAGGED_SHARE}, expected_cost
FROM (SELECT months, {_counts("tenure_in_months < months")}
      FROM range(1, 121) cutoffs(months) LEFT JOIN customers ON true GROUP BY months)
"""

SCORED_CTES = f"""WITH RECURSIVE scored AS (
    SELECT *, ({IS_CHURNED})::INT AS label, {BASELINE_RULE} AS rule, date_trunc('month', scored_at)::DATE AS month_start
    FROM holdout_scores WHERE {IS_LABELLED} AND score BETWEEN 0 AND 1
), curve AS {_cost_curve_query("model_name")}, ranking AS {_ranking_metrics_query("model_name")}"""

ROC_AUC = (
    f"{SCORED_CTES} SELECT model_name, n_positive, n_negative, roc_auc FROM ranking"
)

AVERAGE_PRECISION = (
    f"{SCORED_CTES} SELECT model_name, n_positive, n_scores, pr_auc FROM ranking"
)

BRIER_SCORE = f"""{SCORED_CTES}
SELECT model_name, count(*) AS n_rows, avg((score - label) ** 2) AS brier, avg(score) AS mean_score,
       avg(label) AS churn_rate
FROM scored GROUP BY model_name
"""

CALIBRATION_CURVE = f"""{SCORED_CTES}, bands AS (
    SELECT model_name, k / 10 AS score_from, count(*) AS n_rows, avg(score) AS mean_score, avg(label) AS churn_rate
    FROM scored, range(10) tenths(k) WHERE score >= k / 10 AND (score < (k + 1) / 10 OR k = 9) GROUP BY model_name, k
)
SELECT *, sum(n_rows * abs(mean_score - churn_rate)) OVER model / sum(n_rows) OVER model AS calibration_error
FROM bands WINDOW model AS (PARTITION BY model_name)
"""

BUDGET_GAINS = f"""{SCORED_CTES}, queue AS (
    SELECT model_name, score, avg(label) OVER (PARTITION BY model_name, score) AS chance,
           row_number() OVER (PARTITION BY model_name ORDER BY score DESC) AS place,
           count(*) OVER (PARTITION BY model_name) AS n, sum(label) OVER (PARTITION BY model_name) AS churners
    FROM scored
)
SELECT model_name, k / 10 AS budget_share, min(score) AS lowest_score, count(*) AS contacted, sum(chance) AS caught,
       avg(chance) AS precision, coalesce(caught / nullif(churners, 0), 0) AS recall, recall * n / contacted AS lift
FROM queue, range(1, 11) tenths(k) WHERE place <= (k * n + 9) // 10 GROUP BY model_name, k, n, churners
"""

CROSS_VALIDATED_SAVING = f"""{SCORED_CTES}, dealt AS (
    SELECT *, ('0x' || md5(concat_ws(':', '42', customer_id))[:8])::BIGINT % 5 AS fold FROM scored
), others AS (SELECT * FROM dealt, range(5) folds(omitted) WHERE fold != omitted),
chosen AS (SELECT model_name, omitted AS fold, threshold FROM {_cost_curve_query("model_name, omitted", "others")}
           WHERE is_optimal
), bills AS (
    SELECT model_name, if(score >= coalesce(threshold, 0.01), 1, 8 * label)::DOUBLE AS by_model,
           if(rule, 1, 8 * label)::DOUBLE AS by_rule
    FROM dealt LEFT JOIN chosen USING (model_name, fold)
)
SELECT model_name, count(*) AS n_rows, tuned_cost, sum(by_model) AS held_out_cost, sum(by_rule) AS rule_cost,
       sum(by_rule - by_model) AS saving, sqrt(count(*) * var_samp(by_rule - by_model)) AS standard_error,
       coalesce(saving > 1.96 * standard_error, false) AS beats_rule
FROM bills JOIN (SELECT model_name, expected_cost AS tuned_cost FROM curve WHERE is_optimal) USING (model_name)
GROUP BY model_name, tuned_cost
"""

CONFUSION_MATRIX = f"""{SCORED_CTES}
SELECT model_name, actual, predicted, count(*) FILTER (label = actual AND (score > 0.5)::INT = predicted) AS n_rows
FROM scored, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells(actual, predicted) GROUP BY ALL
"""

CLASSIFICATION_REPORT = f"""{SCORED_CTES}, classes AS (
    SELECT model_name, entry, count(*) FILTER (label = class) AS support,
           count(*) FILTER (label = class AND (score > 0.5)::INT = class) AS hits,
           coalesce(hits / nullif(count(*) FILTER ((score > 0.5)::INT = class), 0), 0) AS p,
           coalesce(hits / nullif(support, 0), 0) AS r, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM scored, (VALUES ('Churned', 1), ('Stayed', 0)) names(entry, class) GROUP BY model_name, entry
)
SELECT model_name, entry, p AS precision, r AS recall, f AS f1, support FROM classes
UNION ALL SELECT model_name, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes GROUP BY 1
UNION ALL SELECT model_name, 'weighted avg', sum(p * support) / sum(support), sum(r * support) / sum(support),
                 sum(f * support) / sum(support), sum(support)::BIGINT FROM classes GROUP BY 1
UNION ALL SELECT model_name, 'accuracy', sum(hits) / sum(support), sum(hits) / sum(support),
                 sum(hits) / sum(support), sum(support)::BIGINT FROM classes GROUP BY 1
"""

_THRESHOLD_METRICS = f"""threshold, {_ACCURACY}, {_PRECISION}, {_RECALL}, {_F1}, {_round_metric("roc_auc")} AS roc_auc,
       {_round_metric("pr_auc")} AS pr_auc, {_round_metric("brier")} AS brier, {_FLAGGED_SHARE}, expected_cost"""

LEADERBOARD = f"""{SCORED_CTES}
SELECT model_name, variant, {_THRESHOLD_METRICS}
FROM (SELECT *, 'threshold_0.5' AS variant FROM curve WHERE step = 50
      UNION ALL SELECT *, 'cost_optimal' FROM curve WHERE is_optimal) JOIN ranking USING (model_name, n_positive)
"""

SCORE_AT_THRESHOLD = f"""{SCORED_CTES}
SELECT model_name, {_THRESHOLD_METRICS}
FROM (SELECT model_name, 1 / 8 AS threshold, {_counts("score >= 1 / 8")} FROM scored GROUP BY model_name)
JOIN ranking USING (model_name, n_positive)
"""

SEGMENT_SCORES = f"""{SCORED_CTES}, segments AS {_cost_curve_query("model_name, state")}
SELECT own.model_name, own.state, own.n_rows, own.threshold, own.expected_cost,
       shared.expected_cost AS shared_cost, areas.roc_auc
FROM segments own
JOIN curve ON curve.model_name = own.model_name AND curve.is_optimal
JOIN segments shared
  ON shared.model_name = own.model_name AND shared.state IS NOT DISTINCT FROM own.state AND shared.step = curve.step
JOIN {_ranking_metrics_query("model_name, state")} areas
  ON areas.model_name = own.model_name AND areas.state IS NOT DISTINCT FROM own.state
WHERE own.is_optimal
"""

THRESHOLD_CURVE = f"""{SCORED_CTES}
SELECT model_name, step, threshold, expected_cost, contacted / n_rows AS flagged_share,
       caught / greatest(n_positive, 1) AS recall
FROM curve
"""

OPTIMAL_THRESHOLD = f"""{SCORED_CTES}
SELECT model_name, threshold, contacted, missed, expected_cost,
       (SELECT count(*) FROM curve other
        WHERE other.model_name = curve.model_name AND other.expected_cost = curve.expected_cost)::INT AS n_tied
FROM curve WHERE is_optimal
"""

_SENSITIVITY_CTES = f"""{SCORED_CTES}, sensitivity AS (
    SELECT model_name, cost_ratio, threshold AS optimal_threshold, {_FLAGGED_SHARE}, {_RECALL}
    FROM curve, (VALUES (2), (4), (6), (8), (10), (15), (20)) ratios(cost_ratio)
    QUALIFY row_number() OVER (PARTITION BY model_name, cost_ratio ORDER BY contacted + cost_ratio * missed, step) = 1
), stability AS (
    SELECT model_name, min(optimal_threshold) AS min_threshold, max(optimal_threshold) AS max_threshold,
           stddev_samp(optimal_threshold) AS deviation, deviation < 0.15 AS stable
    FROM sensitivity GROUP BY model_name
)"""

COST_SENSITIVITY = f"{_SENSITIVITY_CTES} SELECT * FROM sensitivity"

THRESHOLD_STABILITY = f"{_SENSITIVITY_CTES} SELECT * FROM stability"

EVALUATION_REPORTS = f"""{_SENSITIVITY_CTES}
SELECT model_name AS best_model, n_rows, {share("n_positive", "n_rows")} AS churn_rate, threshold, expected_cost,
       {_PRECISION}, {_RECALL}, {_FLAGGED_SHARE}, {share("rule_caught", "rule_contacted")} AS rule_precision,
       {_RULE_METRICS}, stable AS threshold_stable
FROM curve JOIN stability USING (model_name) WHERE is_optimal ORDER BY expected_cost, model_name LIMIT 1
"""

_STRATEGY_FLAG = """CASE strategy WHEN 'rule' THEN rule WHEN 'model' THEN score >= threshold
                    ELSE strategy = 'everyone' END"""

STRATEGY_COMPARISON = f"""{SCORED_CTES}, strategies AS (
    SELECT model_name, strategy, {_counts(_STRATEGY_FLAG)}
    FROM scored JOIN (SELECT model_name, threshold FROM curve WHERE is_optimal) USING (model_name),
         (VALUES ('nobody'), ('everyone'), ('rule'), ('model')) names(strategy)
    GROUP BY model_name, strategy
)
SELECT model_name, strategy, contacted, missed, expected_cost, {_RECALL}, {_PRECISION},
       100 * (expected_cost - rule_cost) / nullif(rule_cost, 0) AS pct_vs_rule
FROM strategies
JOIN (SELECT model_name, expected_cost AS rule_cost FROM strategies WHERE strategy = 'rule') USING (model_name)
"""

RECALL_MATCHED_THRESHOLD = f"""{SCORED_CTES}
SELECT *, rule_contacted - contacted AS contacts_saved
FROM (SELECT model_name, sum(rule::INT) OVER model::BIGINT AS rule_contacted,
             sum(rule::INT * label) OVER model::BIGINT AS rule_caught, score AS threshold,
             count(*) OVER down AS contacted, sum(label) OVER down::BIGINT AS caught
      FROM scored WINDOW model AS (PARTITION BY model_name), down AS (PARTITION BY model_name ORDER BY score DESC))
WHERE caught >= rule_caught
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY threshold DESC) = 1
"""

THRESHOLD_TRANSFER = f"""{SCORED_CTES}, monthly AS {_cost_curve_query("model_name, month_start")}, history AS (
    SELECT model_name, later.month_start, score, label, rule
    FROM scored JOIN (SELECT DISTINCT model_name, month_start FROM scored) later USING (model_name)
    WHERE scored.month_start < later.month_start
)
SELECT model_name, month_start, applied.n_rows, tuned.threshold, applied.expected_cost, best.expected_cost AS best_cost,
       (best.rule_contacted + 8 * (best.n_positive - best.rule_caught))::DOUBLE AS rule_cost
FROM {_cost_curve_query("model_name, month_start", "history")} tuned
JOIN monthly applied USING (model_name, month_start, step) JOIN monthly best USING (model_name, month_start)
WHERE tuned.is_optimal AND best.is_optimal
"""

CHECK_RULE_DOMINANCE = f"""{SCORED_CTES}
SELECT *, NOT bool_or(beats_rule) OVER () AS claim_held
FROM (SELECT model_name, {_RECALL}, {_FLAGGED_SHARE}, {_RULE_METRICS},
             recall > rule_recall AND flagged_share < rule_flagged_share AS beats_rule
      FROM curve WHERE is_optimal)
"""

CHECK_THRESHOLD_SHIFT = f"""{SCORED_CTES}
SELECT model_name, {share("half.caught", "half.n_positive")} AS recall_at_half, best.threshold AS optimal_threshold,
       {share("best.caught", "best.n_positive")} AS recall_at_optimal,
       recall_at_half < 0.70 AND best.step NOT BETWEEN 45 AND 55 AS claim_held
FROM curve half JOIN curve best USING (model_name) WHERE half.step = 50 AND best.is_optimal
"""


def _isotonic_ctes(source: str) -> str:
    """Return CTEs for isotonic blocks: the lower convex hull edges of cumulative positives against cumulative rows."""
    return f"""{SCORED_CTES}, points AS (
    SELECT DISTINCT model_name, score, count(*) OVER up AS n, sum(label) OVER up::BIGINT AS p
    FROM {source} WINDOW up AS (PARTITION BY model_name ORDER BY score)
), hull AS (
    SELECT *, false AS done FROM points
    UNION ALL
    SELECT model_name, score, n, p, bool_and(is_corner) OVER (PARTITION BY model_name)
    FROM (SELECT *, coalesce((p - lag(p, 1, 0) OVER up) * (lead(n) OVER up - n)
                             < (lead(p) OVER up - p) * (n - lag(n, 1, 0) OVER up), true) AS is_corner
          FROM hull WHERE NOT done WINDOW up AS (PARTITION BY model_name ORDER BY score))
    QUALIFY is_corner
), blocks AS (
    SELECT model_name, block,
           (SELECT min(score) FROM points
            WHERE points.model_name = edges.model_name AND points.n > edges.n - edges.n_rows) AS score_low,
           score AS score_high, n_rows, n_positive, n_positive / n_rows AS probability
    FROM (SELECT *, row_number() OVER up::INT AS block, n - lag(n, 1, 0) OVER up AS n_rows,
                 p - lag(p, 1, 0) OVER up AS n_positive
          FROM hull WHERE done WINDOW up AS (PARTITION BY model_name ORDER BY score)) edges
)"""


ISOTONIC_MAP = f"{_isotonic_ctes('scored')} SELECT * FROM blocks"

_FIT_PERIOD_FILTER = "scored_at < TIMESTAMP '2026-05-01'"

CHECK_CALIBRATION = f"""{_isotonic_ctes(f"(SELECT * FROM scored WHERE {_FIT_PERIOD_FILTER})")}, knots AS (
    SELECT DISTINCT model_name, unnest([score_low, score_high]) AS x, probability AS y FROM blocks
), later AS (SELECT * FROM scored WHERE NOT {_FIT_PERIOD_FILTER} AND model_name IN (SELECT model_name FROM knots)), mapped AS (
    SELECT later.model_name, label,
           coalesce(lo.y + (hi.y - lo.y) * ((later.score - lo.x) / (hi.x - lo.x)), lo.y, hi.y) AS score
    FROM later ASOF LEFT JOIN knots lo ON later.model_name = lo.model_name AND later.score >= lo.x
               ASOF LEFT JOIN knots hi ON later.model_name = hi.model_name AND later.score < hi.x
)
SELECT model_name, {_round_metric("raw.roc_auc")} AS auc_before, {_round_metric("fitted.roc_auc")} AS auc_after,
       {_round_metric("raw.brier")} AS brier_before, {_round_metric("fitted.brier")} AS brier_after,
       coalesce(abs(auc_after - auc_before) < 0.00495 AND brier_after <= brier_before, false) AS claim_held
FROM {_ranking_metrics_query("model_name", "later")} raw JOIN {_ranking_metrics_query("model_name", "mapped")} fitted USING (model_name)
"""
