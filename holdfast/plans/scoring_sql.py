"""Expected results of the scoring jobs, expressed in DuckDB SQL. Margins are summed term by term through a join."""

from holdfast.plans.common_sql import (
    IS_CHURNED,
    COLUMNS,
    COMPLETE_CUSTOMERS,
    IS_COMPLETE,
    IS_JOINED,
    IS_LABELLED,
    BASELINE_RULE,
    SPEC,
    IS_STAYED,
    with_defaults,
    share,
    union_each,
)
from holdfast.plans.loading_sql import PRODUCTION_UPSERT
from holdfast.plans.profiling_sql import MODAL_PROFILE
from holdfast.spec import Field


def _validation_rule_row(field: Field) -> str:
    default, low, high = (
        "NULL" if value is None else f"'{value}'"
        for value in (field.default, field.low, field.high)
    )
    allowed = f"{list(field.allowed)}::VARCHAR[]"
    return f"('{field.name}', '{field.dtype}', {default}, {allowed}, {low}::DOUBLE, {high}::DOUBLE)"


_FEATURE_VALUES = ", ".join(
    f"max({'number' if field.is_number else 'text'}) FILTER (field = '{field.name}')::{field.dtype} AS {field.name}"
    for field in SPEC.feature_fields
)

REQUEST_CTES = f"""
WITH rules(field, dtype, fallback, allowed, low, high) AS (VALUES {", ".join(map(_validation_rule_row, SPEC.feature_fields))}),
requests AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS object
    FROM scoring_requests
), members AS (
    SELECT request_id, key AS field, type AS kind, value ->> '$' AS given FROM requests, json_each(object)
    QUALIFY row_number() OVER (PARTITION BY request_id, key ORDER BY id DESC) = 1
), fields AS (
    SELECT request_id, field, kind IS NULL AS absent, if(kind IS NULL, fallback, given) AS text,
           CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR regexp_full_match(text, '-?[0-9]+([.][0-9]+)?')
                THEN try_cast(text AS DOUBLE) END AS number,
           CASE WHEN kind IS NULL THEN CASE WHEN fallback IS NULL THEN 'missing' END
                WHEN dtype = 'string' AND kind != 'VARCHAR' THEN 'type'
                WHEN dtype != 'string' AND NOT coalesce(isfinite(number), false) THEN 'type'
                WHEN dtype = 'int' AND number != floor(number) THEN 'type'
                WHEN len(allowed) > 0 AND NOT list_contains(allowed, text) THEN 'value'
                WHEN number < low OR number > high THEN 'value' END AS problem
    FROM (SELECT * FROM requests, rules WHERE object IS NOT NULL) LEFT JOIN members USING (request_id, field)
), problems AS (
    SELECT request_id, field, problem FROM fields WHERE problem IS NOT NULL
    UNION ALL SELECT request_id, 'body', 'malformed' FROM requests WHERE object IS NULL
), records AS (
    SELECT request_id, {_FEATURE_VALUES}, count(*) FILTER (absent)::INT AS n_defaulted
    FROM fields ANTI JOIN problems USING (request_id) GROUP BY request_id
)"""

_TERMS_CTE = "terms AS (SELECT * FROM model_terms SEMI JOIN served USING (bundle_id))"
_BUNDLES_NEWEST_FIRST = "SELECT * FROM model_bundles ORDER BY bundle_id DESC"
_CURRENT_MODEL_CTES = f"served AS ({_BUNDLES_NEWEST_FIRST} LIMIT 1), {_TERMS_CTE}"
_PREVIOUS_MODEL_CTES = f"served AS (SELECT * FROM ({_BUNDLES_NEWEST_FIRST} LIMIT 2) ORDER BY bundle_id LIMIT 1), {_TERMS_CTE}"


def _prediction_ctes(
    table: str, key: str, model_ctes: str = _CURRENT_MODEL_CTES
) -> str:
    """Build the CTEs ``margins`` (per fold) and ``decided`` (``table`` with the uncalibrated model's predictions)."""
    numeric_sql = union_each(
        f"SELECT {key}, '@', NULL, @::DOUBLE FROM {table}", SPEC.numeric
    )
    categorical_sql = union_each(
        f"SELECT {key}, '@', @, NULL FROM {table}", SPEC.categorical
    )
    return f"""{model_ctes}, cells({key}, feature, text, number) AS (
    SELECT {key}, 'intercept', NULL::VARCHAR, NULL::DOUBLE FROM {table} UNION ALL {numeric_sql} UNION ALL {categorical_sql}
), addends AS (
    SELECT *, CASE WHEN feature = 'intercept' OR text = category THEN weight
                   ELSE coalesce(weight * (number - center) / if(spread = 0, 1, spread), 0) END AS addend
    FROM cells JOIN terms USING (feature) WHERE isfinite(center) AND isfinite(spread) AND isfinite(weight)
), margins AS (
    SELECT {key}, fold, sum(addend ORDER BY feature, category) AS margin FROM addends GROUP BY ALL
), decided AS (
    SELECT {table}.*, 1 / (1 + exp(-coalesce(margin, 0))) AS probability, probability >= threshold AS will_churn,
           threshold, model_name, {BASELINE_RULE} AS rule_baseline_would_flag
    FROM {table} LEFT JOIN (SELECT * FROM margins WHERE fold = 0) USING ({key}), served
)"""


RESPONSE_COLUMNS = "round(probability, 4) AS churn_probability, will_churn, threshold, model_name, rule_baseline_would_flag"
SCORED_REQUEST_CTES = f"{REQUEST_CTES}, {_prediction_ctes('records', 'request_id')}"

RECORD_VALIDATION = f"{REQUEST_CTES} SELECT * FROM problems"

RECORD_DEFAULTS = f"{REQUEST_CTES} SELECT * FROM records"

UNSEEN_CATEGORIES = f"""{REQUEST_CTES}, {_CURRENT_MODEL_CTES}
SELECT feature, category, count(*) AS n_requests, count(*) / (SELECT count(*) FROM records) AS share
FROM ({union_each("SELECT '@' AS feature, @ AS category FROM records", SPEC.categorical)})
ANTI JOIN (SELECT * FROM terms WHERE fold = 0) USING (feature, category) GROUP BY feature, category
"""

_MOMENTS = union_each(
    """SELECT '@' AS feature, if(min(@) < max(@), avg(@), min(@)) AS mean, nullif(stddev_pop(@), 0) AS deviation
       FROM known""",
    SPEC.numeric,
)

FEATURE_DRIFT = f"""{REQUEST_CTES}, known AS (SELECT * FROM {COMPLETE_CUSTOMERS} WHERE {IS_LABELLED}),
sides AS (SELECT *, true AS trained FROM known UNION ALL BY NAME SELECT *, false AS trained FROM records),
cells AS (
    {union_each("SELECT trained, '@' AS feature, @ AS category FROM sides", SPEC.categorical)}
    UNION ALL
    SELECT trained, feature,
           greatest(-7, least(6, floor((number - coalesce(mean, 0)) / coalesce(deviation, 1) * 2)))::INT::VARCHAR
    FROM ({union_each("SELECT trained, '@' AS feature, @::DOUBLE AS number FROM sides", SPEC.numeric)})
    JOIN ({_MOMENTS}) USING (feature)
), shares AS (
    SELECT *, (a + 0.5) / sum(a + 0.5) OVER same AS p, (b + 0.5) / sum(b + 0.5) OVER same AS q
    FROM (SELECT feature, count(*) FILTER (trained) AS a, count(*) - a AS b FROM cells GROUP BY feature, category)
    WINDOW same AS (PARTITION BY feature)
)
SELECT feature, sum(a)::BIGINT AS n_training, sum(b)::BIGINT AS n_served,
       CASE WHEN n_training > 0 AND n_served > 0 THEN sum((p - q) * ln(p / q)) END AS stability_index,
       CASE WHEN stability_index < 0.1 THEN 'stable' WHEN stability_index < 0.25 THEN 'drifting'
            WHEN stability_index >= 0.25 THEN 'shifted' END AS verdict
FROM shares GROUP BY feature
"""

SCORE_REQUESTS = (
    f"{SCORED_REQUEST_CTES} SELECT request_id, {RESPONSE_COLUMNS} FROM decided"
)

BATCH_SUMMARY = f"""{SCORED_REQUEST_CTES}
SELECT batch_id, count(probability) AS n, count(*) - count(probability) AS n_rejected,
       count(*) FILTER (will_churn) AS n_flagged, (SELECT threshold FROM served) AS threshold
FROM requests LEFT JOIN decided USING (request_id) WHERE batch_id IS NOT NULL GROUP BY batch_id
"""

_ACTIVE_CUSTOMERS_CTE = f"WITH active AS (SELECT * FROM {COMPLETE_CUSTOMERS} WHERE {IS_STAYED} OR {IS_JOINED})"
_SCORED_ACTIVE_CTES = (
    f"{_ACTIVE_CUSTOMERS_CTE}, {_prediction_ctes('active', 'customer_id')}"
)

_CALIBRATION_CTES = """knots AS (
    SELECT fold, margin AS x, probability AS y FROM model_knots SEMI JOIN served USING (bundle_id)
    WHERE isfinite(margin) AND isfinite(probability)
), members AS (
    SELECT customer_id, fold, coalesce(margin, 0) AS margin
    FROM (SELECT DISTINCT customer_id, fold FROM active, (SELECT DISTINCT fold FROM knots))
    LEFT JOIN margins USING (customer_id, fold)
), means AS (
    SELECT customer_id, avg(coalesce(lo.y + (hi.y - lo.y) * (margin - lo.x) / (hi.x - lo.x), lo.y, hi.y)) AS mean
    FROM members ASOF LEFT JOIN knots lo ON members.fold = lo.fold AND margin >= lo.x
                 ASOF LEFT JOIN knots hi ON members.fold = hi.fold AND margin < hi.x
    GROUP BY customer_id
)"""

_CALIBRATED_ACTIVE_CTES = f"{_SCORED_ACTIVE_CTES}, {_CALIBRATION_CTES}"


def flagged_customers_query(customers: str) -> str:
    """Build a query for the complete, active customers that the calibrated model flags.

    ``customers`` must already have defaults filled. The ``mean`` column holds the calibrated probability.
    """
    active_cte = f"active AS (SELECT * FROM {customers} WHERE {IS_COMPLETE} AND ({IS_STAYED} OR {IS_JOINED}))"
    return f"""(WITH {active_cte}, {_prediction_ctes("active", "customer_id")}, {_CALIBRATION_CTES}
    SELECT * FROM decided JOIN means USING (customer_id) WHERE mean >= threshold)"""


CALIBRATED_SCORING = f"""{_CALIBRATED_ACTIVE_CTES}
SELECT customer_id, round(mean, 4) AS churn_probability, mean >= threshold AS will_churn, threshold, model_name,
       rule_baseline_would_flag
FROM decided LEFT JOIN means USING (customer_id)
"""

RULE_DISAGREEMENT = f"""{_SCORED_ACTIVE_CTES}
SELECT customer_id, contract, round(probability, 4) AS churn_probability, will_churn, rule_baseline_would_flag
FROM decided WHERE will_churn != rule_baseline_would_flag
"""

BUDGET_TARGET_LIST = f"""{_SCORED_ACTIVE_CTES}
SELECT customer_id, probability AS churn_probability,
       row_number() OVER (ORDER BY probability DESC, customer_id) AS contact_rank
FROM decided QUALIFY contact_rank <= (count(*) OVER () + 9) // 10
"""

VALUE_TARGET_LIST = f"""{_CALIBRATED_ACTIVE_CTES}
SELECT customer_id, mean AS churn_probability, 25 / (3 * monthly_charge) AS break_even,
       mean * (3 * monthly_charge) - 25 AS expected_gain, mean >= threshold AS will_churn
FROM decided JOIN means USING (customer_id) WHERE expected_gain > 0
"""

SCORE_REASONS = f"""{_SCORED_ACTIVE_CTES}, parts AS (
    SELECT customer_id, feature, text AS category, number,
           coalesce(part, 0) - avg(coalesce(part, 0)) OVER (PARTITION BY feature) AS added_log_odds
    FROM cells LEFT JOIN (SELECT customer_id, feature, sum(addend) AS part FROM addends WHERE fold = 0 GROUP BY ALL)
    USING (customer_id, feature)
)
SELECT customer_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY added_log_odds DESC, feature)::INT AS reason_rank,
       feature, category, number, added_log_odds
FROM parts SEMI JOIN (SELECT * FROM decided WHERE will_churn) USING (customer_id)
WHERE added_log_odds > 1e-9 QUALIFY reason_rank <= 3
"""

MODEL_CHANGEOVER = f"""
SELECT now.contract, count(*) AS customers, count(*) FILTER (past.will_churn AND now.will_churn) AS still_flagged,
       count(*) FILTER (past.will_churn < now.will_churn) AS newly_flagged,
       count(*) FILTER (past.will_churn > now.will_churn) AS no_longer_flagged,
       avg(now.probability - past.probability) AS mean_shift,
       max(abs(now.probability - past.probability)) AS largest_shift
FROM ({_SCORED_ACTIVE_CTES} SELECT * FROM decided) now
JOIN ({_ACTIVE_CUSTOMERS_CTE}, {_prediction_ctes("active", "customer_id", _PREVIOUS_MODEL_CTES)} SELECT * FROM decided) past USING (customer_id)
GROUP BY now.contract
"""

REVENUE_AT_RISK = f"""{_SCORED_ACTIVE_CTES}
SELECT state, contract, count(*) AS customers, count(*) FILTER (will_churn) AS flagged,
       sum(monthly_charge) AS monthly_revenue, coalesce(sum(monthly_charge) FILTER (will_churn), 0) AS flagged_revenue,
       sum(probability * monthly_charge) AS expected_loss
FROM decided GROUP BY state, contract
"""

TARGET_LIST = f"""{_SCORED_ACTIVE_CTES}
SELECT {COLUMNS}, 1 AS customer_status_predicted FROM decided WHERE {IS_JOINED} AND probability > 0.5
"""

JOINED_OUTCOME_REVIEW = f"""{_SCORED_ACTIVE_CTES}, outcomes AS (
    SELECT customer_id, {IS_CHURNED} AS gone FROM ({PRODUCTION_UPSERT}) WHERE {IS_LABELLED}
), counts AS (
    SELECT strategy, count(gone) AS n_resolved, count(customer_id) - count(gone) AS n_pending,
           count(gone) FILTER (if(strategy = 'model', will_churn, rule_baseline_would_flag)) AS contacted,
           count(*) FILTER (gone AND if(strategy = 'model', will_churn, rule_baseline_would_flag)) AS caught,
           count(*) FILTER (gone) - caught AS missed
    FROM (VALUES ('model'), ('rule')) names(strategy)
    LEFT JOIN (SELECT * FROM decided LEFT JOIN outcomes USING (customer_id) WHERE {IS_JOINED}) ON true GROUP BY strategy
)
SELECT strategy, n_resolved, n_pending, contacted, missed, (contacted + 8 * missed)::DOUBLE AS expected_cost,
       {share("caught", "caught + missed")} AS recall, {share("caught", "contacted")} AS precision
FROM counts
"""

_OVERRIDES = ", ".join(
    f"coalesce(scenario.{name}, typical.{name}) AS {name}" for name in SPEC.features
)

WHAT_IF_SCORING = f"""
WITH merged AS (
    SELECT scenario_id, {_OVERRIDES}, churn_category, churn_reason
    FROM (SELECT * FROM what_if_scenarios UNION ALL BY NAME SELECT * FROM subscribers WHERE false) scenario,
         ({MODAL_PROFILE}) typical
), complete AS (SELECT * FROM {with_defaults("merged")} WHERE {IS_COMPLETE}), {_prediction_ctes("complete", "scenario_id")}
SELECT scenario_id, probability AS churn_probability, will_churn,
       will_churn != rule_baseline_would_flag AS disagrees_with_rule
FROM what_if_scenarios LEFT JOIN decided USING (scenario_id)
"""
