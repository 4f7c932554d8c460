"""Expected results of the profiling jobs, expressed in DuckDB SQL."""

from holdfast.plans.common_sql import (
    IS_CHURNED,
    IS_JOINED,
    IS_LABELLED,
    SPEC,
    IS_STAYED,
    render_each,
    with_defaults,
    finite_or_null,
    union_each,
)

_PROFILED_COLUMNS = ("gender", "contract", "state", "internet_type")
_REPORT_FILTERS = ("gender", "state", "contract", "internet_type")

PROFILE_DISTRIBUTIONS = union_each(
    """SELECT '@' AS column_name, @ AS category, count(*) AS total_count,
              100 * count(*) / (SELECT count(*) FROM subscribers) AS percentage
       FROM subscribers GROUP BY @""",
    _PROFILED_COLUMNS,
)

PROFILE_NONNULL = union_each(
    """SELECT '@' AS column_name, @ AS category, count(@) AS total_count,
              100 * count(@) / (SELECT count(*) FROM subscribers) AS percentage
       FROM subscribers GROUP BY @""",
    (*_PROFILED_COLUMNS, "payment_method", "value_deal"),
)

PROFILE_STATUS_REVENUE = f"""
SELECT *, 100 * total_revenue / nullif(sum(total_revenue) OVER (), 0) AS percentage_revenue
FROM (SELECT customer_status, count(*) AS total_count, sum({finite_or_null("total_revenue")}) AS total_revenue
      FROM subscribers GROUP BY customer_status)
"""


def churn_rate_by_contract(table: str) -> str:
    return f"""
SELECT contract, count(*) AS customers, count(*) FILTER ({IS_CHURNED}) AS churned,
       100 * churned / customers AS churn_rate_pct
FROM {table} WHERE {IS_LABELLED} GROUP BY contract
"""


CHURN_RATE_BY_CONTRACT = churn_rate_by_contract("subscribers")

CHURN_REASONS = f"""
SELECT churn_category, churn_reason, count(*) AS customers, 100 * count(*) / sum(count(*)) OVER () AS pct_of_churners
FROM {with_defaults("subscribers")} WHERE {IS_CHURNED} GROUP BY churn_category, churn_reason
"""

CHURN_SEGMENT_TOTALS = f"""
SELECT coalesce(nullif(concat_ws(',', {render_each("CASE WHEN grouping(@) = 0 THEN '@' END", _REPORT_FILTERS)}), ''), 'all')
           AS grouped_by,
       {render_each("@", _REPORT_FILTERS)}, count(*) AS customers, count(*) FILTER ({IS_JOINED}) AS joined,
       count(*) FILTER ({IS_CHURNED}) AS churned, count(*) FILTER ({IS_STAYED}) AS stayed,
       100 * churned / nullif(churned + stayed, 0) AS churn_rate_pct,
       coalesce(sum({finite_or_null("total_revenue")}) FILTER ({IS_CHURNED}), 0) AS churned_revenue
FROM {with_defaults("subscribers")} GROUP BY CUBE ({render_each("@", _REPORT_FILTERS)}) HAVING count(*) > 0
"""

_MEANS = union_each(
    f"""SELECT '@' AS feature, avg({finite_or_null("@")}) FILTER ({IS_CHURNED}) AS churned,
               avg({finite_or_null("@")}) FILTER ({IS_STAYED}) AS stayed FROM subscribers""",
    SPEC.numeric,
)

CLASS_MEANS = f"""
WITH means AS (SELECT *, churned / nullif(stayed, 0) AS ratio FROM ({_MEANS}))
SELECT feature, round(churned::DECIMAL(38, 9), 2)::DOUBLE AS mean_churned,
       round(stayed::DECIMAL(38, 9), 2)::DOUBLE AS mean_stayed, ratio,
       coalesce(abs(ratio - (SELECT ratio FROM means WHERE feature = 'tenure_in_months')) < 0.10, false)
           AS explained_by_tenure
FROM means
"""


def _mode_subquery(name: str) -> str:
    is_valid = (
        f"isfinite({name}::DOUBLE)" if name in SPEC.numeric else f"{name} IS NOT NULL"
    )
    return (
        f"(SELECT {name} FROM subscribers WHERE {IS_LABELLED} AND {is_valid} "
        f"GROUP BY {name} ORDER BY count(*) DESC, {name} LIMIT 1) AS {name}"
    )


MODAL_PROFILE = f"SELECT {', '.join(map(_mode_subquery, SPEC.features))}"

CATEGORY_DOMAINS = union_each(
    f"""SELECT '@' AS feature, @ AS category, row_number() OVER (ORDER BY @)::INT AS position
        FROM subscribers WHERE {IS_LABELLED} AND @ IS NOT NULL GROUP BY @""",
    SPEC.categorical,
)

CUSTOMER_LIFETIME_VALUE = f"""
WITH known AS (SELECT * FROM subscribers WHERE ({IS_LABELLED} OR {IS_JOINED}) AND tenure_in_months >= 0), hazards AS (
    SELECT plan, month, avg(({IS_CHURNED} AND tenure_in_months = month)::INT) AS hazard
    FROM (SELECT DISTINCT contract AS plan, tenure_in_months AS month FROM known)
    JOIN known ON contract IS NOT DISTINCT FROM plan AND tenure_in_months >= month GROUP BY ALL
), chances AS (
    SELECT *, product(1 - coalesce(hazard, 0)) OVER (PARTITION BY customer_id ORDER BY k) AS chance
    FROM (SELECT *, unnest(range(1, 37)) AS k FROM known WHERE NOT {IS_CHURNED})
    LEFT JOIN hazards ON contract IS NOT DISTINCT FROM plan AND month = tenure_in_months + k
)
SELECT customer_id, contract, tenure_in_months, sum(chance) AS expected_months,
       expected_months * any_value({finite_or_null("monthly_charge")}) AS lifetime_value
FROM chances GROUP BY customer_id, contract, tenure_in_months
"""
