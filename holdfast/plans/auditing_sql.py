"""DuckDB reference queries for the auditing jobs."""

from holdfast.plans.common_sql import (
    IS_CHURNED,
    COLUMNS,
    IS_JOINED,
    IS_LABELLED,
    NUMERIC_TEXT_COLUMNS,
    SPEC,
    IS_STAYED,
    conform_feature,
    render_each,
    with_defaults,
    finite_or_null,
    parse_numeric,
    share,
    union_each,
    violates_schema,
)
from holdfast.plans.loading_sql import SPLIT_LINES_CTE
from holdfast.spec import INTERNET_SERVICE_COLUMNS


def _nonnull_rate(column: str, condition: str) -> str:
    return share(
        f"count({column}) FILTER ({condition})",
        f"count(*) FILTER ({condition})",
        "NULL",
    )


def _mean(column: str, condition: str) -> str:
    return f"avg({finite_or_null(column)}) FILTER ({condition})"


def _rounded_mean(column: str, condition: str) -> str:
    return f"round(({_mean(column, condition)})::DECIMAL(38, 9), 2)::DOUBLE"


def _class_mean_ratio(column: str) -> str:
    return f"{_mean(column, IS_CHURNED)} / nullif({_mean(column, IS_STAYED)}, 0)"


_CLASS_RATE_EXPRS = f"""
       {share(f"count(*) FILTER ({IS_CHURNED})", f"count(*) FILTER ({IS_LABELLED})", "NULL")} AS churn_rate,
       {share(f"count(*) FILTER ({IS_STAYED})", f"count(*) FILTER ({IS_LABELLED})", "NULL")} AS majority_class_accuracy"""

DATA_AUDIT = f"""
SELECT count(*) AS n_rows_raw, count(*) FILTER ({IS_LABELLED}) AS n_rows_modelling,
       count(*) FILTER ({IS_JOINED}) AS n_rows_scoring,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM subscriber_dump)) AS duplicate_customer_ids,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM subscriber_dump)) AS exact_duplicate_rows,
       {_CLASS_RATE_EXPRS},
       {_nonnull_rate("churn_category", IS_CHURNED)} AS churn_category_nonnull_when_churned,
       {_nonnull_rate("churn_category", IS_STAYED)} AS churn_category_nonnull_when_stayed,
       {_nonnull_rate("churn_reason", IS_CHURNED)} AS churn_reason_nonnull_when_churned,
       {_nonnull_rate("churn_reason", IS_STAYED)} AS churn_reason_nonnull_when_stayed,
       count(*) FILTER ({IS_LABELLED} AND {render_each("@ IS NULL", INTERNET_SERVICE_COLUMNS, " AND ")}) AS internet_block_null_rows,
       count(*) FILTER ({IS_LABELLED} AND value_deal IS NULL) AS value_deal_null_rows,
       {_rounded_mean("tenure_in_months", IS_CHURNED)} AS mean_tenure_churned,
       {_rounded_mean("tenure_in_months", IS_STAYED)} AS mean_tenure_stayed,
       {_rounded_mean("total_revenue", IS_CHURNED)} AS mean_revenue_churned,
       {_rounded_mean("total_revenue", IS_STAYED)} AS mean_revenue_stayed,
       coalesce(abs({_class_mean_ratio("tenure_in_months")} - {_class_mean_ratio("total_revenue")}) < 0.10, false)
           AS revenue_gap_explained_by_tenure
FROM subscriber_dump
"""

_CELL_COLUMNS = ", ".join(
    f"cells[{n}] AS {name}" for n, name in enumerate(SPEC.columns, start=1)
)
_CLASS_FILTERS = {"churned": IS_CHURNED, "stayed": IS_STAYED}
_MEASURES = {
    "tenure": parse_numeric("tenure_in_months"),
    "revenue": parse_numeric("total_revenue"),
}
_NONNULL_RATES = ", ".join(
    f"avg(({column} IS NOT NULL)::INT) FILTER ({condition}) AS {column}_nonnull_when_{name}"
    for column in SPEC.outcome
    for name, condition in _CLASS_FILTERS.items()
)
_MEANS = ", ".join(
    f"{_mean(value, condition)} AS mean_{measure}_{name}"
    for measure, value in _MEASURES.items()
    for name, condition in _CLASS_FILTERS.items()
)
_HAS_INVALID_NUMBER = render_each(
    f"(@ IS NOT NULL AND {finite_or_null(parse_numeric('@'))} IS NULL)",
    SPEC.numeric,
    " OR ",
)

DELIVERY_AUDIT = f"""{SPLIT_LINES_CTE}
SELECT file_name, count(*) FILTER (NOT is_record) AS n_unreadable, count(*) FILTER ({_HAS_INVALID_NUMBER}) AS n_bad_number_rows,
       count(cells) AS n_rows_raw, count(*) FILTER ({IS_LABELLED}) AS n_rows_modelling,
       count(*) FILTER ({IS_JOINED}) AS n_rows_scoring, n_rows_raw - count(DISTINCT cells[:1]) AS duplicate_customer_ids,
       n_rows_raw - count(DISTINCT cells) AS exact_duplicate_rows,
       avg(({IS_CHURNED})::INT) FILTER ({IS_LABELLED}) AS churn_rate,
       avg(({IS_STAYED})::INT) FILTER ({IS_LABELLED}) AS majority_class_accuracy, {_NONNULL_RATES},
       count(*) FILTER ({IS_LABELLED} AND {render_each("@ IS NULL", INTERNET_SERVICE_COLUMNS, " AND ")}) AS internet_block_null_rows,
       count(*) FILTER ({IS_LABELLED} AND value_deal IS NULL) AS value_deal_null_rows, {_MEANS},
       coalesce(abs({" - ".join(map(_class_mean_ratio, _MEASURES.values()))}) < 0.10, false) AS revenue_gap_explained_by_tenure
FROM (SELECT DISTINCT file_name FROM extract_lines)
LEFT JOIN (SELECT *, {_CELL_COLUMNS} FROM (SELECT * REPLACE (if(is_record, cells, NULL) AS cells) FROM split))
USING (file_name) GROUP BY file_name
"""

STAGING_CHECK = union_each(
    """SELECT '@' AS table_name, count(*) AS n_rows, count(DISTINCT customer_id) AS n_customers,
              n_rows = n_customers AS customer_id_is_unique,
              CASE WHEN n_rows != n_customers THEN 'not_unique' WHEN n_rows < 6000 THEN 'too_few_rows'
                   ELSE 'ok' END AS verdict
       FROM @""",
    ("subscribers", "subscriber_dump"),
)

NULL_COUNTS = union_each(
    "SELECT '@' AS column_name, count(*) FILTER (@ IS NULL) AS null_count FROM subscribers",
    SPEC.columns,
)

NULL_COUNTS_WIDE = f"SELECT {render_each('count(*) FILTER (@ IS NULL) AS @_null_count', SPEC.columns)} FROM subscribers"

BASE_RATE = f"""
SELECT count(*) AS n_rows, count(*) FILTER ({IS_LABELLED}) AS n_labelled, count(*) FILTER ({IS_JOINED}) AS n_scoring,
       n_rows - n_labelled - n_scoring AS n_unassigned, {_CLASS_RATE_EXPRS}
FROM subscribers
"""

LEAKAGE_PROFILE = union_each(
    f"""SELECT '@' AS column_name, {_nonnull_rate("@", IS_CHURNED)} AS nonnull_when_churned,
               {_nonnull_rate("@", IS_STAYED)} AS nonnull_when_stayed,
               count(DISTINCT customer_status) = 2 AND count(DISTINCT (@ IS NULL) = ({IS_CHURNED})) = 1 AS separates
        FROM subscribers WHERE {IS_LABELLED}""",
    [name for name in SPEC.columns if name != SPEC.status],
)

STRUCTURAL_NULLS = f"""
SELECT internet_service, {render_each("(@ IS NULL)::INT", INTERNET_SERVICE_COLUMNS, " + ")} AS block_nulls, count(*) AS n_rows,
       count(*) FILTER (value_deal IS NULL) AS value_deal_null_rows
FROM subscribers WHERE {IS_LABELLED} GROUP BY ALL
"""

DUPLICATE_KEYS = f"""
SELECT customer_id, count(*) AS n_rows, count(*) - 1 AS n_extra, count(DISTINCT row({COLUMNS})) AS n_versions
FROM subscriber_dump GROUP BY customer_id HAVING count(*) > 1
"""

DUPLICATE_ROWS = f"SELECT {COLUMNS}, count(*) AS copies FROM subscriber_dump GROUP BY ALL HAVING count(*) > 1"


def _violations_query(name: str) -> str:
    examples = (
        f"array_to_string(list_sort(list(DISTINCT {name}))[1:5], '|')"
        if name in NUMERIC_TEXT_COLUMNS
        else "NULL"
    )
    return (
        f"SELECT '{name}' AS feature, count(*) AS n_violations, {examples}::VARCHAR AS examples "
        f"FROM subscriber_dump d WHERE {violates_schema(name, 'd')}"
    )


SCHEMA_VIOLATIONS = "\nUNION ALL ".join(map(_violations_query, SPEC.features))


def _differences_query(name: str) -> str:
    expected = finite_or_null(f"s.{name}") if name in SPEC.numeric else f"s.{name}"
    return (
        f"SELECT '{name}' AS feature, count(*) AS n_compared, "
        f"count(*) FILTER ({conform_feature(name, 'd')} IS DISTINCT FROM {expected}) AS n_different "
        f"FROM subscriber_dump d JOIN production s USING (customer_id)"
    )


READER_PARITY_CHECK = (
    f"WITH production AS {with_defaults('subscribers')}\n"
    + "\nUNION ALL ".join(map(_differences_query, SPEC.features))
)
