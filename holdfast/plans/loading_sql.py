"""Expected results of the loading jobs, expressed in DuckDB SQL."""

from holdfast.plans.common_sql import (
    COLUMNS,
    IS_JOINED,
    IS_LABELLED,
    SPEC,
    with_defaults,
    finite_or_null,
)
from holdfast.plans.profiling_sql import CHURN_RATE_BY_CONTRACT, CHURN_REASONS

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",\\r\\n]*)'
_NUMERIC_PATTERNS = {"int": "-?[0-9]+", "double": "-?[0-9]+([.][0-9]+)?"}

_HAS_INVALID_NUMBER = " OR ".join(
    f"(cells[{n}] IS NOT NULL AND (NOT regexp_full_match(cells[{n}], '{_NUMERIC_PATTERNS[field.dtype]}') "
    f"OR try_cast(cells[{n}] AS {field.dtype}) IS NULL))"
    for n, field in enumerate(SPEC.fields, start=1)
    if field.is_number
)
_TYPED_COLUMNS = ", ".join(
    f"CASE WHEN problem IS NULL THEN try_cast(cells[{n}] AS {field.dtype}) END AS {field.name}"
    for n, field in enumerate(SPEC.fields, start=1)
)

SPLIT_LINES_CTE = f"""
WITH split AS (
    SELECT file_name, line_no,
           regexp_full_match(raw_line, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN}){{{len(SPEC.fields) - 1}}}') AS is_record,
           [nullif(CASE WHEN cell[1] = '"' THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
            FOR cell IN regexp_extract_all(raw_line || ',', '{_CSV_FIELD_PATTERN},', 1)] AS cells
    FROM extract_lines WHERE line_no != 1 AND raw_line != ''
)"""

CSV_INGEST = f"""{SPLIT_LINES_CTE}, judged AS (
    SELECT *, CASE WHEN NOT is_record THEN 'fields' WHEN {_HAS_INVALID_NUMBER} THEN 'number' END AS problem FROM split
)
SELECT file_name, line_no, problem, {_TYPED_COLUMNS} FROM judged
"""

WAREHOUSE_BUILD = f"""
SELECT file_name, {COLUMNS} FROM {with_defaults(f"({CSV_INGEST})")} WHERE problem IS NULL
WINDOW file AS (PARTITION BY file_name)
QUALIFY count(*) OVER file >= 50 AND count(*) OVER file = count(DISTINCT customer_id) OVER file
"""

FILL_DEFAULTS = f"SELECT * FROM {with_defaults('subscribers')}"

LABELLED_COHORT = f"SELECT * EXCLUDE (churn_category, churn_reason) FROM {with_defaults('subscribers')} WHERE {IS_LABELLED}"

SCORING_COHORT = f"SELECT * EXCLUDE (churn_category, churn_reason) FROM {with_defaults('subscribers')} WHERE {IS_JOINED}"

PRODUCTION_UPSERT = f"""
WITH versions AS (SELECT * FROM subscribers UNION ALL BY NAME SELECT * FROM subscriber_updates)
SELECT {COLUMNS}, update_id FROM {with_defaults("versions")} WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
"""


def _checksums_query(relation: str, column_types: dict[str, str]) -> str:
    def build_column_query(name: str, dtype: str) -> str:
        value_expr, checksum_expr = (
            (f"nullif({name}, '')", f"length({name})")
            if dtype == "string"
            else (name, finite_or_null(name))
        )
        return (
            f"SELECT '{relation}' AS relation, '{name}' AS column_name, count(*) AS n_rows, "
            f"count({value_expr}) AS n_filled, coalesce(sum({checksum_expr}), 0)::DOUBLE AS checksum FROM {relation}"
        )

    return "\nUNION ALL ".join(
        build_column_query(*entry) for entry in column_types.items()
    )


_COHORT_TYPES = {
    name: dtype for name, dtype in SPEC.types.items() if name not in SPEC.outcome
}
_REASON_TYPES = {
    "churn_category": "string",
    "churn_reason": "string",
    "customers": "int",
    "pct_of_churners": "double",
}
_RATE_TYPES = {
    "contract": "string",
    "customers": "int",
    "churned": "int",
    "churn_rate_pct": "double",
}

BI_EXPORT = f"""
WITH production AS ({FILL_DEFAULTS}), labelled_cohort AS ({LABELLED_COHORT}), scoring_cohort AS ({SCORING_COHORT}),
     churn_reasons AS ({CHURN_REASONS}), churn_rate_by_contract AS ({CHURN_RATE_BY_CONTRACT})
{_checksums_query("production", SPEC.types)}
UNION ALL {_checksums_query("labelled_cohort", _COHORT_TYPES)}
UNION ALL {_checksums_query("scoring_cohort", _COHORT_TYPES)}
UNION ALL {_checksums_query("churn_reasons", _REASON_TYPES)}
UNION ALL {_checksums_query("churn_rate_by_contract", _RATE_TYPES)}
"""
