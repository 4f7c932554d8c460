"""Shared SQL fragments for the DuckDB reference queries.

The queries favour simplicity over scalability so that their implementation is independent of the
jobs they validate. Spark never runs them.
"""

from __future__ import annotations

from collections.abc import Iterable

from holdfast.spec import SUBSCRIBERS as SPEC


def render_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``@`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.replace("@", name) for name in names)


def union_each(template: str, names: Iterable[str]) -> str:
    return render_each(f"({template})", names, "\nUNION ALL ")


def share(numerator: str, denominator: str, default: str = "0") -> str:
    """Return SQL for a ratio of counts, rounded half up to 4 decimals using integer arithmetic."""
    ten_thousandths = f"(20000 * ({numerator})::HUGEINT + ({denominator})) // nullif(2 * ({denominator}), 0)"
    return f"coalesce(({ten_thousandths})::DOUBLE / 10000, {default})"


def finite_or_null(column: str) -> str:
    return f"CASE WHEN isfinite({column}::DOUBLE) THEN {column} END"


def with_defaults(table: str) -> str:
    fills = ", ".join(
        f"coalesce({name}, '{fill}') AS {name}" for name, fill in SPEC.fills.items()
    )
    return f"(SELECT * REPLACE ({fills}) FROM {table})"


COLUMNS = ", ".join(SPEC.columns)
IS_CHURNED = "customer_status = 'Churned'"
IS_STAYED = "customer_status = 'Stayed'"
IS_JOINED = "customer_status = 'Joined'"
IS_LABELLED = "customer_status IN ('Churned', 'Stayed')"
BASELINE_RULE = "coalesce(contract = 'Month-to-Month', false)"

IS_COMPLETE = (
    f"coalesce({render_each('@ IS NOT NULL', SPEC.categorical, ' AND ')} "
    f"AND {render_each('isfinite(@::DOUBLE)', SPEC.numeric, ' AND ')}, false)"
)
COMPLETE_CUSTOMERS = (
    f"(SELECT * FROM {with_defaults('subscribers')} WHERE {IS_COMPLETE})"
)

NUMERIC_TEXT_COLUMNS = ("age", "monthly_charge", "total_charges")
_BOOLEAN_COLUMNS = [
    field.name for field in SPEC.fields if field.allowed == ("Yes", "No")
]


def parse_numeric(column: str) -> str:
    pattern = " *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *"
    return f"(CASE WHEN regexp_full_match({column}, '{pattern}') THEN try_cast(trim({column}) AS DOUBLE) END)"


def conform_feature(name: str, table_alias: str) -> str:
    """Return SQL that casts a feature of ``subscriber_dump``, aliased as ``table_alias``, to its model type."""
    value = f"{table_alias}.{name}"
    if name in NUMERIC_TEXT_COLUMNS:
        value = parse_numeric(value)
    if name in SPEC.numeric:
        return f"({finite_or_null(value)})::DOUBLE"
    if name in _BOOLEAN_COLUMNS:
        value = f"(CASE WHEN {value} THEN 'Yes' WHEN NOT {value} THEN 'No' END)"
    return f"coalesce({value}, '{SPEC.fills[name]}')" if name in SPEC.fills else value


def violates_schema(name: str, table_alias: str) -> str:
    should_validate = (
        f"{table_alias}.{name} IS NOT NULL" if name in SPEC.numeric else "true"
    )
    return f"({should_validate} AND {conform_feature(name, table_alias)} IS NULL)"
