"""Numeric expressions for parsing dirty input, safe arithmetic and report formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.expressions import quoted, sql_literal

# Spark's cast also accepts '55d', 'NaN' and hexadecimal floats, so strings are validated with a regex first.
PLAIN_INTEGER = r"\A-?[0-9]++\z"
PLAIN_NUMBER = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
NUMERIC_TEXT = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"

REPORT_DECIMALS = 4


def finite_sql(expression: str) -> str:
    """Return a SQL predicate that is true for finite values. Spark orders NaN above infinity, so one check suffices."""
    return f"abs(double({expression})) < double('inf')"


def is_finite(col_name: str) -> Column:
    """Check whether a column is finite: false for NaN and +/-infinity, null for null."""
    return F.expr(finite_sql(quoted(col_name)))


def finite_or_null(col_name: str) -> Column:
    """Cast a numeric column to double, replacing NaN and +/-infinity with null."""
    return F.expr(
        f"CASE WHEN {finite_sql(quoted(col_name))} THEN double({quoted(col_name)}) END"
    )


def parse_numeric_text(col_name: str) -> Column:
    """Parse strings such as ``' 41 '``, ``'+41'`` or ``'4.1e1'`` as doubles; null if invalid or non-finite."""
    cast_sql = f"try_cast({quoted(col_name)} AS double)"
    return F.expr(
        f"CASE WHEN {quoted(col_name)} RLIKE {sql_literal(NUMERIC_TEXT)} AND {finite_sql(cast_sql)} THEN {cast_sql} END"
    )


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``100 * numerator / denominator``, or null if the denominator is 0."""
    return F.try_divide(numerator * 100.0, denominator)


def round_for_report(value: Column | str) -> Column:
    """Round a ratio or probability half-up to ``REPORT_DECIMALS`` decimal places."""
    return F.round(value, REPORT_DECIMALS)


def logistic(margin: Column) -> Column:
    return 1.0 / (1.0 + F.exp(-margin))


def interpolate_linear(x_col: str, segment_col: str) -> Column:
    """Interpolate at ``x_col`` from ``x0, y0`` to ``x1, y1`` of the struct ``segment_col``, clamping at both ends."""
    x0, y0, x1, y1 = (
        f"{quoted(segment_col)}.{field}" for field in ("x0", "y0", "x1", "y1")
    )
    x = quoted(x_col)
    return F.expr(f"""CASE WHEN {x} <= {x0} THEN {y0} WHEN {x} >= {x1} THEN {y1}
                 ELSE {y0} + ({y1} - {y0}) * (({x} - {x0}) / ({x1} - {x0})) END""")


def format_plain_decimal(col_name: str) -> Column:
    """Format a double losslessly, without the scientific notation Spark uses for large and small values."""
    text = F.col(quoted(col_name)).cast("string")
    fixed_point = F.regexp_replace(
        F.format_string("%.330f", quoted(col_name)), r"\.?0+\z", ""
    )
    return F.when(text.contains("E"), fixed_point).otherwise(text)
