"""Parse and validate JSON scoring requests into complete feature rows or validation errors.

Every body is first parsed with its fields as strings, a fast path that accepts nearly all requests.
The rest are reparsed as variants, which preserve distinctions that strings lose: missing vs. null,
``5`` vs. ``"5"``, ``true`` vs. ``"true"``. All logic uses column expressions, so it works for both
batch and streaming DataFrames.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.expressions import pushdown_barrier, quoted, sql_literal
from holdfast.functions.numbers import PLAIN_NUMBER, finite_sql
from holdfast.operators.cleaning import ValidationResult
from holdfast.operators.reshape import aggregate_by_category, deduplicate_by_key
from holdfast.session import reliable_checkpoint
from holdfast.spec import SUBSCRIBERS, Field, TableSpec

ENVELOPE_COLUMNS = ("request_id", "batch_id", "caller", "sent_at")

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_SENTINEL = f"seal_{uuid.uuid4().hex}"

# Matches the start of a non-string JSON value read as text. Infinite numbers are rendered in quotes.
_NON_STRING_PATTERN = r'\A(?:[-0-9\[{"]|true|false)'


def _parse_body_sql(value_type: str, spec: TableSpec) -> str:
    """Build SQL that parses the body into an array of two structs: the payload, then the sentinel.

    Spark's parser stops after the first value and ignores trailing content. To detect that, we append a
    sentinel that clients cannot guess. It lands in second position only if the body is exactly one value.
    """
    fields_ddl = ", ".join(f"{quoted(name)} {value_type}" for name in spec.features)
    schema = sql_literal(f"array<struct<{fields_ddl}, {_SENTINEL} boolean>>")
    return f"""from_json('[' || body || ',{{"{_SENTINEL}":true}}]', {schema}, {_STRICT_JSON_OPTIONS})"""


def _text_sql(field: Field) -> str:
    return f"_sent.{quoted(field.name)}"


def _value_sql(field: Field) -> str:
    """Build SQL for the field's value, casting numbers to double and replacing null with the default."""
    text = _text_sql(field)
    value = f"try_cast({text} AS double)" if field.is_number else text
    return (
        value
        if field.default is None
        else f"if({text} IS NULL, {sql_literal(field.default)}, {value})"
    )


def _type_check_sql(field: Field) -> str:
    value = quoted(field.name)
    conditions = [f"{value} IS NOT NULL"]
    if field.is_number:
        conditions.append(finite_sql(value))
    if field.dtype == "int":
        conditions.append(f"{value} = rint({value})")
    return " AND ".join(conditions)


def _value_check_sql(field: Field) -> str:
    value = quoted(field.name)
    conditions = [
        (
            f"{value} BETWEEN {-(2**31)} AND {2**31 - 1}"
            if field.dtype == "int"
            else "true"
        )
    ]
    if field.allowed:
        conditions.append(f"{value} IN ({', '.join(map(sql_literal, field.allowed))})")
    if field.low is not None:
        conditions.append(f"{value} >= {sql_literal(field.low)}")
    if field.high is not None:
        conditions.append(f"{value} <= {sql_literal(field.high)}")
    return " AND ".join(conditions)


def _fast_path_check_sql(field: Field) -> str:
    """Build a predicate that is true if the text alone proves the field valid. Assumes no nulls in the body."""
    text = _text_sql(field)
    if field.is_number:
        unambiguous = f"{text} RLIKE {sql_literal(PLAIN_NUMBER)}"
    elif field.allowed and not any(
        re.match(_NON_STRING_PATTERN, value) for value in field.allowed
    ):
        unambiguous = "true"
    else:
        unambiguous = f"NOT {text} RLIKE {sql_literal(_NON_STRING_PATTERN)}"
    return f"({text} IS NULL OR {unambiguous}) AND {_type_check_sql(field)} AND {_value_check_sql(field)}"


def _validation_error_sql(field: Field) -> str:
    """Build SQL for the field's first error: 'missing', 'type' or 'value'. Requires the variant struct ``typed``."""
    text = _text_sql(field)
    variant = f"typed.{quoted(field.name)}"
    is_string = f"(schema_of_variant({variant}) <=> 'STRING')"
    type_matches = (
        f"(NOT {is_string} OR {text} RLIKE {sql_literal(PLAIN_NUMBER)})"
        if field.is_number
        else is_string
    )
    error_sql = f"""CASE WHEN {text} IS NULL AND {variant} IS NULL THEN {"'missing'" if field.default is None else "NULL"}
                       WHEN {text} IS NULL OR NOT ({type_matches} AND {_type_check_sql(field)}) THEN 'type'
                       WHEN NOT ({_value_check_sql(field)}) THEN 'value' END"""
    return f"named_struct('field', {sql_literal(field.name)}, 'problem', {error_sql})"


def validate_requests(requests: DataFrame, spec: TableSpec = SUBSCRIBERS) -> DataFrame:
    """Parse the JSON ``body`` and add the feature columns, ``n_defaulted`` and ``problems``.

    ``problems`` lists each invalid ``field`` with its ``problem``. If it is empty, all features are
    populated, with request defaults filling in missing ones. Unknown JSON keys are ignored, and the
    last value is used for duplicate keys.
    """
    fields = spec.feature_fields
    input_cols = list(map(quoted, requests.columns))
    field_errors_sql = f"filter(array({', '.join(map(_validation_error_sql, fields))}), found -> found.problem IS NOT NULL)"
    problems_sql = f"""
        CASE WHEN _sent IS NULL THEN array(named_struct('field', 'body', 'problem', 'malformed'))
             WHEN NOT contains(body, 'null') AND {" AND ".join(map(_fast_path_check_sql, fields))} THEN array()
             ELSE get(transform(slice({_parse_body_sql("variant", spec)}, 1, 1), typed -> {field_errors_sql}), 0) END"""
    missing_count_sql = " + ".join(
        f"int({_text_sql(field)} IS NULL)" for field in fields
    )
    return (
        requests.selectExpr("*", f"{_parse_body_sql('string', spec)} AS _parsed")
        .selectExpr(
            *input_cols,
            f"CASE WHEN get(_parsed, 1).{_SENTINEL} THEN get(_parsed, 0) END AS _sent",
        )
        .selectExpr(
            "*", *(f"{_value_sql(field)} AS {quoted(field.name)}" for field in fields)
        )
        .selectExpr(
            *input_cols,
            *map(quoted, spec.features),
            f"{missing_count_sql} AS n_defaulted",
            f"{problems_sql} AS problems",
        )
        .withColumn("problems", pushdown_barrier(F.col("problems")))
        .withColumns(
            {
                f.name: F.expr(f"try_cast({quoted(f.name)} AS int)")
                for f in fields
                if f.dtype == "int"
            }
        )
    )


def is_valid() -> Column:
    return F.size("problems") == 0


def split_valid_requests(
    requests: DataFrame, spec: TableSpec = SUBSCRIBERS
) -> ValidationResult:
    """Split requests into valid rows with features and rejected rows with the raw body and validation errors."""
    validated_df = validate_requests(requests, spec)
    return ValidationResult(
        validated_df.filter(is_valid()).drop("problems"),
        validated_df.filter(~is_valid()).select(*ENVELOPE_COLUMNS, "body", "problems"),
    )


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate by ``request_id``. Redelivered requests are identical, so any copy can be kept."""
    return deduplicate_by_key(requests, ["request_id"])


def find_unseen_categories(
    valid_df: DataFrame, known_categories: DataFrame, spec: TableSpec = SUBSCRIBERS
) -> DataFrame:
    """Return the ``feature, category`` pairs missing from ``known_categories``, with their share of valid requests."""
    counts = reliable_checkpoint(
        aggregate_by_category(valid_df, spec.categorical, n_requests=F.count("*"))
    )
    n_valid = counts.agg(F.sum("n_requests") / len(spec.categorical)).scalar()
    return counts.join(
        known_categories, ["feature", "category"], "left_anti"
    ).withColumn("share", F.col("n_requests") / n_valid)
