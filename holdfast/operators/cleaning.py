"""Clean, filter and validate loaded tables to produce model inputs."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.expressions import quoted, sql_literal
from holdfast.functions.numbers import finite_or_null, parse_numeric_text
from holdfast.functions.schemas import require_columns
from holdfast.spec import SUBSCRIBERS, TableSpec

# SQL predicates that select the training and scoring rows of a ``modelling_frame``.
TRAINING = "label IS NOT NULL"
SCORING = "label IS NULL"


class ValidationResult(NamedTuple):
    """Accepted rows, and rows to quarantine with their rejection reasons."""

    accepted: DataFrame
    rejected: DataFrame


def fill_nulls(df: DataFrame, spec: TableSpec = SUBSCRIBERS) -> DataFrame:
    """Fill structural nulls with the spec's defaults, such as 'No' for an add-on without internet service."""
    string_columns = {name for name, dtype in df.dtypes if dtype == "string"}
    fill_values = {
        name: value for name, value in spec.fills.items() if name in string_columns
    }
    return df.fillna(fill_values) if fill_values else df


def filter_by_status(df: DataFrame, spec: TableSpec, *statuses: str) -> DataFrame:
    return df.filter(F.col(spec.status).isin(*statuses))


def outcome_label(spec: TableSpec = SUBSCRIBERS) -> Column:
    """Return the label expression: 1 for churned, 0 for retained, and null if the outcome is unknown."""
    status = F.col(spec.status)
    return F.when(status == spec.churned, 1).when(status == spec.stayed, 0)


def select_labelled(df: DataFrame, spec: TableSpec = SUBSCRIBERS) -> DataFrame:
    """Select customers with a known outcome and add their ``label``."""
    return filter_by_status(df, spec, spec.churned, spec.stayed).withColumn(
        "label", outcome_label(spec)
    )


def labelled_cohort(
    df: DataFrame, spec: TableSpec = SUBSCRIBERS, keep_outcome: bool = False
) -> DataFrame:
    """Select churned and retained customers and fill nulls. Optionally keep the outcome columns for reporting."""
    cohort_df = fill_nulls(filter_by_status(df, spec, spec.churned, spec.stayed), spec)
    return cohort_df if keep_outcome else cohort_df.drop(*spec.outcome)


def scoring_cohort(
    df: DataFrame, spec: TableSpec = SUBSCRIBERS, keep_outcome: bool = False
) -> DataFrame:
    """Select new customers and fill nulls."""
    cohort_df = fill_nulls(filter_by_status(df, spec, spec.joined), spec)
    return cohort_df if keep_outcome else cohort_df.drop(*spec.outcome)


def conformed_features(
    df: DataFrame, spec: TableSpec = SUBSCRIBERS, strict: bool = True
) -> dict[str, Column]:
    """Build an expression for each feature that casts it from its source type to its model type.

    Numeric features become finite doubles or null. Categorical features become strings with structural
    nulls filled. A missing feature column raises an error unless ``strict`` is False.
    """
    if strict:
        require_columns(df, spec.model_features)
    dtypes = dict(df.dtypes)
    return {
        name: (
            _cast_numeric(name, dtypes[name])
            if name in spec.numeric
            else _cast_categorical(name, dtypes[name], spec)
        )
        for name in spec.model_features
        if name in dtypes
    }


def _cast_numeric(name: str, dtype: str) -> Column:
    if dtype == "string":
        return parse_numeric_text(name)
    return (
        finite_or_null(name)
        if dtype in ("float", "double")
        else F.expr(f"double({quoted(name)})")
    )


def _cast_categorical(name: str, dtype: str, spec: TableSpec) -> Column:
    cast_sql = f"string({quoted(name)})"
    if dtype == "boolean":
        true_label, false_label = map(sql_literal, spec.boolean_labels)
        cast_sql = f"CASE {quoted(name)} WHEN true THEN {true_label} WHEN false THEN {false_label} END"
    return F.expr(
        f"coalesce({cast_sql}, {sql_literal(spec.fills[name])})"
        if name in spec.fills
        else cast_sql
    )


def conform(
    df: DataFrame, spec: TableSpec = SUBSCRIBERS, strict: bool = True
) -> DataFrame:
    """Cast every feature to its model type. This operation is idempotent."""
    return df.withColumns(conformed_features(df, spec, strict))


def cast_numeric_features(df: DataFrame, spec: TableSpec = SUBSCRIBERS) -> DataFrame:
    """Cast numeric features to finite doubles or null, leaving other columns and their nulls unchanged."""
    return df.withColumns(
        {
            name: _cast_numeric(name, dtype)
            for name, dtype in df.dtypes
            if name in spec.numeric
        }
    )


def conform_with_originals(df: DataFrame, spec: TableSpec = SUBSCRIBERS) -> DataFrame:
    """Like ``conform``, but preserve the original values of numeric features in the ``stored`` struct."""
    return df.withColumns(
        {**conformed_features(df, spec), "stored": F.struct(*spec.numeric)}
    )


def restore_originals(
    conformed_df: DataFrame, spec: TableSpec = SUBSCRIBERS
) -> DataFrame:
    """Restore the original numeric feature values saved by ``conform_with_originals``."""
    return conformed_df.withColumns(
        {name: F.expr(f"stored.{quoted(name)}") for name in spec.numeric}
    ).drop("stored")


def violation_sql(name: str, spec: TableSpec) -> str:
    """Build a SQL predicate for ``conform_with_originals`` output: a null category or a non-null invalid number."""
    is_null_sql = f"{quoted(name)} IS NULL"
    return (
        f"{is_null_sql} AND stored.{quoted(name)} IS NOT NULL"
        if name in spec.numeric
        else is_null_sql
    )


def coerce(df: DataFrame, spec: TableSpec = SUBSCRIBERS) -> DataFrame:
    """Return each row's key and conformed features, listing invalid features in ``bad_columns``."""
    violations = _names_where(
        {name: violation_sql(name, spec) for name in spec.model_features}
    )
    return conform_with_originals(df, spec).select(
        spec.key, *spec.model_features, violations.alias("bad_columns")
    )


def is_complete(spec: TableSpec = SUBSCRIBERS) -> Column:
    """Return a predicate that is true when a conformed row has no null features."""
    return F.expr(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in spec.model_features)
    )


def split_by_completeness(
    df: DataFrame, spec: TableSpec = SUBSCRIBERS
) -> ValidationResult:
    """Split a conformed DataFrame into complete rows and incomplete rows annotated with ``bad_columns``."""
    complete = is_complete(spec)
    null_columns = _names_where(
        {name: f"{quoted(name)} IS NULL" for name in spec.model_features}
    )
    return ValidationResult(
        df.filter(complete),
        df.filter(~complete).withColumn("bad_columns", null_columns),
    )


def _names_where(conditions: dict[str, str]) -> Column:
    """Return the sorted, comma-separated names whose SQL condition is true."""
    name_exprs = (
        f"CASE WHEN {conditions[name]} THEN {sql_literal(name)} END"
        for name in sorted(conditions)
    )
    return F.expr(f"concat_ws(',', {', '.join(name_exprs)})")


def inference_frame(
    df: DataFrame, spec: TableSpec = SUBSCRIBERS, keep: Sequence[str] = ()
) -> ValidationResult:
    """Select the key, conformed features and ``keep`` columns, rejecting incomplete rows.

    Both training and scoring use this function, which prevents training-serving skew.
    """
    columns = dict.fromkeys((spec.key, *spec.model_features, *keep))
    return split_by_completeness(conform(df, spec).select(*columns), spec)


def training_frame(
    df: DataFrame, spec: TableSpec = SUBSCRIBERS, keep: Sequence[str] = ()
) -> ValidationResult:
    """Build the ``inference_frame`` for customers with a known outcome, including their ``label``."""
    return inference_frame(select_labelled(df, spec), spec, (*keep, "label"))


def modelling_frame(
    df: DataFrame, spec: TableSpec = SUBSCRIBERS, keep: Sequence[str] = ()
) -> ValidationResult:
    """Build the ``inference_frame`` for both labelled and new customers. New customers have a null ``label``."""
    customers_df = filter_by_status(df, spec, *spec.statuses).withColumn(
        "label", outcome_label(spec)
    )
    return inference_frame(customers_df, spec, (*keep, "label"))
