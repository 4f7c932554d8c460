"""Data quality checks and audits for customer tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from holdfast.errors import DataQualityError, SchemaError
from holdfast.functions.expressions import literal_dataframe, quoted, sql_literal
from holdfast.functions.numbers import finite_sql, parse_numeric_text, round_for_report
from holdfast.functions.schemas import require_columns
from holdfast.operators.cleaning import (
    conform,
    conform_with_originals,
    select_labelled,
    outcome_label,
    violation_sql,
    cast_numeric_features,
)
from holdfast.operators.profiles import class_mean, is_explained_by_tenure
from holdfast.operators.reshape import prefilter_by_hash, union_by_name
from holdfast.session import reliable_checkpoint
from holdfast.spec import INTERNET_SERVICE_COLUMNS, SUBSCRIBERS, TableSpec

# A load with fewer rows than this is considered truncated.
MIN_ROWS = 6000
LOAD_OK = "ok"
MAX_EXAMPLES = 5

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14
SKETCH_MERGE_BUCKETS = 1024

_CLASS_RATE_EXPRS = {
    "churn_rate": "try_divide(n_churned, n_churned + n_stayed)",
    "majority_class_accuracy": "try_divide(n_stayed, n_churned + n_stayed)",
}


def load_status(min_rows: int) -> Column:
    """Classify a load as non-unique, truncated or valid based on ``n_rows`` and ``n_customers``."""
    return (
        F.when(F.col("n_rows") != F.col("n_customers"), "not_unique")
        .when(F.col("n_rows") < min_rows, "too_few_rows")
        .otherwise(LOAD_OK)
    )


def check_load(
    df: DataFrame, min_rows: int = MIN_ROWS, spec: TableSpec = SUBSCRIBERS
) -> DataFrame:
    """Return one row with the row count, distinct key count and load status. Any null key fails the check."""
    counts_df = df.agg(
        F.count("*").alias("n_rows"), F.count_distinct(spec.key).alias("n_customers")
    )
    is_unique = F.col("n_rows") == F.col("n_customers")
    return counts_df.withColumns(
        {f"{spec.key}_is_unique": is_unique, "verdict": load_status(min_rows)}
    )


def require_valid_load(
    df: DataFrame, min_rows: int = MIN_ROWS, spec: TableSpec = SUBSCRIBERS
) -> Row:
    """Return the ``check_load`` row, raising ``DataQualityError`` on duplicate or null keys or too few rows."""
    result = check_load(df, min_rows, spec).first()
    if result.verdict != LOAD_OK:
        raise DataQualityError(
            f"{result.verdict}: {result.n_rows} rows with {result.n_customers} distinct values of "
            f"{spec.key}; at least {min_rows} rows are expected, one for each customer"
        )
    return result


def null_counts_wide(df: DataFrame, suffix: str = "_null_count") -> DataFrame:
    """Return one row with the null count of every column."""
    return df.selectExpr(
        *(
            f"count(*) - count({quoted(name)}) AS {quoted(name + suffix)}"
            for name in df.columns
        )
    )


def null_counts(df: DataFrame, audited: Sequence[str] | None = None) -> DataFrame:
    """Return ``column_name, null_count`` for every column.

    If given, ``audited`` lists the expected columns. Any other column raises ``SchemaError``,
    so that newly added columns cannot silently bypass the audit.
    """
    if audited is not None and (
        unaudited := [name for name in df.columns if name not in audited]
    ):
        raise SchemaError(f"the null audit does not cover the columns {unaudited}")
    return null_counts_wide(df, suffix="").unpivot(
        [], None, "column_name", "null_count"
    )


def _cohort_sizes(spec: TableSpec) -> list[Column]:
    status = F.col(spec.status)
    names = ("n_churned", "n_stayed", "n_scoring")
    counts = (
        F.count_if(status == value).alias(name)
        for name, value in zip(names, spec.statuses, strict=True)
    )
    return [F.count("*").alias("n_rows"), *counts]


def base_rate(df: DataFrame, spec: TableSpec = SUBSCRIBERS) -> DataFrame:
    """Return cohort sizes, the churn rate and the baseline accuracy of always predicting no churn."""
    return df.agg(*_cohort_sizes(spec)).select(
        "n_rows",
        F.expr("n_churned + n_stayed AS n_labelled"),
        "n_scoring",
        F.expr("n_rows - n_churned - n_stayed - n_scoring AS n_unassigned"),
        *(
            round_for_report(F.expr(rate_sql)).alias(name)
            for name, rate_sql in _CLASS_RATE_EXPRS.items()
        ),
    )


def _versions(df: DataFrame) -> DataFrame:
    """Return each distinct row with its count in ``copies``. Duplicates are combined before the shuffle."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def find_duplicate_rows(df: DataFrame) -> DataFrame:
    """Return rows that occur more than once, with their count in ``copies``. Nulls compare as equal."""
    return _versions(df).filter("copies > 1")


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return keys that occur more than once. ``n_versions > 1`` indicates conflicting rows."""
    return (
        _versions(df)
        .groupBy(key)
        .agg(F.sum("copies").alias("n_rows"), F.count("*").alias("n_versions"))
        .filter("n_rows > 1")
        .select(key, "n_rows", F.expr("n_rows - 1 AS n_extra"), "n_versions")
    )


def leakage_profile(df: DataFrame, spec: TableSpec = SUBSCRIBERS) -> DataFrame:
    """Return each column's non-null rate per class. 100% in one class and 0% in the other indicates target leakage."""
    columns = [name for name in df.columns if name != spec.status]
    nonnull_counts_sql = ", ".join(
        f"{sql_literal(name)}, count({quoted(name)})" for name in columns
    )
    counts_df = (
        select_labelled(df, spec)
        .groupBy("label")
        .agg(
            F.count("*").alias("n_rows"),
            F.expr(f"map({nonnull_counts_sql}) AS present"),
        )
        .select(
            "label", "n_rows", F.explode("present").alias("column_name", "n_present")
        )
    )
    all_columns_df = literal_dataframe(
        df.sparkSession, zip(columns), column_name="string"
    )
    churned, stayed = (
        F.max(F.when(F.col("label") == label, F.expr("n_present / n_rows")))
        for label in (1, 0)
    )
    separates_classes = ((churned == 1) & (stayed == 0)) | (
        (churned == 0) & (stayed == 1)
    )
    return (
        union_by_name([counts_df, all_columns_df])
        .groupBy("column_name")
        .agg(
            round_for_report(churned).alias("nonnull_when_churned"),
            round_for_report(stayed).alias("nonnull_when_stayed"),
            F.coalesce(separates_classes, F.lit(False)).alias("separates"),
        )
    )


def _internet_null_count() -> Column:
    return F.expr(
        " + ".join(f"int({quoted(name)} IS NULL)" for name in INTERNET_SERVICE_COLUMNS)
    )


def structural_nulls(df: DataFrame, spec: TableSpec = SUBSCRIBERS) -> DataFrame:
    """Count labelled rows by internet service and number of null internet columns."""
    return (
        select_labelled(df, spec)
        .groupBy("internet_service", _internet_null_count().alias("block_nulls"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull("value_deal")).alias("value_deal_null_rows"),
        )
    )


def has_invalid_number(spec: TableSpec = SUBSCRIBERS) -> Column:
    """Check whether any of a row's numeric features, all stored as strings, is non-null but fails to parse."""
    parse_failures = (
        F.isnotnull(name) & parse_numeric_text(name).isNull() for name in spec.numeric
    )
    return F.array_contains(F.array(F.lit(False), *parse_failures), True)


def _duplicate_counts(df: DataFrame, key: str, by: Sequence[str]) -> list[DataFrame]:
    """Count duplicate keys and exact duplicate rows, excluding first occurrences, in each ``by`` group that has any.

    Identical rows share a key, so full rows are shuffled and compared only for potentially duplicated keys.
    """
    duplicate_keys_df = reliable_checkpoint(find_duplicate_rows(df.select(*by, key)))
    # Prune groups without duplicates, even when the other groups have too many for the key filter to help.
    candidates_df = prefilter_by_hash(df, duplicate_keys_df, by) if by else df
    candidates_df = prefilter_by_hash(candidates_df, duplicate_keys_df, [*by, key])
    n_duplicates = F.sum(F.col("copies") - 1)
    return [
        duplicate_keys_df.groupBy(*by).agg(
            n_duplicates.alias("duplicate_customer_ids")
        ),
        find_duplicate_rows(candidates_df)
        .groupBy(*by)
        .agg(n_duplicates.alias("exact_duplicate_rows")),
    ]


def compute_audit_metrics(
    df: DataFrame,
    spec: TableSpec = SUBSCRIBERS,
    by: Sequence[str] = (),
    groups_df: DataFrame | None = None,
) -> DataFrame:
    """Compute unrounded size, duplicate, base rate, leakage, structural null and revenue gap metrics.

    Expects a table whose nulls have not been filled. Returns one row, or one per ``by`` group. ``groups_df`` can add
    empty groups and extra columns. Numbers may be stored as strings; the means ignore unparseable values.
    """
    require_columns(df, spec.columns)
    label = F.col("label")
    classes = {"churned": 1, "stayed": 0}
    nonnull_rates = {
        f"{column}_nonnull_when_{name}": F.avg(
            F.when(label == value, F.isnotnull(column).cast("int"))
        )
        for column in spec.outcome
        for name, value in classes.items()
    }
    null_row_counts = {
        "internet_block_null_rows": F.count_if(
            label.isNotNull()
            & (_internet_null_count() == len(INTERNET_SERVICE_COLUMNS))
        ),
        "value_deal_null_rows": F.count_if(label.isNotNull() & F.isnull("value_deal")),
    }
    means = {
        f"mean_{measure}_{name}": class_mean(column, value)
        for measure, column in (
            ("tenure", "tenure_in_months"),
            ("revenue", "total_revenue"),
        )
        for name, value in classes.items()
    }
    aggregates = (
        metric.alias(name)
        for name, metric in (nonnull_rates | null_row_counts | means).items()
    )
    prepared_df = cast_numeric_features(df, spec).withColumn(
        "label", outcome_label(spec)
    )
    metric_dfs = [
        prepared_df.groupBy(*by).agg(*_cohort_sizes(spec), *aggregates),
        *_duplicate_counts(df, spec.key, by),
    ]
    combined_df = union_by_name(
        metric_dfs if groups_df is None else [groups_df, *metric_dfs]
    )
    merged_df = combined_df.groupBy(*by).agg(
        *(F.max(name).alias(name) for name in combined_df.columns if name not in by)
    )
    return merged_df.fillna(
        0,
        [
            name
            for name, dtype in merged_df.dtypes
            if dtype == "bigint" and name not in by
        ],
    ).select(
        *(by if groups_df is None else groups_df.columns),
        F.col("n_rows").alias("n_rows_raw"),
        F.expr("n_churned + n_stayed AS n_rows_modelling"),
        F.col("n_scoring").alias("n_rows_scoring"),
        "duplicate_customer_ids",
        "exact_duplicate_rows",
        *(F.expr(rate_sql).alias(name) for name, rate_sql in _CLASS_RATE_EXPRS.items()),
        *nonnull_rates,
        *null_row_counts,
        *means,
        is_explained_by_tenure(
            F.try_divide("mean_revenue_churned", "mean_revenue_stayed"),
            F.try_divide("mean_tenure_churned", "mean_tenure_stayed"),
        ).alias("revenue_gap_explained_by_tenure"),
    )


def format_audit_report(metrics_df: DataFrame) -> DataFrame:
    """Round the output of ``compute_audit_metrics`` for display: means to two decimals and rates to four."""
    double_cols = (name for name, dtype in metrics_df.dtypes if dtype == "double")
    rounded = {
        name: F.round(name, 2) if name.startswith("mean_") else round_for_report(name)
        for name in double_cols
    }
    return metrics_df.withColumns(rounded)


def schema_violations(df: DataFrame, spec: TableSpec = SUBSCRIBERS) -> DataFrame:
    """Count values that cannot be conformed per feature, with the first invalid strings in sort order as examples."""
    dtypes = dict(df.dtypes)

    def build_stack_args(name: str) -> str:
        raw_value_sql = (
            f"stored.{quoted(name)}"
            if name in spec.numeric and dtypes[name] == "string"
            else "string(null)"
        )
        return f"{sql_literal(name)}, {violation_sql(name, spec)}, {raw_value_sql}"

    violations_df = (
        conform_with_originals(df, spec)
        .filter(" OR ".join(violation_sql(name, spec) for name in spec.features))
        .selectExpr(
            f"stack({len(spec.features)}, {', '.join(map(build_stack_args, spec.features))}) AS (feature, bad, text)"
        )
        .filter("bad")
        .groupBy("feature", "text")
        .count()
    )
    # Spark also applies the rank limit before the shuffle, so no task receives all of a feature's invalid values.
    examples_df = (
        violations_df.filter("text IS NOT NULL")
        .select(
            "feature",
            "text",
            F.row_number()
            .over(Window.partitionBy("feature").orderBy("text"))
            .alias("rank"),
        )
        .filter(F.col("rank") <= MAX_EXAMPLES)
    )
    zero_counts_df = literal_dataframe(
        df.sparkSession,
        ((name, 0) for name in spec.features),
        feature="string",
        count="bigint",
    )
    example_values = F.sort_array(F.collect_list("text"))
    return (
        union_by_name([violations_df.drop("text"), examples_df, zero_counts_df])
        .groupBy("feature")
        .agg(
            F.sum("count").alias("n_violations"),
            F.when(F.size(example_values) > 0, F.array_join(example_values, "|")).alias(
                "examples"
            ),
        )
    )


def require_conformable(df: DataFrame, spec: TableSpec = SUBSCRIBERS) -> None:
    """Raise ``SchemaError`` with the affected columns and example values if ``conform`` would lose data."""
    if violations := schema_violations(df, spec).filter("n_violations > 0").collect():
        details = (
            f"{row.feature} ({row.n_violations} rows: {row.examples or 'no value'})"
            for row in sorted(violations)
        )
        raise SchemaError(
            f"values do not fit the declared schema: {', '.join(details)}"
        )


def feature_differences(
    copy_df: DataFrame, master_df: DataFrame, spec: TableSpec = SUBSCRIBERS
) -> DataFrame:
    """Count, per feature, the rows of ``copy_df`` that differ from ``master_df`` after conforming both.

    Keys must be unique in ``master_df``, so the join yields at most one row per row of ``copy_df``.
    Hot keys in ``copy_df`` are handled by Spark's AQE skew join.
    """
    left_df, right_df = (
        conform(df, spec).select(spec.key, *spec.features).alias(name)
        for name, df in (("copy", copy_df), ("master", master_df))
    )
    mismatch_counts = (
        f"count_if(copy.{quoted(name)} IS DISTINCT FROM master.{quoted(name)}) AS {quoted(name)}"
        for name in spec.features
    )
    return (
        left_df.join(right_df, spec.key)
        .selectExpr("count(*) AS n_compared", *mismatch_counts)
        .unpivot(["n_compared"], None, "feature", "n_different")
        .select("feature", "n_compared", "n_different")
    )


def approx_distinct_counts(df: DataFrame) -> DataFrame:
    """Compute each column's exact non-null count and approximate distinct count in one pass.

    Values are hashed first, because the HyperLogLog sketch supports few types and would ignore empty strings.
    Per-partition sketches are merged in two levels, so no single task reads them all.
    """

    def build_sketch_agg(name: str) -> Column:
        sketch = f"hll_sketch_agg(CASE WHEN {name} IS NOT NULL THEN xxhash64({name}) END, {SKETCH_BITS})"
        return F.expr(f"struct(count({name}) AS n, {sketch} AS sketch) AS {name}")

    def build_merge_sql(name: str) -> str:
        estimate = f"hll_sketch_estimate(hll_union_agg({name}.sketch))"
        return f"struct(zeroifnull(sum({name}.n)) AS n_nonnull, {estimate} AS n_distinct) AS {name}"

    names = list(map(quoted, df.columns))
    bucketed_df = df.withColumn("_lane", F.spark_partition_id() % SKETCH_MERGE_BUCKETS)
    wide_df = (
        bucketed_df.groupBy("_lane")
        .agg(*map(build_sketch_agg, names))
        .selectExpr(*map(build_merge_sql, names))
    )
    return wide_df.unpivot([], None, "column_name", "figures").select(
        "column_name", "figures.*"
    )


def column_checksums(df: DataFrame) -> DataFrame:
    """Return each column's row count, non-empty count and checksum (total string length or sum of finite values)."""

    def build_checksum_sql(name: str, dtype: str) -> str:
        nonempty_value, checksum_term = (
            (f"nullif({name}, '')", f"length({name})")
            if dtype == "string"
            else (name, f"CASE WHEN {finite_sql(name)} THEN double({name}) END")
        )
        return (
            f"struct(count(*) AS n_rows, count({nonempty_value}) AS n_filled, "
            f"double(coalesce(sum({checksum_term}), 0)) AS checksum) AS {name}"
        )

    wide_df = df.selectExpr(
        *(build_checksum_sql(quoted(name), dtype) for name, dtype in df.dtypes)
    )
    return wide_df.unpivot([], None, "column_name", "figures").select(
        "column_name", "figures.*"
    )
