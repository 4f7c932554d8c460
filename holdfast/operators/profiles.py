"""Customer profiling and churn statistics.

Every profile aggregates before shuffling. Grand totals use scalar subqueries, because an unpartitioned
window would move all groups to a single task and any column may have high cardinality.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.expressions import typed_literal, quoted, sql_literal
from holdfast.functions.numbers import finite_or_null, percent
from holdfast.operators.cleaning import fill_nulls, select_labelled, filter_by_status
from holdfast.operators.ordered import RangePartitioner, running_totals
from holdfast.operators.reshape import aggregate_by_category, union_by_name
from holdfast.session import reliable_checkpoint
from holdfast.spec import SUBSCRIBERS, TableSpec

# Churned-to-stayed ratios that differ by less than this are treated as equivalent.
TENURE_TOLERANCE = 0.10

QUANTILE_MERGE_BUCKETS = 256

# Range boundaries need not be actual category values, so long strings are truncated.
TRUNCATE_LENGTH = 256


def _scalar_aggregate(df: DataFrame, aggregate: Column) -> Column:
    return df.agg(aggregate).scalar()


def distributions(
    df: DataFrame, columns: Sequence[str], count_nulls: bool = True
) -> DataFrame:
    """Return ``column_name, category, total_count, percentage`` for each distinct value in ``columns``.

    Null is treated as a category. If ``count_nulls`` is false, its row is kept with a count of 0,
    matching SQL's ``COUNT(column)``, and the percentages then sum to less than 100.
    """
    counts_df = aggregate_by_category(
        df, columns, total_count=F.count("*")
    ).withColumnRenamed("feature", "column_name")
    if not count_nulls:
        counts_df = counts_df.withColumn(
            "total_count", F.expr("if(category IS NULL, 0, total_count)")
        )
    return counts_df.withColumn(
        "percentage", percent(F.col("total_count"), _scalar_aggregate(df, F.count("*")))
    )


def distribution(df: DataFrame, column: str, count_nulls: bool = True) -> DataFrame:
    """Return one column's distribution, keeping its name and sorting by descending count."""
    distribution_df = distributions(df, [column], count_nulls).drop("column_name")
    return distribution_df.withColumnRenamed("category", column).orderBy(
        F.desc("total_count"), column
    )


def status_revenue(
    df: DataFrame, spec: TableSpec = SUBSCRIBERS, revenue_col: str = "total_revenue"
) -> DataFrame:
    """Return the customer count, revenue and revenue percentage per status. Non-finite amounts are ignored."""
    totals_df = df.groupBy(spec.status).agg(
        F.count("*").alias("total_count"),
        F.sum(finite_or_null(revenue_col)).alias("total_revenue"),
    )
    revenue_pct = percent(
        F.col("total_revenue"),
        _scalar_aggregate(df, F.sum(finite_or_null(revenue_col))),
    )
    return totals_df.withColumn("percentage_revenue", revenue_pct)


def outcome_counts(
    df: DataFrame, by: Sequence[str], spec: TableSpec = SUBSCRIBERS
) -> DataFrame:
    """Count labelled customers per ``by`` group, status and, for churners, churn category and reason.

    With ``n_customers`` as ``weight_col``, the result can replace the table in ``churn_rates`` and ``churn_reasons``.
    """
    reason_columns = (
        F.when(F.col("label") == 1, F.col(name)).alias(name) for name in spec.outcome
    )
    return (
        select_labelled(df, spec)
        .groupBy(*by, spec.status, *reason_columns)
        .agg(F.count("*").alias("n_customers"))
    )


def _customer_count(weight_col: str | None) -> Column:
    """Return an aggregate that sums ``weight_col`` if given, and otherwise counts rows."""
    return F.sum(weight_col) if weight_col else F.count("*")


def churn_counts(
    df: DataFrame,
    by: Sequence[str],
    spec: TableSpec = SUBSCRIBERS,
    weight_col: str | None = None,
) -> DataFrame:
    """Return the ``customers`` and ``churned`` counts over the labelled rows of each ``by`` group."""
    churned = F.sum(F.col("label") * F.col(weight_col) if weight_col else "label")
    return (
        select_labelled(df, spec)
        .groupBy(*by)
        .agg(_customer_count(weight_col).alias("customers"), churned.alias("churned"))
    )


def with_churn_rate(counts_df: DataFrame) -> DataFrame:
    return counts_df.withColumn(
        "churn_rate_pct", percent(F.col("churned"), F.col("customers"))
    )


def churn_rates(
    df: DataFrame,
    by: Sequence[str],
    spec: TableSpec = SUBSCRIBERS,
    weight_col: str | None = None,
) -> DataFrame:
    """Return ``churn_counts`` with ``churn_rate_pct``, sorted by descending rate."""
    return with_churn_rate(churn_counts(df, by, spec, weight_col)).orderBy(
        F.desc("churn_rate_pct"), *by
    )


def churn_reasons(
    df: DataFrame, spec: TableSpec = SUBSCRIBERS, weight_col: str | None = None
) -> DataFrame:
    """Return the count and percentage of churners for each churn category and reason."""
    churned_df = fill_nulls(filter_by_status(df, spec, spec.churned), spec)
    reasons_df = churned_df.groupBy(*spec.outcome).agg(
        _customer_count(weight_col).alias("customers")
    )
    return reasons_df.withColumn(
        "pct_of_churners",
        percent(
            F.col("customers"),
            _scalar_aggregate(churned_df, _customer_count(weight_col)),
        ),
    )


def churn_segment_cube(
    df: DataFrame,
    dimensions: Sequence[str],
    spec: TableSpec = SUBSCRIBERS,
    revenue_col: str = "total_revenue",
) -> DataFrame:
    """Aggregate customers, churn and lost revenue for every subset of ``dimensions``, identified by ``grouped_by``.

    Pre-aggregates to the finest grain so that the cube expands groups rather than individual customer rows.
    """
    status = F.col(spec.status)
    measures = {
        "customers": F.count("*"),
        "joined": F.count_if(status == spec.joined),
        "churned": F.count_if(status == spec.churned),
        "stayed": F.count_if(status == spec.stayed),
        "churned_revenue": F.sum(
            F.when(status == spec.churned, finite_or_null(revenue_col))
        ),
    }
    aggregated_df = df.groupBy(*dimensions).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    grouping_set = F.concat_ws(
        ",", *(F.when(F.grouping(name) == 0, name) for name in dimensions)
    )
    cube_df = aggregated_df.cube(*dimensions).agg(
        grouping_set.alias("subset"), *(F.sum(name).alias(name) for name in measures)
    )
    return cube_df.select(
        F.when(F.col("subset") == "", "all")
        .otherwise(F.col("subset"))
        .alias("grouped_by"),
        *dimensions,
        "customers",
        "joined",
        "churned",
        "stayed",
        percent(F.col("churned"), F.col("churned") + F.col("stayed")).alias(
            "churn_rate_pct"
        ),
        F.coalesce("churned_revenue", F.lit(0.0)).alias("churned_revenue"),
    )


def modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row with the mode of each column, breaking ties by the smallest value.

    Nulls and non-finite numbers are ignored. Values are counted with a shuffle, because the ``mode``
    aggregate holds every distinct value of a column in a single task's memory.
    """
    dtypes = dict(df.dtypes)
    cast_types = {
        name: "string" if dtypes[name] in ("string", "boolean") else "double"
        for name in columns
    }

    def compute_modes(cast_type: str) -> DataFrame:
        names = [name for name in columns if cast_types[name] == cast_type]
        values_df = df.withColumns(
            {
                name: (
                    finite_or_null(name)
                    if cast_type == "double"
                    else F.col(name).cast(cast_type)
                )
                for name in names
            }
        )
        counts_df = aggregate_by_category(values_df, names, n=F.count("*")).filter(
            "category IS NOT NULL"
        )
        return counts_df.groupBy("feature").agg(
            F.expr("min(struct(-n, category)).category").alias(cast_type)
        )

    modes_df = union_by_name(map(compute_modes, dict.fromkeys(cast_types.values())))
    mode_map_df = modes_df.agg(
        F.map_from_entries(F.collect_list(F.struct("feature", F.struct("*")))).alias(
            "modes"
        )
    )
    return mode_map_df.selectExpr(
        *(
            f"CAST(modes[{sql_literal(name)}].{cast_types[name]} AS {dtypes[name]}) AS {quoted(name)}"
            for name in columns
        )
    )


def distinct_categories(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return (
        aggregate_by_category(df, features, n=F.count("*"))
        .filter("category IS NOT NULL")
        .drop("n")
    )


def category_domains(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return ``feature, category, position``, indexing each feature's distinct values from 1 in code point order."""
    return index_categories(reliable_checkpoint(distinct_categories(df, features)))


def index_categories(categories_df: DataFrame) -> DataFrame:
    """Build ``category_domains`` from the output of ``distinct_categories``. Scans the input several times."""
    range_id = RangePartitioner.of(
        categories_df, F.substring("category", 1, TRUNCATE_LENGTH)
    ).index(F.col("category"))
    indexed_df = running_totals(
        categories_df, ["feature"], range_id, ["category"], {"position": F.lit(1)}
    )
    return indexed_df.withColumn("position", F.col("position").cast("int"))


def class_mean(column: str, label: int) -> Column:
    """Return the mean of a column's finite values over rows with the given ``label``."""
    return F.avg(F.when(F.expr(f"label = {label}"), finite_or_null(column)))


def is_explained_by_tenure(ratio: Column, tenure_ratio: Column) -> Column:
    """Check whether a churned-to-stayed ratio is within ``TENURE_TOLERANCE`` of the same ratio for tenure."""
    return F.coalesce(F.abs(ratio - tenure_ratio) < TENURE_TOLERANCE, F.lit(False))


def class_means(
    df: DataFrame, spec: TableSpec = SUBSCRIBERS, tenure_col: str = "tenure_in_months"
) -> DataFrame:
    """Return each numeric feature's mean per class (churned, stayed) and whether tenure explains the difference."""
    means = [
        F.struct(
            F.lit(name).alias("feature"),
            class_mean(name, 1).alias("churned"),
            class_mean(name, 0).alias("stayed"),
        )
        for name in spec.numeric
    ]
    tenure_ratio = F.try_divide(class_mean(tenure_col, 1), class_mean(tenure_col, 0))
    ratio = F.try_divide("churned", "stayed")
    return (
        select_labelled(df, spec)
        .agg(F.array(*means).alias("means"), tenure_ratio.alias("tenure_gap"))
        .select(F.inline("means"), "tenure_gap")
        .select(
            "feature",
            F.round("churned", 2).alias("mean_churned"),
            F.round("stayed", 2).alias("mean_stayed"),
            ratio.alias("ratio"),
            is_explained_by_tenure(ratio, F.col("tenure_gap")).alias(
                "explained_by_tenure"
            ),
        )
    )


def _partial_quantiles(
    df: DataFrame, by: Sequence[str], columns: Sequence[str], n_points: int
) -> DataFrame:
    """Return ``n_points`` evenly spaced quantiles of the ``n`` finite values per group, column and merge bucket."""
    probabilities = typed_literal(
        [(step + 0.5) / n_points for step in range(n_points)], "array<double>"
    )
    summaries = [
        F.struct(
            F.lit(name).alias("feature"),
            F.count(name).alias("n"),
            F.percentile_approx(name, probabilities, 2 * n_points).alias("points"),
        )
        for name in columns
    ]
    return (
        df.select(*by, *(finite_or_null(name).alias(name) for name in columns))
        .withColumn("_lane", F.spark_partition_id() % QUANTILE_MERGE_BUCKETS)
        .groupBy(*by, "_lane")
        .agg(F.array(*summaries).alias("summaries"))
        .select(*by, F.inline("summaries"))
        .select(*by, "feature", "n", F.explode("points").alias("point"))
    )


def approx_quantiles(
    df: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    percentiles: Sequence[int],
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate quantiles of each column's finite values per group, with relative rank error up to ``1 / accuracy``.

    Per-partition sketches are merged in ``QUANTILE_MERGE_BUCKETS`` buckets, so no single task reads them all.
    Each bucket emits a fixed number of points, weighted by its size. Each level uses half of the error budget.
    """
    window = Window.partitionBy(*by, "feature")
    return (
        _partial_quantiles(df, by, columns, accuracy)
        .withColumns(
            {
                "reached": F.sum("n").over(window.orderBy("point")),
                "total": F.sum("n").over(window),
            }
        )
        .withColumn("pct", F.explode(typed_literal(list(percentiles), "array<int>")))
        .filter("100 * reached >= pct * total")
        .groupBy(*by, "feature", "pct")
        .agg(
            F.expr(f"max(total) DIV {accuracy}").alias("n_values"),
            F.min("point").alias("quantile"),
        )
    )
