"""Jobs that profile the customers in the ``subscribers`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.numbers import finite_or_null
from holdfast.operators import profiles
from holdfast.operators.cleaning import fill_nulls, select_labelled, filter_by_status
from holdfast.operators.lifetimes import with_expected_months
from holdfast.settings import DEFAULTS, Settings
from holdfast.sources.tables import read_table
from holdfast.warehouse import PROFILED_COLUMNS

REPORT_FILTERS = ("gender", "state", "contract", "internet_type")
PERCENTILES = (1, 25, 50, 75, 99)


def _read_staging(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    return read_table(spark, data_dir, "subscribers", settings.spec)


def profile_distributions(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile customers by gender, contract, state and internet type, treating null as its own category."""
    return profiles.distributions(
        _read_staging(spark, data_dir, settings), PROFILED_COLUMNS
    )


def profile_nonnull(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile six categorical columns, counting only non-null values."""
    columns = (*PROFILED_COLUMNS, "payment_method", "value_deal")
    return profiles.distributions(
        _read_staging(spark, data_dir, settings), columns, count_nulls=False
    )


def profile_status_revenue(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate customer counts and lifetime revenue by status."""
    return profiles.status_revenue(
        _read_staging(spark, data_dir, settings), settings.spec
    )


def churn_rate_by_contract(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the churn rate for each contract type, highest rate first."""
    return profiles.churn_rates(
        _read_staging(spark, data_dir, settings), ["contract"], settings.spec
    )


def churn_reasons(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count churned customers by churn category and reason."""
    return profiles.churn_reasons(
        _read_staging(spark, data_dir, settings), settings.spec
    )


def churn_segment_totals(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate customers, churn and lost revenue for every combination of the BI report's filters."""
    production_df = fill_nulls(_read_staging(spark, data_dir, settings), settings.spec)
    return profiles.churn_segment_cube(production_df, REPORT_FILTERS, settings.spec)


def class_means(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare numeric feature means for churned and retained customers, flagging gaps explained by tenure."""
    return profiles.class_means(_read_staging(spark, data_dir, settings), settings.spec)


def modal_profile(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the mode of each feature across labelled customers."""
    return profiles.modes(
        select_labelled(_read_staging(spark, data_dir, settings), settings.spec),
        settings.spec.features,
    )


def category_domains(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the sorted distinct values of each categorical feature among labelled customers."""
    labelled_df = select_labelled(
        _read_staging(spark, data_dir, settings), settings.spec
    )
    return profiles.category_domains(labelled_df, settings.spec.categorical)


def approx_numeric_quantiles(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute approximate quantiles of each numeric feature for churned, retained and new customers."""
    spec = settings.spec
    customers_df = filter_by_status(
        _read_staging(spark, data_dir, settings), spec, *spec.statuses
    )
    return profiles.approx_quantiles(
        customers_df, [spec.status], spec.numeric, PERCENTILES
    )


def customer_lifetime_value(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon_months: int = 36,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Estimate each active customer's remaining months and revenue, to validate the false negative cost.

    Estimates use churn hazard rates by tenure within each contract type. Revenue is not discounted.
    """
    spec = settings.spec
    tenure_col = "tenure_in_months"
    customers_df = read_table(spark, data_dir, "subscribers", spec)
    valid_df = filter_by_status(customers_df, spec, *spec.statuses).filter(
        F.col(tenure_col) >= 0
    )
    active_df = with_expected_months(
        valid_df,
        ["contract"],
        tenure_col,
        F.col(spec.status) == spec.churned,
        horizon_months,
    )
    lifetime_value = F.col("expected_months") * finite_or_null("monthly_charge")
    return active_df.select(
        spec.key,
        "contract",
        tenure_col,
        "expected_months",
        lifetime_value.alias("lifetime_value"),
    )
