"""Estimate expected remaining customer lifetime from observed tenure and churn.

As in the Kaplan-Meier estimator, a month's hazard is the fraction of at-risk customers who churn in it. Customers
are aggregated by group and month before sorting, so the window functions process one row per observed month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.errors import SettingsError
from holdfast.operators.reshape import null_safe_join
from holdfast.session import broadcast_if_small


def expected_months(
    df: DataFrame, by: Sequence[str], tenure: str, churned: Column, horizon: int
) -> DataFrame:
    """Compute ``expected_months`` per group and ``tenure``: the sum of 1- to ``horizon``-month survival rates."""
    if horizon < 1:
        raise SettingsError(f"the horizon must be at least one month, not {horizon}")
    counts_df = df.groupBy(*by, tenure).agg(
        F.count("*").alias("n_rows"), F.count_if(churned).alias("n_left")
    )
    month = F.col(tenure).cast("long")
    window = Window.partitionBy(*by).orderBy(month.desc())
    at_risk = F.sum("n_rows").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    hazards = counts_df.withColumn(
        "step",
        F.struct(month.alias("month"), (F.col("n_left") / at_risk).alias("hazard")),
    )
    future_hazards = F.sort_array(
        F.collect_list("step").over(window.rangeBetween(-horizon, -1))
    )

    def update_survival(acc: Column, step: Column) -> Column:
        """Apply one month's hazard. Customers who churn in that month contribute only the preceding months."""
        churn_prob = acc["staying"] * step["hazard"]
        weighted_months = acc["months"] + churn_prob * (step["month"] - month - 1)
        return F.struct(
            (acc["staying"] - churn_prob).alias("staying"),
            weighted_months.alias("months"),
        )

    initial = F.struct(F.lit(1.0).alias("staying"), F.lit(0.0).alias("months"))
    lifetime = F.aggregate(
        "ahead",
        initial,
        update_survival,
        lambda acc: acc["months"] + acc["staying"] * horizon,
    )
    return hazards.withColumn("ahead", future_hazards).select(
        *by, tenure, lifetime.alias("expected_months")
    )


def with_expected_months(
    df: DataFrame, by: Sequence[str], tenure: str, churned: Column, horizon: int
) -> DataFrame:
    """Return the rows that have not ``churned``, joined to the ``expected_months`` for their group and tenure."""
    lookup_df = broadcast_if_small(expected_months(df, by, tenure, churned, horizon))
    return null_safe_join(df.filter(~churned), lookup_df, [*by, tenure])
