"""Detect feature drift between training and serving data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.operators.encoding import Scaler
from holdfast.operators.reshape import aggregate_by_category, union_by_name
from holdfast.spec import SUBSCRIBERS, TableSpec

# Numeric bins are half a training standard deviation wide, with one overflow bin per tail beyond three deviations.
BANDS_PER_DEVIATION = 2
OUTERMOST_DEVIATION = 3

# Added to every count, so that a value present in only one dataset gives a large but finite index.
SMOOTHING = 0.5

# Conventional thresholds for the population stability index (PSI).
PSI_STABLE_THRESHOLD = 0.1
PSI_SHIFTED_THRESHOLD = 0.25


def _bin_numeric_feature(scaler: Scaler, name: str) -> Column:
    max_bin = BANDS_PER_DEVIATION * OUTERMOST_DEVIATION
    position = F.expr(scaler.scaled_sql(name)) * BANDS_PER_DEVIATION
    return F.floor(
        F.greatest(F.least(position, F.lit(max_bin)), F.lit(-max_bin - 1))
    ).cast("string")


def feature_drift(
    train_df: DataFrame, serving_df: DataFrame, spec: TableSpec = SUBSCRIBERS
) -> DataFrame:
    """Return ``feature, n_training, n_served, stability_index, verdict`` for two DataFrames of complete rows.

    PSI sums ``(p - q) * ln(p / q)`` over a feature's values, where ``p`` and ``q`` are their proportions in
    each dataset. The index and verdict are null if either dataset is empty.
    """
    scaler = Scaler.fit(train_df, spec.numeric)
    bin_exprs = {name: _bin_numeric_feature(scaler, name) for name in spec.numeric}
    count_dfs = (
        aggregate_by_category(
            train_df.withColumns(bin_exprs), spec.features, n_training=F.count("*")
        ),
        aggregate_by_category(
            serving_df.withColumns(bin_exprs), spec.features, n_served=F.count("*")
        ),
    )
    counts_df = (
        union_by_name(count_dfs)
        .groupBy("feature", "category")
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("n_training", "n_served")
            )
        )
    )
    # The totals cancel out of the log term, so there is no need to join them back to the per-value counts.
    expected = F.col("n_training") + SMOOTHING
    actual = F.col("n_served") + SMOOTHING
    log_ratio = F.ln(expected / actual)
    psi_expr = F.sum(expected * log_ratio) / F.sum(expected) - F.sum(
        actual * log_ratio
    ) / F.sum(actual)
    metrics_df = counts_df.groupBy("feature").agg(
        F.sum("n_training").alias("n_training"),
        F.sum("n_served").alias("n_served"),
        F.when(F.least(F.sum("n_training"), F.sum("n_served")) > 0, psi_expr).alias(
            "stability_index"
        ),
    )
    psi = F.col("stability_index")
    drift_status = F.when(psi >= PSI_SHIFTED_THRESHOLD, "shifted").when(
        psi >= PSI_STABLE_THRESHOLD, "drifting"
    )
    return metrics_df.withColumn(
        "verdict", drift_status.when(psi.isNotNull(), "stable")
    )
