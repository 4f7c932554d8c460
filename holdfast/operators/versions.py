"""Latest-record selection and upserts for versioned rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.reshape import null_safe_join


def get_latest_records(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest record per key, ordered by ``order_cols``. Uses partial aggregation before the shuffle."""
    value_cols = [name for name in df.columns if name not in key_cols]
    latest_df = df.groupBy(*key_cols).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_cols)).alias("_latest")
    )
    return latest_df.select(
        *(name if name in key_cols else f"_latest.{name}" for name in df.columns)
    )


def upsert_latest(
    current_df: DataFrame,
    updates_df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Upsert ``updates_df`` into ``current_df``, keeping the latest record per key.

    Assumes a large ``current_df`` with one row per key and far fewer updates. Only updated keys are
    aggregated. The other rows go through an anti join, which avoids a shuffle as long as the updated
    keys are small enough for Spark to broadcast. A current row whose first ordering column is null is
    replaced by any update.
    """
    updated_keys = updates_df.select(*key_cols).distinct()
    matched_df = null_safe_join(
        current_df.filter(F.isnotnull(order_cols[0])),
        updated_keys,
        key_cols,
        "left_semi",
    )
    unchanged_df = null_safe_join(current_df, updated_keys, key_cols, "left_anti")
    return unchanged_df.unionByName(
        get_latest_records(matched_df.unionByName(updates_df), key_cols, order_cols)
    )
