"""Streaming threshold evaluation over ``holdout_scores``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.scores import MODEL_KEYS, split_valid_scores
from holdfast.operators.thresholds import cost_curve_from_counts, step_counts
from holdfast.settings import DEFAULTS, Settings
from holdfast.sources.folder import ResultStore
from holdfast.sources.tables import stream_table
from holdfast.streaming import sinks


def stream_threshold_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    every: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain each model's cost curve and optimal threshold in ``curve`` as outcomes arrive.

    State is bounded at 100 counts per model, so rows may arrive arbitrarily late.
    """
    folder = ResultStore.for_job(spark, out_dir, "stream_threshold_curve")
    outcomes = stream_table(spark, data_dir, "holdout_scores", settings.spec)
    counts = step_counts(
        split_valid_scores(outcomes, settings.spec).accepted, MODEL_KEYS
    )
    curve_table = sinks.aggregate_table(folder / "curve", [*MODEL_KEYS, "step"])

    def compute_curve(cumulative_counts: DataFrame) -> DataFrame:
        return cost_curve_from_counts(
            cumulative_counts, MODEL_KEYS, settings.costs
        ).select(
            *MODEL_KEYS,
            "step",
            "threshold",
            "contacted",
            "missed",
            "expected_cost",
            "is_optimal",
        )

    def write_curve(cumulative_counts: DataFrame, batch_id: int) -> None:
        curve_table.replace(
            sinks.with_batch_id(compute_curve(cumulative_counts), batch_id)
        )

    sinks.await_queries(
        sinks.start(counts, write_curve, folder / "checkpoint", every, "complete")
    )
    return sinks.read_table_or_empty(curve_table, like=compute_curve(counts))
