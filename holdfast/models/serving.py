"""Model serving for batch and streaming scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.numbers import round_for_report
from holdfast.models.bundle import DECISION_COLUMNS, ModelBundle
from holdfast.models.classifiers import PROBABILITY
from holdfast.models.registry import ServedScorecard, find_model_tables
from holdfast.operators.requests import ENVELOPE_COLUMNS, is_valid, validate_requests
from holdfast.settings import Settings
from holdfast.sources.folder import ResultStore


def load_serving_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None,
    settings: Settings,
    calibrated: bool = False,
) -> ModelBundle:
    """Load the active scorecard or saved model from ``model_dir``, defaulting to the scorecard in ``data_dir``."""
    if model_dir and not find_model_tables(ResultStore(spark, str(model_dir))):
        return ModelBundle.load(ResultStore(spark, str(model_dir)))
    scorecard = ServedScorecard.find(spark, model_dir or data_dir, settings)
    return scorecard.calibrated() if calibrated else scorecard.plain()


def answer_requests(requests_df: DataFrame, model: ModelBundle) -> DataFrame:
    """Return one compact response per request: the decision if ``accepted``, else its body and validation errors."""
    is_accepted = is_valid()
    scored_df = model.decide_where(
        validate_requests(requests_df, model.settings.spec), is_accepted
    )
    rejected_body = F.when(~is_accepted, F.col("body")).alias("body")
    return scored_df.select(
        *ENVELOPE_COLUMNS,
        is_accepted.alias("accepted"),
        *DECISION_COLUMNS,
        rejected_body,
        "problems",
    )


def format_decisions(scored_df: DataFrame, *key_cols: str) -> DataFrame:
    """Select ``key_cols`` and the decision columns for output. The probability is rounded only at this step."""
    return scored_df.withColumn(PROBABILITY, round_for_report(PROBABILITY)).select(
        *key_cols, *DECISION_COLUMNS
    )


def get_rejected_requests(responses_df: DataFrame) -> DataFrame:
    return responses_df.filter("NOT accepted").select(
        *ENVELOPE_COLUMNS, "body", "problems"
    )
