"""Streaming jobs over ``scoring_requests``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.models.classifiers import PROBABILITY
from holdfast.models.serving import (
    answer_requests,
    format_decisions,
    get_rejected_requests,
    load_serving_model,
)
from holdfast.operators.requests import deduplicate_requests
from holdfast.operators.targeting import disagrees_with_rule
from holdfast.session import cached
from holdfast.settings import DEFAULTS, Settings
from holdfast.sources.folder import ResultStore
from holdfast.sources.tables import stream_table
from holdfast.streaming import sinks


def _score_request_stream(
    spark: SparkSession, data_dir: str, model_dir: str | None, settings: Settings
) -> DataFrame:
    """Return one response per request. The model is loaded once, and requests are deduplicated before parsing."""
    model = load_serving_model(spark, data_dir, model_dir, settings)
    return answer_requests(
        deduplicate_requests(stream_table(spark, data_dir, "scoring_requests")), model
    )


def stream_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    model_dir: str | None = None,
    every: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Validate and score each request as it arrives, writing its response exactly once.

    Appends responses to ``answers``, and invalid requests with their rejection reasons to ``quarantine``.
    """
    folder = ResultStore.for_job(spark, out_dir, "stream_scoring")
    responses = _score_request_stream(spark, data_dir, model_dir, settings)

    def format_responses(df: DataFrame) -> DataFrame:
        return format_decisions(df, "request_id", "accepted")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # Materialize the cache first, so that the two writes cannot both update the streaming state.
            batch_df.count()
            sinks.append_batch(
                folder,
                batch_id,
                {
                    "answers": format_responses(batch_df),
                    "quarantine": get_rejected_requests(batch_df),
                },
            )

    sinks.await_queries(
        sinks.start(
            responses, write_batch, folder / "checkpoint", every, large_state=True
        )
    )
    return sinks.read_batches(folder, "answers", like=format_responses(responses))


def stream_request_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    model_dir: str | None = None,
    every: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain daily metrics per caller in ``traffic``: rejections, churn flags and disagreements with the baseline rule.

    Requests are grouped by event time, so a late request counts toward the day it was sent.
    """
    folder = ResultStore.for_job(spark, out_dir, "stream_request_monitor")
    daily_metrics = (
        _score_request_stream(spark, data_dir, model_dir, settings)
        .groupBy(F.to_date("sent_at").alias("sent_date"), "caller")
        .agg(
            F.count("*").alias("n_requests"),
            F.count_if(~F.col("accepted")).alias("n_rejected"),
            F.count_if("will_churn").alias("n_flagged"),
            F.count_if(disagrees_with_rule()).alias("n_disagree"),
            F.avg(PROBABILITY).alias("mean_probability"),
        )
    )
    traffic_table = sinks.aggregate_table(folder / "traffic", ["sent_date", "caller"])
    query = sinks.start(
        daily_metrics,
        sinks.make_upsert_sink(traffic_table),
        folder / "checkpoint",
        every,
        "update",
        large_state=True,
    )
    sinks.await_queries(query)
    return sinks.read_table_or_empty(traffic_table, like=daily_metrics)
