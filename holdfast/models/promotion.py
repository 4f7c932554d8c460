"""Champion/challenger promotion: evaluate a model trained on current labels against the serving model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.metrics import ContactMetrics, class_count_aggs, flag_count_aggs
from holdfast.models.calibration import fit_calibrated
from holdfast.models.candidates import LOGISTIC_REGRESSION, SCORECARD, rows_to_fit
from holdfast.models.registry import ServedScorecard, find_model_tables, publish
from holdfast.models.selection import cheapest_threshold_of, holdout_frame
from holdfast.session import reliable_checkpoint
from holdfast.settings import Settings
from holdfast.sources.folder import ResultStore
from holdfast.sources.progress import digest

_DECISION_SCHEMA = (
    "new_threshold double, old_cost double, new_cost double, promoted boolean"
)


def _load_champion(
    data_folder: ResultStore, output_folder: ResultStore, settings: Settings
) -> ServedScorecard:
    """Load the latest bundle across the data folder and previously promoted challengers."""
    scorecards = (
        ServedScorecard.find(data_folder.spark, folder.path, settings)
        for folder in (find_model_tables(output_folder), data_folder)
        if folder
    )
    return max(scorecards, key=lambda scorecard: scorecard.bundle.bundle_id)


def train_and_promote_challenger(
    customers_df: DataFrame,
    data_folder: ResultStore,
    output_folder: ResultStore,
    settings: Settings,
) -> DataFrame:
    """Fit a calibrated linear model and publish it to ``output_folder`` if its test cost is below the champion's.

    The challenger's threshold is tuned on the non-test rows and the champion keeps its own, avoiding test set
    leakage. Each combination of customers, settings and champion has a folder under ``challenges`` with its
    ``quarantine``, ``scores`` and ``decision``. Reruns reuse the decision and publish the model at most once.
    """
    # Checkpoint so the four downstream actions don't each re-merge a production table's pending updates.
    customers_df = reliable_checkpoint(customers_df)
    model_name = f"refresh_{digest(customers_df, settings)}"
    active_model = _load_champion(data_folder, output_folder, settings)
    is_published = active_model.bundle.model_name == model_name
    champion = active_model.predecessor() if is_published else active_model
    folder = (
        output_folder
        / "challenges"
        / f"{model_name}-against-{champion.bundle.bundle_id}"
    )
    if not folder.has("decision"):
        split_df = holdout_frame(customers_df, folder, settings)
        champion_bundle = champion.calibrated()
        train_df = rows_to_fit(split_df.filter("NOT is_test"), settings)
        challenger = fit_calibrated(LOGISTIC_REGRESSION, train_df, settings)
        predictions_df = challenger.predict_in_batches(
            champion_bundle.classifier.predict_in_batches(split_df, "old_probability"),
            "new_probability",
        )
        columns = (
            settings.spec.key,
            "label",
            "is_test",
            "old_probability",
            "new_probability",
        )
        scores_df = folder.write_table("scores", predictions_df.select(*columns))
        tuning_df = scores_df.filter("NOT is_test").withColumnRenamed(
            "new_probability", "score"
        )
        threshold = cheapest_threshold_of(tuning_df, settings.costs)
        decision_df = reliable_checkpoint(
            _decide_promotion(
                scores_df.filter("is_test"),
                champion_bundle.threshold,
                threshold,
                settings,
            )
        )
        if decision_df.first().promoted and not is_published:
            uncalibrated = SCORECARD.fit_ordered(
                train_df, settings.spec, settings.split.seed
            )
            publish(
                output_folder,
                model_name,
                threshold,
                uncalibrated,
                challenger,
                earlier=data_folder,
            )
        folder.write_json("decision", decision_df)
    decision = folder.read_json("decision", _DECISION_SCHEMA).first().asDict()
    return folder.read_table("scores").withColumns(
        {column: F.lit(value) for column, value in decision.items()}
    )


def _decide_promotion(
    test_df: DataFrame, old_threshold: float, new_threshold: float, settings: Settings
) -> DataFrame:
    counts_df = test_df.agg(
        *class_count_aggs(),
        *flag_count_aggs(F.col("old_probability") >= old_threshold, "old_"),
        *flag_count_aggs(F.col("new_probability") >= new_threshold, "new_"),
    )
    cost_cols = (
        ContactMetrics.of(prefix).cost(settings.costs).alias(f"{prefix}cost")
        for prefix in ("old_", "new_")
    )
    decision_df = counts_df.select(
        F.lit(new_threshold).alias("new_threshold"), *cost_cols
    )
    return decision_df.withColumn("promoted", F.expr("new_cost < old_cost"))
