"""Classifier training jobs on ``read_current_customers``. Fits depend only on the data and seed, up to rounding."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.errors import DataQualityError
from holdfast.functions.rules import RULE_COLUMNS
from holdfast.models import candidates as presets
from holdfast.models.bundle import ModelBundle
from holdfast.models.calibration import fit_calibrated
from holdfast.models.candidates import Candidate, TrainingSet, in_key_order, rows_to_fit
from holdfast.models.classifiers import (
    PROBABILITY,
    CalibratedClassifier,
    Member,
    feature_importances,
)
from holdfast.models.promotion import train_and_promote_challenger
from holdfast.models.registry import publish
from holdfast.models.reports import read_headline
from holdfast.models.selection import cheapest_threshold, holdout_frame, train
from holdfast.operators import cleaning, scores
from holdfast.operators.cleaning import SCORING, TRAINING
from holdfast.operators.encoding import Encoder
from holdfast.operators.reshape import union_by_name
from holdfast.operators.sampling import with_holdout
from holdfast.plans.loading import labelled_cohort
from holdfast.session import run_concurrently
from holdfast.settings import DEFAULTS, Settings
from holdfast.sources.deliveries import PART_FILE_MIN_ROWS, delivered_lines
from holdfast.sources.folder import ResultStore
from holdfast.sources.progress import digest, run_once
from holdfast.sources.tables import read_table
from holdfast.warehouse import Warehouse, read_current_customers


def _fit_and_score(
    candidate: Candidate,
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    settings: Settings,
) -> DataFrame:
    """Fit on the training split and score both splits. Incomplete rows are written to ``quarantine``."""
    customers = read_current_customers(spark, data_dir, settings.spec)
    split_df = holdout_frame(
        customers, ResultStore.for_job(spark, out_dir, candidate.name), settings
    )
    train_df = rows_to_fit(split_df.filter("NOT is_test"), settings)
    classifier = candidate.fit_ordered(train_df, settings.spec, settings.split.seed)
    return classifier.predict(split_df).select(
        settings.spec.key, "label", "is_test", PROBABILITY
    )


def logistic_regression(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train a class-balanced logistic regression and score the training and test sets."""
    return _fit_and_score(
        presets.LOGISTIC_REGRESSION, spark, data_dir, out_dir, settings
    )


def decision_tree(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train a class-balanced decision tree of depth 6 and score the training and test sets."""
    return _fit_and_score(presets.DECISION_TREE, spark, data_dir, out_dir, settings)


def random_forest(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train an unweighted random forest of 100 trees and score the training and test sets."""
    return _fit_and_score(presets.RANDOM_FOREST, spark, data_dir, out_dir, settings)


def random_forest_balanced(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train a class-balanced random forest of 400 trees and score the training and test sets."""
    return _fit_and_score(
        presets.RANDOM_FOREST_BALANCED, spark, data_dir, out_dir, settings
    )


def gradient_boosting(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train 100 gradient-boosted trees of depth 3 and score the training and test sets."""
    return _fit_and_score(presets.GRADIENT_BOOSTING, spark, data_dir, out_dir, settings)


def subsampled_boosting(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train 400 gradient-boosted trees with row and feature subsampling and score the training and test sets."""
    return _fit_and_score(
        presets.SUBSAMPLED_BOOSTING, spark, data_dir, out_dir, settings
    )


def logistic_coefficients(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a logistic regression on all labelled customers and return its coefficients by feature.

    Numeric features are standardised, so their coefficients are comparable. Empty unless both classes are present.
    """
    spec = settings.spec
    candidate = presets.LOGISTIC_REGRESSION
    labelled_df = cleaning.training_frame(
        read_current_customers(spark, data_dir, spec), spec
    ).accepted
    train_df = rows_to_fit(in_key_order(labelled_df, spec.key), settings)
    train_set = TrainingSet.of(train_df, candidate.checked(Encoder.fit(train_df, spec)))
    terms = candidate.fit(train_set, settings.split.seed).terms(spark)
    return terms.selectExpr("feature", "category", "weight AS coefficient").filter(
        F.lit(len(train_set.counts) == 2)
    )


def _fit_base_and_calibrated(
    candidate: Candidate, split_df: DataFrame, settings: Settings
) -> tuple[Member, CalibratedClassifier]:
    train_df = rows_to_fit(split_df.filter("NOT is_test"), settings)
    base_model = candidate.fit_ordered(train_df, settings.spec, settings.split.seed)
    return base_model, fit_calibrated(candidate, train_df, settings)


def isotonic_calibration(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Calibrate a logistic regression with cross-validation and return raw and calibrated probabilities."""
    customers = read_current_customers(spark, data_dir, settings.spec)
    split_df = holdout_frame(
        customers, ResultStore.for_job(spark, out_dir, "isotonic_calibration"), settings
    )
    base_model, calibrated_model = _fit_base_and_calibrated(
        presets.LOGISTIC_REGRESSION, split_df, settings
    )
    predictions = calibrated_model.predict(
        base_model.predict(split_df, "raw_probability")
    )
    return predictions.select(
        settings.spec.key, "label", "is_test", "raw_probability", PROBABILITY
    )


def publish_scorecard(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    name: str = "scorecard",
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train and calibrate a linear model, then publish it to the model tables in ``out_dir``.

    Existing bundles in ``data_dir`` are copied over, and the new bundle gets a higher ID. Scoring jobs load it
    by using ``out_dir`` as their ``data_dir`` or ``model_dir``. Returns the new bundle's terms.
    """
    store = ResultStore.for_job(spark, out_dir, "publish_scorecard")
    split_df = holdout_frame(
        read_current_customers(spark, data_dir, settings.spec), store, settings
    )
    base_model, calibrated_model = _fit_base_and_calibrated(
        presets.SCORECARD, split_df, settings
    )
    if not calibrated_model.members:
        raise DataQualityError("there are no complete labelled customers to train on")
    threshold = cheapest_threshold(
        calibrated_model, split_df.filter("is_test"), settings.costs
    )
    return publish(
        store,
        name,
        threshold,
        base_model,
        calibrated_model,
        earlier=ResultStore(spark, str(data_dir)),
    )


def refresh_and_retrain(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge updates into production, retrain, and promote the challenger only if it costs less than the champion.

    ``warehouse_dir`` defaults to ``warehouse`` under ``out_dir``. A promoted model is published to ``out_dir``.
    Returns both models' probabilities for each complete labelled customer, with both costs and the decision.
    """
    store = ResultStore.for_job(spark, out_dir, "refresh_and_retrain")
    warehouse = Warehouse(
        (
            ResultStore(spark, str(warehouse_dir))
            if warehouse_dir
            else store / "warehouse"
        ),
        settings.spec,
    )
    warehouse.start_from(data_dir)
    warehouse.merge(read_table(spark, data_dir, "subscriber_updates", settings.spec))
    return train_and_promote_challenger(
        warehouse.production(), ResultStore(spark, str(data_dir)), store, settings
    )


def model_roundtrip(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Save a linear model and its threshold to ``model``, reload it, and score new customers with both copies."""
    spec = settings.spec
    candidate = presets.LOGISTIC_REGRESSION
    customers = cleaning.modelling_frame(
        read_current_customers(spark, data_dir, spec), spec, RULE_COLUMNS
    ).accepted
    labelled_df = customers.filter(TRAINING)
    model = candidate.fit_ordered(
        rows_to_fit(in_key_order(labelled_df, spec.key), settings),
        spec,
        settings.split.seed,
    )
    threshold = cheapest_threshold(model, labelled_df, settings.costs)
    store = ResultStore.for_job(spark, out_dir, "model_roundtrip") / "model"
    ModelBundle(candidate.name, threshold, model, settings).save(store)

    predictions = ModelBundle.load(store).decide(
        model.predict(customers.filter(SCORING), "probability_before")
    )
    probability_after = F.col(PROBABILITY).alias("probability_after")
    return predictions.select(
        spec.key, "probability_before", probability_after, "threshold", "will_churn"
    )


def _encode_and_fit_forest(
    labelled_df: DataFrame, settings: Settings
) -> tuple[DataFrame, Encoder, Member]:
    """Fit an ordinal encoder on all labelled rows, then an unweighted random forest on an unstratified split."""
    spec = settings.spec
    split = replace(settings.split, stratify=False)
    labelled_df = in_key_order(labelled_df, spec.key)
    split_df, encoder = run_concurrently(
        labelled_df.sparkSession,
        lambda: with_holdout(labelled_df, spec.key, split),
        lambda: Encoder.fit_ordinal(labelled_df, spec),
    )
    train_set = TrainingSet.of(
        rows_to_fit(split_df.filter("NOT is_test"), settings), encoder
    )
    return split_df, encoder, presets.RANDOM_FOREST.fit(train_set, split.seed)


def feature_importance(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank features by their random forest importance."""
    spec = settings.spec
    labelled_df = cleaning.training_frame(
        read_current_customers(spark, data_dir, spec), spec
    ).accepted
    *_, forest = _encode_and_fit_forest(labelled_df, settings)
    return feature_importances(spark, forest, spec)


def forest_target_list(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run a quick end-to-end analysis: train a random forest with ordinal encoding and list predicted churners.

    Writes the test set's ``confusion_matrix`` and ``classification_report``, the ``feature_importance`` and the
    ``target_list`` of new customers as CSV. Excluded customers are written under ``quarantine``.
    """
    spec = settings.spec
    store = ResultStore.for_job(spark, out_dir, "forest_target_list")
    staging_df = read_current_customers(spark, data_dir, spec)
    customers, incomplete_df = cleaning.modelling_frame(staging_df, spec)
    split_df, encoder, forest = _encode_and_fit_forest(
        customers.filter(TRAINING), settings
    )

    scoring_df = customers.filter(SCORING)
    cohort = F.expr(
        "CASE WHEN label IS NULL THEN 'joined' WHEN is_test THEN 'test' ELSE 'train' END"
    )
    predictions = forest.predict(
        union_by_name([split_df, encoder.vocabulary.only_known(scoring_df)])
    ).select(
        spec.key,
        "label",
        cohort.alias("cohort"),
        PROBABILITY,
        scores.is_predicted_churn(PROBABILITY)
        .cast("int")
        .alias("customer_status_predicted"),
    )
    predictions = store.write_all(
        {
            "predictions": predictions,
            "quarantine/incomplete": incomplete_df,
            "quarantine/unseen": encoder.vocabulary.unseen_values(
                scoring_df, keep=[spec.key]
            ),
        },
        csv={"feature_importance": feature_importances(spark, forest, spec)},
    )["predictions"]

    test_df = predictions.filter("cohort = 'test'").withColumnRenamed(
        PROBABILITY, "score"
    )
    churners_df = predictions.filter(
        "cohort = 'joined' AND customer_status_predicted = 1"
    )
    original_df = cleaning.scoring_cohort(staging_df, spec, keep_outcome=True)
    store.write_all(
        csv={
            "confusion_matrix": scores.confusion_matrix(test_df, []),
            "classification_report": scores.classification_report(test_df, [], spec),
            "target_list": original_df.join(
                churners_df.select(spec.key, "customer_status_predicted"), spec.key
            ),
        }
    )
    return predictions


def train_select_calibrate(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
    candidates: Sequence[Candidate] = presets.CANDIDATES,
) -> DataFrame:
    """Run the full training pipeline: fit all candidates, calibrate the lowest-cost one and select its threshold.

    Overwrites ``model`` and ``reports``, and returns the selected model's scores for all labelled customers.
    """
    store = ResultStore.for_job(spark, out_dir, "train_select_calibrate")
    labelled_df = labelled_cohort(
        spark, data_dir, warehouse_dir=warehouse_dir, settings=settings
    )
    split_df = holdout_frame(labelled_df, store, settings)
    result = train(
        split_df,
        candidates,
        settings,
        store,
        trials=ResultStore.for_job(spark, None, "trials"),
    )
    predictions = result.model.decide(
        result.fitted[result.model.name].predict(split_df, "raw_probability")
    )
    return predictions.select(
        settings.spec.key,
        "label",
        "is_test",
        "model_name",
        "raw_probability",
        PROBABILITY,
        "threshold",
        "will_churn",
    )


def load_and_train(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    csv_path: str | None = None,
    min_rows: int = PART_FILE_MIN_ROWS,
    settings: Settings = DEFAULTS,
    candidates: Sequence[Candidate] = presets.CANDIDATES,
) -> DataFrame:
    """Validate and load CSV files into the warehouse, then train and save a model and its reports.

    A rerun with the same ``out_dir`` skips the load, individual candidates or all training if already completed
    for identical input lines, customers and settings. Returns the run's summary metrics.
    """
    store = ResultStore.for_job(spark, out_dir, "load_and_train")
    lines = delivered_lines(spark, data_dir, csv_path, settings.spec)
    warehouse = Warehouse(store / "warehouse", settings.spec)
    run_once(
        store,
        "load",
        digest(lines, min_rows, settings.spec),
        lambda: warehouse.build(lines, min_rows),
    )
    training_digest = digest(warehouse.production(), settings, *candidates)

    def run_training() -> None:
        split_df = holdout_frame(warehouse.production(), store, settings)
        train(
            split_df,
            candidates,
            settings,
            store,
            trials=store / "trials" / training_digest,
        )

    run_once(store, "train", training_digest, run_training)
    n_staging = warehouse.row_counts().select("n_staging").scalar()
    return read_headline(store / "reports").select(n_staging.alias("n_staging"), "*")
