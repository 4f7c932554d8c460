"""Jobs that apply a saved model to requests, customers and scenarios.

The default model is the currently served scorecard in the data directory. ``model_dir`` overrides it with
another directory of published scorecards, or with a training run's ``model`` directory, in which case that
run's settings define the features. Customers are loaded with ``read_current_customers``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.errors import SettingsError
from holdfast.functions.numbers import round_for_report
from holdfast.functions.rules import RULE_COLUMNS
from holdfast.models.bundle import ModelBundle
from holdfast.models.classifiers import PROBABILITY, LinearClassifier
from holdfast.models.reasons import top_reason_codes
from holdfast.models.registry import ServedScorecard
from holdfast.models.serving import (
    answer_requests,
    format_decisions,
    get_rejected_requests,
    load_serving_model,
)
from holdfast.operators import cleaning, drift, profiles, requests, targeting
from holdfast.operators.scores import is_predicted_churn
from holdfast.operators.versions import get_latest_records
from holdfast.session import reliable_checkpoint, spread, run_concurrently
from holdfast.settings import DEFAULTS, Settings
from holdfast.sources.folder import ResultStore
from holdfast.sources.tables import read_table
from holdfast.spec import TableSpec
from holdfast.warehouse import VERSION_ORDER, read_current_customers


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scoring_requests")


def _read_valid_requests(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return requests.split_valid_requests(
        requests.deduplicate_requests(_read_requests(spark, data_dir)), settings.spec
    ).accepted


def record_defaults(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Convert valid requests to complete feature rows, filling missing fields with their defaults."""
    return _read_valid_requests(spark, data_dir, settings).select(
        "request_id", *settings.spec.features, "n_defaulted"
    )


def record_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return all validation errors, and write the requests to the ``valid`` and ``rejected`` tables."""
    store = ResultStore.for_job(spark, out_dir, "record_validation")
    requests_df = _read_requests(spark, data_dir)
    invalid_df = requests.split_valid_requests(
        spread(requests_df), settings.spec
    ).rejected
    rejected_df = store.write_table(
        "rejected", requests.deduplicate_requests(invalid_df)
    )
    store.write_table(
        "valid",
        requests.deduplicate_requests(requests_df).join(
            rejected_df, "request_id", "left_anti"
        ),
    )
    return rejected_df.select("request_id", F.inline("problems"))


def unseen_categories(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find categories in scoring requests that were not seen in training, which the model silently ignores."""
    if model_dir:
        model = load_serving_model(spark, data_dir, model_dir, settings)
        known_categories_df = model.classifier.known_categories(spark)
        settings = model.settings
    else:
        known_categories_df = ServedScorecard.find(
            spark, data_dir, settings
        ).known_categories()
    return requests.find_unseen_categories(
        _read_valid_requests(spark, data_dir, settings),
        known_categories_df,
        settings.spec,
    )


def feature_drift(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure feature drift between the training data and scoring requests.

    Requests are compared after defaults are applied, so a frequently omitted field shows up as drift.
    """
    spec = settings.spec
    training_df = cleaning.training_frame(
        read_current_customers(spark, data_dir, spec), spec
    ).accepted
    return drift.feature_drift(
        training_df, _read_valid_requests(spark, data_dir, settings), spec
    )


def score_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    model_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Validate raw requests, fill defaults and score them, storing both model and contract rule decisions.

    Overwrites the ``predictions`` and ``quarantine`` tables. An invalid request never affects other requests.
    """
    model = load_serving_model(spark, data_dir, model_dir, settings)
    responses_df = reliable_checkpoint(
        requests.deduplicate_requests(
            answer_requests(spread(_read_requests(spark, data_dir)), model)
        )
    )
    tables = {
        "predictions": format_decisions(responses_df.filter("accepted"), "request_id"),
        "quarantine": get_rejected_requests(responses_df),
    }
    return ResultStore.for_job(spark, out_dir, "score_requests").write_all(tables)[
        "predictions"
    ]


def batch_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    model_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score batched requests and count the scored, rejected and flagged records per batch.

    Writes each valid record's probability to ``probabilities`` and the counts to ``batches``.
    """
    model = load_serving_model(spark, data_dir, model_dir, settings)
    responses_df = answer_requests(
        spread(_read_requests(spark, data_dir).filter("batch_id IS NOT NULL")), model
    )
    projected_df = responses_df.select(
        "batch_id", "request_id", PROBABILITY, "accepted", "will_churn"
    )
    deduplicated_df = reliable_checkpoint(requests.deduplicate_requests(projected_df))
    batches_df = deduplicated_df.groupBy("batch_id").agg(
        F.count_if("accepted").alias("n"),
        F.count_if(~F.col("accepted")).alias("n_rejected"),
        F.count_if("will_churn").alias("n_flagged"),
        F.lit(model.threshold).alias("threshold"),
    )
    tables = {
        "probabilities": deduplicated_df.filter("accepted").drop(
            "accepted", "will_churn"
        ),
        "batches": batches_df,
    }
    return ResultStore.for_job(spark, out_dir, "batch_summary").write_all(tables)[
        "batches"
    ]


def _split_active_customers(
    customers: DataFrame, spec: TableSpec, new_only: bool = False
) -> cleaning.ValidationResult:
    """Conform active customers and split them into complete and incomplete records.

    The ``stored`` struct holds the original values of the numeric features.
    """
    statuses = [spec.joined] if new_only else [spec.stayed, spec.joined]
    active_df = cleaning.filter_by_status(customers, spec, *statuses)
    return cleaning.split_by_completeness(
        cleaning.conform_with_originals(active_df, spec), spec
    )


def _score_active_customers(
    spark: SparkSession, data_dir: str, model: ModelBundle, new_only: bool = False
) -> cleaning.ValidationResult:
    """Score active customers with complete records; return incomplete records with their original values."""
    spec = model.settings.spec
    complete_df, incomplete_df = _split_active_customers(
        read_current_customers(spark, data_dir, spec), spec, new_only
    )
    # Skip repartitioning for a single scorecard: the shuffle costs more than the scoring.
    if not isinstance(model.classifier, LinearClassifier):
        complete_df = spread(complete_df, spec.key)
    return cleaning.ValidationResult(
        model.decide(complete_df), cleaning.restore_originals(incomplete_df, spec)
    )


def calibrated_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    model_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score all active customers with the calibrated model, overwriting ``scores`` and ``quarantine``."""
    model = load_serving_model(spark, data_dir, model_dir, settings, calibrated=True)
    scored_df, incomplete_df = _score_active_customers(spark, data_dir, model)
    tables = {
        "scores": format_decisions(scored_df, model.settings.spec.key),
        "quarantine": incomplete_df,
    }
    return ResultStore.for_job(spark, out_dir, "calibrated_scoring").write_all(tables)[
        "scores"
    ]


def rule_disagreement(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """List the active customers for whom the model and the contract rule disagree."""
    model = load_serving_model(spark, data_dir, model_dir, settings)
    disagreements_df = _score_active_customers(spark, data_dir, model).accepted.filter(
        targeting.disagrees_with_rule()
    )
    probability = round_for_report(PROBABILITY).alias(PROBABILITY)
    return disagreements_df.select(
        model.settings.spec.key,
        "contract",
        probability,
        "will_churn",
        "rule_baseline_would_flag",
    )


def budget_target_list(
    spark: SparkSession,
    data_dir: str,
    *,
    share: float = 0.1,
    model_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rank active customers by churn risk and return the top ``share``, to fit a fixed contact budget."""
    model = load_serving_model(spark, data_dir, model_dir, settings)
    return targeting.select_within_budget(
        _score_active_customers(spark, data_dir, model).accepted,
        model.settings.spec.key,
        share,
    )


def value_target_list(
    spark: SparkSession,
    data_dir: str,
    *,
    offer_cost: float = 25.0,
    save_rate: float = 0.25,
    months: int = 12,
    model_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """List the active customers whose expected retained revenue exceeds the cost of a retention offer.

    An offer retains ``save_rate`` of the churners who receive it, who then pay for another ``months``. With the
    defaults, a churner with a monthly charge of 67 is worth eight offers, matching the default cost ratio.
    """
    if not (0 < save_rate <= 1 and months > 0):
        raise SettingsError(
            f"an offer must keep a share of churners for some months, not {save_rate} for {months}"
        )
    model = load_serving_model(spark, data_dir, model_dir, settings, calibrated=True)
    scored_df = _score_active_customers(spark, data_dir, model).accepted
    retained_revenue = F.col("monthly_charge") * (save_rate * months)
    return targeting.select_profitable_targets(
        scored_df, model.settings.spec.key, retained_revenue, offer_cost
    )


def score_reasons(
    spark: SparkSession,
    data_dir: str,
    *,
    n_reasons: int = 3,
    model_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the top reason codes for each flagged active customer, relative to the average active customer."""
    model = ServedScorecard.find(spark, model_dir or data_dir, settings).plain()
    active_df = _split_active_customers(
        read_current_customers(spark, data_dir, settings.spec), settings.spec
    ).accepted
    return top_reason_codes(
        model.classifier,
        model.decide(active_df).filter("will_churn"),
        active_df,
        settings.spec,
        n_reasons,
    )


def model_changeover(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare the decisions of the current and previous scorecards by contract type.

    A scorecard with no predecessor is compared with itself, so no changes are reported.
    """
    scorecard = ServedScorecard.find(spark, model_dir or data_dir, settings)
    model, previous_model = run_concurrently(
        spark, scorecard.plain, lambda: (scorecard.predecessor() or scorecard).plain()
    )
    comparison_df = previous_model.classifier.predict(
        _score_active_customers(spark, data_dir, model).accepted, "earlier_probability"
    )
    return targeting.compare_decisions(
        comparison_df, ["contract"], "earlier_probability", previous_model.threshold
    )


def revenue_at_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Estimate the monthly revenue at risk from churn, by state and contract."""
    model = load_serving_model(spark, data_dir, model_dir, settings)
    return targeting.revenue_at_risk(
        _score_active_customers(spark, data_dir, model).accepted, ["state", "contract"]
    )


def target_list(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    model_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export all columns for new customers with a churn probability above 0.5.

    Overwrites the ``target_list`` CSV export and the ``quarantine`` table.
    """
    model = load_serving_model(spark, data_dir, model_dir, settings)
    scored_df, incomplete_df = _score_active_customers(
        spark, data_dir, model, new_only=True
    )
    spec = model.settings.spec
    restored_df = cleaning.fill_nulls(
        cleaning.restore_originals(
            scored_df.filter(is_predicted_churn(PROBABILITY)), spec
        ),
        spec,
    )
    targets_df = restored_df.select(
        *spec.columns, F.lit(1).alias("customer_status_predicted")
    )
    ResultStore.for_job(spark, out_dir, "target_list").write_all(
        {"quarantine": incomplete_df}, csv={"target_list": targets_df}
    )
    return targets_df


def joined_outcome_review(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare model and contract rule costs for new customers, using the outcomes in later updates."""
    model = load_serving_model(spark, data_dir, model_dir, settings)
    spec = model.settings.spec
    status_updates_df = read_table(spark, data_dir, "subscriber_updates", spec).select(
        spec.key, spec.status, *VERSION_ORDER
    )
    outcomes_df = cleaning.select_labelled(
        get_latest_records(status_updates_df, [spec.key], VERSION_ORDER), spec
    )
    # Read the snapshot, because updates have overwritten the originally scored rows in production.
    new_customers_df = _split_active_customers(
        read_table(spark, data_dir, "subscribers", spec), spec, new_only=True
    ).accepted
    return targeting.evaluate_decision_costs(
        model.decide(new_customers_df), outcomes_df, spec.key, settings.costs
    )


def what_if_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score scenarios that each override some fields of the modal customer profile."""
    model, scenarios_df = run_concurrently(
        spark,
        lambda: load_serving_model(spark, data_dir, model_dir, settings),
        lambda: read_table(spark, data_dir, "what_if_scenarios"),
    )
    spec = model.settings.spec
    labelled_df = cleaning.select_labelled(
        read_current_customers(spark, data_dir, spec), spec
    )
    modal_profile_df = profiles.modes(
        labelled_df, list(dict.fromkeys((*spec.features, *RULE_COLUMNS)))
    )
    customers_df = cleaning.conform(
        targeting.apply_scenarios(scenarios_df, modal_profile_df), spec
    )
    scored_df = model.decide_where(customers_df, cleaning.is_complete(spec))
    return scored_df.select(
        "scenario_id",
        PROBABILITY,
        "will_churn",
        targeting.disagrees_with_rule().alias("disagrees_with_rule"),
    )
