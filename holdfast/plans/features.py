"""Feature preparation jobs: schema coercion, splitting, class weighting and encoding."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators import cleaning, sampling
from holdfast.operators.cleaning import SCORING, TRAINING
from holdfast.operators.encoding import Encoder, Scaler, Vocabulary
from holdfast.operators.quality import require_conformable
from holdfast.settings import DEFAULTS, Settings
from holdfast.sources.folder import ResultStore
from holdfast.sources.tables import read_table


def coerce_schema(
    spark: SparkSession,
    data_dir: str,
    *,
    strict: bool = False,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Cast ``subscriber_dump``, whose types come from another reader, to the training schema.

    Invalid values become null and their columns are listed in ``bad_columns``; with ``strict`` they fail the job.
    """
    raw = read_table(spark, data_dir, "subscriber_dump", settings.spec)
    if strict:
        require_conformable(raw, settings.spec)
    return cleaning.coerce(raw, settings.spec)


def inference_frame(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Conform ``subscriber_dump`` to the training feature schema; rejected rows go to ``quarantine``."""
    result = cleaning.inference_frame(
        read_table(spark, data_dir, "subscriber_dump", settings.spec), settings.spec
    )
    ResultStore.for_job(spark, out_dir, "inference_frame").write_table(
        "quarantine", result.rejected
    )
    return result.accepted


def training_frame(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the leakage-safe features and label; incomplete rows go to ``quarantine``."""
    result = cleaning.training_frame(
        read_table(spark, data_dir, "subscribers", settings.spec), settings.spec
    )
    ResultStore.for_job(spark, out_dir, "training_frame").write_table(
        "quarantine", result.rejected
    )
    return result.accepted


def _read_labels(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    spec = settings.spec
    return cleaning.select_labelled(
        read_table(spark, data_dir, "subscribers", spec), spec
    ).select(spec.key, "label")


def stratified_split(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split labelled customers into training and test sets with exact class proportions."""
    split = replace(settings.split, stratify=True)
    return sampling.with_holdout(
        _read_labels(spark, data_dir, settings), settings.spec.key, split
    )


def random_split(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split labelled customers into training and test sets of exact sizes, without stratification."""
    split = replace(settings.split, stratify=False)
    return sampling.with_holdout(
        _read_labels(spark, data_dir, settings), settings.spec.key, split
    )


def stratified_folds(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign labelled customers to stratified cross-validation folds."""
    return sampling.with_folds(
        _read_labels(spark, data_dir, settings), settings.spec.key, settings.split
    )


def class_weights(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Weight labelled customers so that both classes contribute equally to training."""
    labels = _read_labels(spark, data_dir, settings)
    return labels.withColumn(
        "weight", sampling.balanced_weight(sampling.label_counts(labels))
    )


def _read_complete_customers(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Read labelled and new customers with complete features; only rows with a ``label`` are used for fitting."""
    return cleaning.modelling_frame(
        read_table(spark, data_dir, "subscribers", settings.spec), settings.spec
    ).accepted


def standardize(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Scale the numeric features of labelled and new customers using statistics fitted on labelled rows."""
    spec = settings.spec
    customers = _read_complete_customers(spark, data_dir, settings)
    scaler = Scaler.fit(customers.filter(TRAINING), spec.numeric)
    scaled = scaler.transform(customers).select(spec.key, *spec.numeric)
    return scaled.filter(F.lit(scaler.n_rows > 0))


def one_hot(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """One-hot encode the categorical features using a vocabulary fitted on labelled customers."""
    customers = _read_complete_customers(spark, data_dir, settings)
    vocabulary = Vocabulary.fit(customers.filter(TRAINING), settings.spec.categorical)
    n_slots = F.lit(vocabulary.n_slots).alias("n_slots")
    return vocabulary.with_hot_slots(customers).select(
        settings.spec.key, n_slots, "hot_slots"
    )


def ordinal_encode(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Encode categories as ordinal codes; new customers with an unseen category go to ``quarantine``."""
    spec = settings.spec
    customers = _read_complete_customers(spark, data_dir, settings).select(
        spec.key, *spec.categorical, "label"
    )
    vocabulary = Vocabulary.fit(customers.filter(TRAINING), spec.categorical)
    unseen = vocabulary.unseen_values(customers.filter(SCORING), keep=[spec.key])
    ResultStore.for_job(spark, out_dir, "ordinal_encode").write_table(
        "quarantine", unseen
    )
    return vocabulary.with_codes(
        vocabulary.only_known(customers, trusted=TRAINING)
    ).drop("label")


def feature_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit preprocessing on labelled customers and return the new customers' feature matrix in long format.

    Writes the labelled customers' matrix to ``training_matrix`` and the slot metadata to ``slots``.
    """
    key = settings.spec.key
    customers = _read_complete_customers(spark, data_dir, settings)
    encoder = Encoder.fit(customers.filter(TRAINING), settings.spec)
    ResultStore.for_job(spark, out_dir, "feature_matrix").write_all(
        {
            "training_matrix": encoder.packed_rows(
                customers.filter(TRAINING), keep=[key, "label"]
            ),
            "slots": encoder.slots(spark),
        }
    )
    return encoder.entries(customers.filter(SCORING), keep=[key]).filter(
        F.lit(encoder.scaler.n_rows > 0)
    )
