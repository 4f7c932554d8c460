import pytest
from pyspark.sql import functions as F

from holdfast import DataQualityError, SchemaError
from holdfast.operators import cleaning, quality
from holdfast.plans import features
from holdfast.sources.folder import ResultStore
from holdfast.sources.tables import read_table
from holdfast.warehouse import Warehouse


@pytest.fixture
def staging(spark, tiny_data):
    return read_table(spark, tiny_data, "subscribers")


def test_conform_casts_numeric_strings_and_nulls_invalid_values(spark):
    valid_cases = {" 41 ": 41.0, "+41": 41.0, "41e0": 41.0, "-.5": -0.5}
    invalid_cases = dict.fromkeys(
        ["", "NaN", "Infinity", "12,50", "55d", "1e999", "41\n", "0x1F"]
    )
    raw_df = spark.createDataFrame(
        [(text, text) for text in valid_cases | invalid_cases],
        "text string, age string",
    )
    assert (
        dict(cleaning.conform(raw_df, strict=False).collect())
        == valid_cases | invalid_cases
    )


def test_strict_validation_reports_invalid_column_and_value(staging):
    accepted_df = cleaning.training_frame(staging).accepted
    quality.require_conformable(accepted_df)
    with pytest.raises(SchemaError, match="monthly_charge.*seventy"):
        quality.require_conformable(
            accepted_df.withColumn("monthly_charge", F.lit("seventy"))
        )


def test_cohorts_are_disjoint_and_exclude_outcome_columns(staging):
    labelled_df = cleaning.labelled_cohort(staging)
    scoring_df = cleaning.scoring_cohort(staging)
    cohort_stats = quality.base_rate(staging).first()
    assert (labelled_df.count(), scoring_df.count()) == (
        cohort_stats.n_labelled,
        cohort_stats.n_scoring,
    )
    assert labelled_df.join(scoring_df, "customer_id").isEmpty()
    assert not {"churn_category", "churn_reason"} & {
        *labelled_df.columns,
        *scoring_df.columns,
    }
    assert (
        cleaning.labelled_cohort(staging, keep_outcome=True).columns == staging.columns
    )


def test_publish_fails_when_missing_values_remain_after_fill(
    spark, tiny_data, tmp_path
):
    with pytest.raises(DataQualityError, match="online_backup"):
        Warehouse(ResultStore(spark, str(tmp_path))).publish(
            read_table(spark, tiny_data, "subscriber_dump")
        )
    assert not any(tmp_path.iterdir())
