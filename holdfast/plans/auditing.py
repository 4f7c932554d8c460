"""Data quality jobs for the ``subscribers`` snapshot, the raw ``subscriber_dump`` export and delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.errors import SchemaError
from holdfast.operators import quality
from holdfast.operators.baselines import rule_scores
from holdfast.operators.cleaning import select_labelled, cast_numeric_features
from holdfast.operators.loads import BAD_HEADER, is_malformed, split_lines
from holdfast.operators.reshape import union_by_name
from holdfast.session import reliable_checkpoint
from holdfast.settings import DEFAULTS, Settings
from holdfast.sources.deliveries import delivered_lines, read_records
from holdfast.sources.folder import ResultStore
from holdfast.sources.tables import read_table
from holdfast.spec import TableSpec


def _read_valid_export_rows(
    spark: SparkSession, csv_path: str, spec: TableSpec
) -> DataFrame:
    lines = reliable_checkpoint(split_lines(read_records(spark, csv_path, spec), spec))
    if bad_header_row := lines.filter(F.col("problem") == BAD_HEADER).first():
        raise SchemaError(
            f"the header of {bad_header_row.file_name} does not name the declared columns"
        )
    return lines.filter("problem IS NULL").select(*spec.columns)


def data_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    csv_path: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Audit an export for duplicates, base rate, leakage, structural nulls and the revenue gap.

    Reads ``subscriber_dump``, or the CSV files at ``csv_path`` if given, including records with invalid
    numeric values. Writes the audit report as JSON to ``data_audit`` and the rule-based baseline metrics
    as CSV to ``baselines``.
    """
    spec = settings.spec
    export_df = (
        _read_valid_export_rows(spark, csv_path, spec)
        if csv_path
        else read_table(spark, data_dir, "subscriber_dump", spec)
    )
    reports = ResultStore.for_job(spark, out_dir, "data_audit").write_all(
        json={
            "data_audit": quality.format_audit_report(
                quality.compute_audit_metrics(export_df, spec)
            )
        },
        csv={
            "baselines": rule_scores(
                select_labelled(cast_numeric_features(export_df, spec), spec)
            )
        },
    )
    return reports["data_audit"]


def delivery_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    csv_path: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Audit each delivered CSV file before loading, including files that the load would reject.

    Records with the expected field count are treated as rows; other lines count as unreadable. Returns the
    unrounded ``data_audit`` metrics per file. Writes them rounded to ``delivery_audit``, along with ``baselines``.
    """
    spec, group_cols = settings.spec, ["file_name"]
    lines = reliable_checkpoint(
        split_lines(delivered_lines(spark, data_dir, csv_path, spec), spec)
    )
    file_error_counts = lines.groupBy(*group_cols).agg(
        F.count_if(is_malformed()).alias("n_unreadable"),
        F.count_if(quality.has_invalid_number(spec)).alias("n_bad_number_rows"),
    )
    parsed_df = lines.filter("problem IS NULL").select(*group_cols, *spec.columns)
    metrics = reliable_checkpoint(
        quality.compute_audit_metrics(parsed_df, spec, group_cols, file_error_counts)
    )
    ResultStore.for_job(spark, out_dir, "delivery_audit").write_all(
        json={"delivery_audit": quality.format_audit_report(metrics)},
        csv={
            "baselines": rule_scores(
                select_labelled(cast_numeric_features(parsed_df, spec), spec),
                by=group_cols,
            )
        },
    )
    return metrics


def staging_check(
    spark: SparkSession,
    data_dir: str,
    *,
    min_rows: int = quality.MIN_ROWS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Check that the snapshot and the export have unique keys and are not truncated."""

    def check_table(table_name: str) -> DataFrame:
        result_df = quality.check_load(
            read_table(spark, data_dir, table_name, settings.spec),
            min_rows,
            settings.spec,
        )
        return result_df.select(F.lit(table_name).alias("table_name"), "*")

    return union_by_name(map(check_table, ("subscribers", "subscriber_dump")))


def null_counts(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count nulls in each snapshot column. An undeclared column fails the job."""
    return quality.null_counts(
        read_table(spark, data_dir, "subscribers", settings.spec), settings.spec.columns
    )


def null_counts_wide(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the snapshot's null counts as a single row."""
    return quality.null_counts_wide(
        read_table(spark, data_dir, "subscribers", settings.spec)
    )


def base_rate(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute cohort sizes, the churn rate and the baseline accuracy of always predicting no churn."""
    return quality.base_rate(
        read_table(spark, data_dir, "subscribers", settings.spec), settings.spec
    )


def leakage_profile(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find columns whose null pattern leaks the target."""
    return quality.leakage_profile(
        read_table(spark, data_dir, "subscribers", settings.spec), settings.spec
    )


def structural_nulls(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check whether the internet columns are always null together, which justifies imputing them."""
    return quality.structural_nulls(
        read_table(spark, data_dir, "subscribers", settings.spec), settings.spec
    )


def duplicate_keys(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """List duplicate keys in the export and whether their rows conflict."""
    return quality.find_duplicate_keys(
        read_table(spark, data_dir, "subscriber_dump", settings.spec), settings.spec.key
    )


def duplicate_rows(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """List exact duplicate rows in the export."""
    return quality.find_duplicate_rows(
        read_table(spark, data_dir, "subscriber_dump", settings.spec)
    )


def schema_violations(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count export values that violate the model schema, with up to five examples per feature."""
    return quality.schema_violations(
        read_table(spark, data_dir, "subscriber_dump", settings.spec), settings.spec
    )


def reader_parity_check(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check that the export and the snapshot yield the same model features despite different column types."""
    export_df, snapshot_df = (
        read_table(spark, data_dir, name, settings.spec)
        for name in ("subscriber_dump", "subscribers")
    )
    return quality.feature_differences(export_df, snapshot_df, settings.spec)


def approx_distinct_profile(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each export column's distinct count to detect broken keys and high-cardinality categories."""
    return quality.approx_distinct_counts(
        read_table(spark, data_dir, "subscriber_dump", settings.spec)
    )
