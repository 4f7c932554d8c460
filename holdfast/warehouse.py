"""The warehouse: validated loads, the production table shared by loads and updates, and the views over them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.errors import DataQualityError
from holdfast.functions.expressions import quoted
from holdfast.operators import profiles, quality
from holdfast.operators.cleaning import (
    ValidationResult,
    fill_nulls,
    labelled_cohort,
    scoring_cohort,
)
from holdfast.operators.loads import validate_loads, parse_lines, split_malformed_lines
from holdfast.operators.versions import get_latest_records
from holdfast.session import broadcast_if_small, run_concurrently
from holdfast.sources.folder import ResultStore
from holdfast.sources.keyed_table import KeyedTable
from holdfast.sources.tables import read_table
from holdfast.spec import SUBSCRIBERS, TableSpec

PROFILED_COLUMNS = ("gender", "contract", "state", "internet_type")
VIEW_PREFIX = "warehouse_"

# A customer's current version is the one with the latest changed_at; ties go to the highest update_id.
VERSION_ORDER = ("changed_at", "update_id")


def customer_versions_table(
    folder: ResultStore, spec: TableSpec = SUBSCRIBERS
) -> KeyedTable:
    """Return a keyed table that stores each customer's current version."""
    return KeyedTable(folder, [spec.key], VERSION_ORDER)


def update_quarantine_table(folder: ResultStore) -> KeyedTable:
    """Return the ``update_quarantine`` table in ``folder``: rejected updates from all deliveries, deduplicated by id."""
    return KeyedTable(folder / "update_quarantine", ["update_id"], ["changed_at"])


def to_initial_versions(snapshot: DataFrame) -> DataFrame:
    """Add null version columns to snapshot rows, so that any update supersedes them."""
    return snapshot.selectExpr(
        "*",
        "CAST(NULL AS bigint) AS update_id",
        "CAST(NULL AS timestamp_ntz) AS changed_at",
    )


def validate_updates(
    updates: DataFrame, spec: TableSpec = SUBSCRIBERS
) -> ValidationResult:
    """Split updates into accepted rows with a customer key and rejected rows with a null key."""
    return ValidationResult(
        updates.filter(F.isnotnull(spec.key)), updates.filter(F.isnull(spec.key))
    )


@dataclass(frozen=True)
class Warehouse:
    """A directory containing the ``production`` table, versioned ``loads`` and the ``update_quarantine`` table.

    Production holds one row per customer, with nulls filled. Loads and snapshots replace it and updates are upserted
    into it; cohorts, views, exports and training all read it. Nothing is overwritten: each change is written to a
    new directory that becomes visible only when complete, so an interrupted write leaves earlier tables readable.
    """

    folder: ResultStore
    spec: TableSpec = SUBSCRIBERS

    @property
    def table(self) -> KeyedTable:
        return customer_versions_table(self.folder / "production", self.spec)

    def is_published(self) -> bool:
        return self.table.exists()

    def production(self, *extra_columns: str) -> DataFrame:
        """Return each customer's current row. ``extra_columns`` may include ``update_id`` and ``changed_at``."""
        return self.table.read().select(*self.spec.columns, *extra_columns)

    def last_load(self) -> ResultStore | None:
        """Return the latest completed load: ``landing``, ``staging``, ``load_check``, ``quarantine`` and ``row_counts``."""
        return (self.folder / "loads").newest_version("row_counts")

    def row_counts(self) -> DataFrame:
        return self.last_load().read_json(
            "row_counts", "n_staging bigint, n_labelled bigint, n_scoring bigint"
        )

    def publish(self, customers: DataFrame) -> None:
        """Fill nulls in ``customers`` and replace production. Raise ``DataQualityError`` if a filled column still has nulls."""
        filled_df = fill_nulls(customers.select(*self.spec.columns), self.spec)
        if not filled_df.filter(
            " OR ".join(f"{quoted(name)} IS NULL" for name in self.spec.fills)
            or "false"
        ).isEmpty():
            null_counts = quality.null_counts_wide(
                filled_df.select(*self.spec.fills), suffix=""
            ).first()
            unfilled_columns = [name for name in self.spec.fills if null_counts[name]]
            raise DataQualityError(
                f"nulls remain in the filled columns {unfilled_columns}; are they stored as text?"
            )
        self.table.replace(to_initial_versions(filled_df))

    def build(
        self,
        lines: DataFrame,
        min_rows: int = quality.MIN_ROWS,
        load_column: str = "file_name",
    ) -> DataFrame:
        """Rebuild production from ``file_name, line_no, raw_line`` rows, and return all staged rows with nulls filled.

        Lines are parsed once, into the ``landing`` table. Each load, identified by ``load_column``, is validated there
        and rejected entirely if it has an invalid header, a missing or duplicate key, or fewer than ``min_rows`` valid
        lines. If a customer appears in several loads, the row from the load whose name sorts last is published.
        """
        folder = (self.folder / "loads").next_version()
        spec = self.spec
        landing = folder.write_table(
            "landing", parse_lines(lines, spec, keep_sound_text=False)
        )
        split_result, checks = split_malformed_lines(landing, spec), validate_loads(
            landing, [load_column], min_rows, spec
        )
        checks = folder.write_all(
            {"load_check": checks, "quarantine": split_result.rejected}
        )["load_check"]
        # Rows with a null load name never match in the anti join, so they are staged regardless of their verdict.
        is_rejected = (F.col("verdict") != quality.LOAD_OK) & F.isnotnull(load_column)
        rejected_loads = broadcast_if_small(
            checks.filter(is_rejected).select(load_column)
        )
        accepted_df = split_result.accepted.join(
            rejected_loads, load_column, "left_anti"
        )
        staging = folder.write_table(
            "staging", accepted_df.select(load_column, *spec.columns)
        )
        self.publish(get_latest_records(staging, [spec.key], [load_column]))
        production = self.production()
        n_staging = (
            checks.filter(~is_rejected)
            .agg(F.zeroifnull(F.sum("n_rows")))
            .scalar()
            .alias("n_staging")
        )
        counts = quality.base_rate(production, spec).select(
            n_staging, "n_labelled", "n_scoring"
        )
        run_concurrently(
            folder.spark,
            lambda: folder.write_json("row_counts", counts),
            lambda: _register_views(
                self._production_views(production) | self._load_views(staging, checks),
                VIEW_PREFIX,
            ),
        )
        return fill_nulls(staging, spec)

    def start_from(self, data_dir: str) -> None:
        """Initialize production from the ``subscribers`` table in ``data_dir``, unless production already exists."""
        if not self.is_published():
            self.publish(
                read_table(self.folder.spark, data_dir, "subscribers", self.spec)
            )

    def merge(self, updates: DataFrame) -> None:
        """Upsert full customer records into production. Updates with a null key go to ``update_quarantine``."""
        valid_df, null_key_df = validate_updates(updates, self.spec)
        versions = fill_nulls(
            valid_df.select(*self.spec.columns, *VERSION_ORDER), self.spec
        )
        quarantine_table = update_quarantine_table(self.folder)
        run_concurrently(
            self.folder.spark,
            lambda: self.table.upsert(versions),
            lambda: quarantine_table.upsert(null_key_df),
        )

    def register_views(self, prefix: str = VIEW_PREFIX) -> list[str]:
        """Register the current table snapshots and derived views as temp views for ``spark.sql``; return their names."""
        views = self._production_views(self.production())
        if latest_load := self.last_load():
            views |= self._load_views(
                latest_load.read_table("staging"), latest_load.read_table("load_check")
            )
        return _register_views(views, prefix)

    def _production_views(self, production: DataFrame) -> dict[str, DataFrame]:
        return {
            "production": production,
            "labelled_cohort": labelled_cohort(production, self.spec),
            "scoring_cohort": scoring_cohort(production, self.spec),
            "churn_reasons": profiles.churn_reasons(production, self.spec).orderBy(
                F.desc("customers")
            ),
        }

    def _load_views(
        self, staging: DataFrame, checks: DataFrame
    ) -> dict[str, DataFrame]:
        return {
            "staging": staging,
            "load_check": checks,
            **{
                f"profile_{column}": profiles.distribution(staging, column)
                for column in PROFILED_COLUMNS
            },
            "profile_status_revenue": profiles.status_revenue(
                staging, self.spec
            ).orderBy(F.desc("total_count")),
            "churn_rate_by_contract": profiles.churn_rates(
                staging, ["contract"], self.spec
            ),
            "null_counts": quality.null_counts(staging.select(*self.spec.columns)),
        }


def _register_views(views: dict[str, DataFrame], prefix: str) -> list[str]:
    for name, view in views.items():
        view.createOrReplaceTempView(prefix + name)
    return [prefix + name for name in views]


def read_current_customers(
    spark: SparkSession,
    data_dir: str,
    spec: TableSpec = SUBSCRIBERS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Read one row per customer from the production table, falling back to ``subscribers`` if none is published.

    ``warehouse_dir`` defaults to the ``warehouse`` subdirectory of ``data_dir``.
    """
    warehouse = Warehouse(
        ResultStore(spark, str(warehouse_dir or f"{data_dir}/warehouse")), spec
    )
    return (
        warehouse.production()
        if warehouse.is_published()
        else read_table(spark, data_dir, "subscribers", spec)
    )
