"""Streaming jobs over ``subscriber_updates``, whose rows may be late, duplicated or out of order."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.models.bundle import ModelBundle
from holdfast.models.classifiers import PROBABILITY
from holdfast.models.serving import load_serving_model
from holdfast.operators import cleaning
from holdfast.operators.profiles import churn_counts, with_churn_rate
from holdfast.operators.reshape import union_by_name
from holdfast.operators.versions import get_latest_records
from holdfast.session import cached, run_concurrently
from holdfast.settings import DEFAULTS, Settings
from holdfast.sources.folder import ResultStore
from holdfast.sources.keyed_table import KeyedTable
from holdfast.sources.tables import read_table, stream_table
from holdfast.spec import TableSpec
from holdfast.streaming import sinks
from holdfast.warehouse import (
    VERSION_ORDER,
    Warehouse,
    to_initial_versions,
    customer_versions_table,
    validate_updates,
    update_quarantine_table,
)


def stream_production_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    every: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert streaming updates into the production table, writing only the changed customers in each micro-batch.

    ``out_dir`` is the warehouse directory, as in ``production_upsert``. Updates with a null key go to ``update_quarantine``.
    """
    warehouse = Warehouse(
        ResultStore.for_job(spark, out_dir, "stream_production_upsert"), settings.spec
    )
    warehouse.start_from(data_dir)
    updates = stream_table(spark, data_dir, "subscriber_updates", settings.spec)
    sinks.await_queries(
        sinks.start(
            updates,
            lambda batch_df, _: warehouse.merge(batch_df),
            warehouse.folder / "checkpoint",
            every,
        )
    )
    return warehouse.production("update_id")


@dataclass(frozen=True)
class StreamingChurnRates:
    """Churn rates per group, updated incrementally as customers change group or status.

    ``versions`` stores each customer's current group and status. Each micro-batch subtracts the updated
    customers from their old groups and adds them to their new ones, without recounting other customers.
    """

    versions: KeyedTable
    rates: KeyedTable
    spec: TableSpec

    @classmethod
    def at(
        cls, folder: ResultStore, by: Sequence[str], spec: TableSpec
    ) -> StreamingChurnRates:
        rates_table = sinks.aggregate_table(folder / "rates", list(by))
        return cls(
            customer_versions_table(folder / "versions", spec), rates_table, spec
        )

    @property
    def _tracked(self) -> list[str]:
        return [self.spec.key, self.spec.status, *self.rates.key]

    def start_from(self, staging: DataFrame) -> None:
        """Initialize the versions and rates tables from the snapshot, unless both already exist."""
        if not (self.versions.exists() and self.rates.exists()):
            run_concurrently(
                staging.sparkSession,
                lambda: self.versions.replace(
                    to_initial_versions(staging.select(*self._tracked))
                ),
                lambda: self._publish(self._counts(staging), batch_id=-1),
            )

    def relevant(self, updates: DataFrame) -> DataFrame:
        """Select the rows and columns ``apply`` needs up front, since the scan cannot be pruned inside a micro-batch."""
        return validate_updates(updates, self.spec).accepted.select(
            *self._tracked, *VERSION_ORDER
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch of updates. Rates are written first, with the batch id, so replays are idempotent."""
        rates = self.rates.read()
        if rates.filter(F.col(sinks.BATCH_ID_COLUMN) == batch_id).isEmpty():
            with cached(self.versions.lookup(batch_df)) as previous_df:
                latest_df = get_latest_records(
                    previous_df.unionByName(batch_df), [self.spec.key], VERSION_ORDER
                )
                self._publish(self._moved(rates, previous_df, latest_df), batch_id)
        self.versions.upsert(batch_df)

    def read(self) -> DataFrame:
        return self.rates.read().drop(sinks.BATCH_ID_COLUMN)

    def _moved(
        self, rates: DataFrame, previous_df: DataFrame, latest_df: DataFrame
    ) -> DataFrame:
        measures = ("customers", "churned")
        retractions = self._counts(previous_df).withColumns(
            {name: -F.col(name) for name in measures}
        )
        grouped = union_by_name([rates, retractions, self._counts(latest_df)]).groupBy(
            *self.rates.key
        )
        return grouped.agg(*(F.sum(name).alias(name) for name in measures))

    def _counts(self, customers: DataFrame) -> DataFrame:
        return churn_counts(customers, self.rates.key, self.spec)

    def _publish(self, counts: DataFrame, batch_id: int) -> None:
        self.rates.replace(
            sinks.with_batch_id(
                with_churn_rate(counts.filter("customers > 0")), batch_id
            )
        )


def stream_churn_rate(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    every: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain the churn rate by contract in ``rates`` as customers change contract or status."""
    folder = ResultStore.for_job(spark, out_dir, "stream_churn_rate")
    churn_rates = StreamingChurnRates.at(folder, ["contract"], settings.spec)
    churn_rates.start_from(read_table(spark, data_dir, "subscribers", settings.spec))
    updates = churn_rates.relevant(
        stream_table(spark, data_dir, "subscriber_updates", settings.spec)
    )
    sinks.await_queries(
        sinks.start(updates, churn_rates.apply, folder / "checkpoint", every)
    )
    return churn_rates.read()


def _score_contact_candidates(versions: DataFrame, model: ModelBundle) -> DataFrame:
    """Score each customer version and mark it ``listed`` if it is active, complete and predicted to churn."""
    spec = model.settings.spec
    is_eligible = F.col(spec.status).isin(
        spec.stayed, spec.joined
    ) & cleaning.is_complete(spec)
    scored_df = model.decide_where(cleaning.conform(versions, spec), is_eligible)
    return scored_df.select(
        spec.key,
        *VERSION_ORDER,
        PROBABILITY,
        F.col("will_churn").eqNullSafe(True).alias("listed"),
    )


def stream_contact_list(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    model_dir: str | None = None,
    every: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain the contact list in ``contacts``, rescoring each customer whose record changes.

    Delisted customers are soft-deleted (``listed`` is false), so that a stale, late-arriving update cannot relist them.
    Updates missing a key or a feature go to ``update_quarantine``; a missing feature also delists the customer.
    """
    model = load_serving_model(spark, data_dir, model_dir, settings, calibrated=True)
    spec = model.settings.spec
    folder = ResultStore.for_job(spark, out_dir, "stream_contact_list")
    contacts_table = customer_versions_table(folder / "contacts", spec)
    if not contacts_table.exists():
        snapshot = to_initial_versions(
            read_table(spark, data_dir, "subscribers", spec).select(*spec.columns)
        )
        contacts_table.replace(
            folder.write_table(
                "first_list",
                _score_contact_candidates(snapshot, model).filter("listed"),
            )
        )

    def rescore_batch(batch_df: DataFrame, _batch_id: int) -> None:
        valid_df, null_key_df = validate_updates(batch_df, spec)
        incomplete_df = cleaning.split_by_completeness(
            cleaning.conform_with_originals(valid_df, spec), spec
        ).rejected
        run_concurrently(
            batch_df.sparkSession,
            lambda: contacts_table.upsert(
                _score_contact_candidates(
                    get_latest_records(valid_df, [spec.key], VERSION_ORDER), model
                )
            ),
            lambda: update_quarantine_table(folder).upsert(
                union_by_name(
                    [null_key_df, cleaning.restore_originals(incomplete_df, spec)]
                )
            ),
        )

    updates = stream_table(spark, data_dir, "subscriber_updates", spec)
    sinks.await_queries(
        sinks.start(updates, rescore_batch, folder / "checkpoint", every)
    )
    initial_df = folder.read_table("first_list").select(
        spec.key, F.col("listed").alias("was_listed")
    )
    current_df = (
        contacts_table.read().filter("listed").join(initial_df, spec.key, "left")
    )
    return current_df.select(
        spec.key, "update_id", PROBABILITY, F.isnull("was_listed").alias("newly_listed")
    )
