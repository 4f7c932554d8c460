"""Scorecard registry backed by the ``model_bundles``, ``model_terms`` and ``model_knots`` tables.

The bundle with the highest id is the active one. Fold 0 of its terms is the uncalibrated model; the folds
with knots form the calibrated ensemble. Single-file tables cannot be appended to, so the first publish
copies them into the ``published`` subfolder, which takes precedence from then on.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from holdfast.errors import ModelNotFoundError
from holdfast.functions.expressions import literal_dataframe
from holdfast.functions.numbers import is_finite
from holdfast.functions.schemas import schema_ddl
from holdfast.models.bundle import ModelBundle
from holdfast.models.classifiers import (
    MAX_KNOTS,
    CalibratedClassifier,
    Classifier,
    LinearClassifier,
    knots_by_fold,
)
from holdfast.operators.lookup import INLINE_LIMIT
from holdfast.operators.reshape import union_by_name
from holdfast.session import collect_if_small, collect_or_raise, run_concurrently
from holdfast.settings import DEFAULTS, Settings
from holdfast.sources.folder import ResultStore
from holdfast.sources.tables import get_column_types, read_table

UNCALIBRATED_FOLD = 0

PUBLISHED = "published"

# Listed in write order, so a scoring job never sees a bundle without its terms and knots.
_TABLES = ("model_terms", "model_knots", "model_bundles")


@dataclass(frozen=True, eq=False)
class ServedScorecard:
    """The active bundle in a data folder, with the terms of all its folds."""

    data_dir: str
    bundle: Row
    terms: DataFrame
    settings: Settings

    @classmethod
    def find(
        cls, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ) -> ServedScorecard:
        data_dir = (
            find_model_tables(ResultStore(spark, str(data_dir)))
            or ResultStore(spark, str(data_dir))
        ).path
        read = partial(_read_model_table, spark, data_dir)
        bundle, terms_df = run_concurrently(
            spark,
            lambda: read("model_bundles").orderBy(F.desc("bundle_id")).first(),
            lambda: read("model_terms"),
        )
        if bundle is None:
            raise ModelNotFoundError(
                f"model_bundles in {data_dir} is empty; publish a model first"
            )
        return cls(
            data_dir,
            bundle,
            terms_df.filter(F.col("bundle_id") == bundle.bundle_id),
            settings,
        )

    def predecessor(self) -> ServedScorecard | None:
        """Return the previously active bundle, or ``None`` if this is the first."""
        read = partial(_read_model_table, self.terms.sparkSession, self.data_dir)
        older_bundles_df = read("model_bundles").filter(
            F.col("bundle_id") < self.bundle.bundle_id
        )
        bundle = older_bundles_df.orderBy(F.desc("bundle_id")).first()
        if bundle is None:
            return None
        return replace(
            self,
            bundle=bundle,
            terms=read("model_terms").filter(F.col("bundle_id") == bundle.bundle_id),
        )

    def known_categories(self) -> DataFrame:
        """Return a ``feature, category`` row for every term of the uncalibrated model."""
        return self.terms.filter(F.col("fold") == UNCALIBRATED_FOLD).select(
            "feature", "category"
        )

    def plain(self) -> ModelBundle:
        return self._bundled(self._member(UNCALIBRATED_FOLD))

    def calibrated(self) -> ModelBundle:
        spark = self.terms.sparkSession
        knots_df = _read_model_table(spark, self.data_dir, "model_knots").filter(
            (F.col("bundle_id") == self.bundle.bundle_id)
            & is_finite("margin")
            & is_finite("probability")
        )
        knot_rows, term_rows = run_concurrently(
            spark,
            lambda: collect_or_raise(knots_df, MAX_KNOTS, "the calibration map"),
            lambda: collect_if_small(self._usable_terms(), INLINE_LIMIT),
        )

        def build_member(fold: int) -> LinearClassifier:
            if term_rows is None:
                return self._member(fold)
            return LinearClassifier.of_rows(
                [row for row in term_rows if row.fold == fold], self.settings.spec
            )

        members = [
            (build_member(fold), knots)
            for fold, knots in knots_by_fold(knot_rows).items()
        ]
        return self._bundled(CalibratedClassifier(members))

    def _usable_terms(self) -> DataFrame:
        return self.terms.filter(
            is_finite("center") & is_finite("spread") & is_finite("weight")
        )

    def _member(self, fold: int) -> LinearClassifier:
        return LinearClassifier.of_terms(
            self._usable_terms().filter(F.col("fold") == fold), self.settings.spec
        )

    def _bundled(self, classifier: Classifier) -> ModelBundle:
        return ModelBundle(
            self.bundle.model_name, self.bundle.threshold, classifier, self.settings
        )


def find_model_tables(folder: ResultStore) -> ResultStore | None:
    """Return the location of the active model tables in ``folder``, or ``None`` if it has none."""
    if folder.has(f"{PUBLISHED}/model_bundles.parquet"):
        return folder / PUBLISHED
    file_names = (folder / "model_bundles.parquet").names()
    return (
        folder if any(not name.startswith(("_", ".")) for name in file_names) else None
    )


def _read_existing_table(folder: ResultStore | None, table: str) -> list[DataFrame]:
    if folder is None or f"{table}.parquet" not in folder.names():
        return []
    return [
        folder.spark.read.schema(schema_ddl(get_column_types(table))).parquet(
            folder.path_of(f"{table}.parquet")
        )
    ]


def publish(
    folder: ResultStore,
    name: str,
    threshold: float,
    uncalibrated: LinearClassifier,
    calibrated: CalibratedClassifier,
    earlier: ResultStore | None = None,
) -> DataFrame:
    """Append a bundle of linear models to the registry in ``folder``, activate it and return its terms.

    Bundles in the data folder ``earlier`` that are missing from ``folder`` are copied over, and the new bundle
    gets the highest id. Ids are never reused, even those left by an interrupted publish.
    """
    spark = folder.spark
    table_files = [f"{table}.parquet" for table in _TABLES]
    is_appendable = all(
        folder.has_folder(file) for file in folder.names() if file in table_files
    )
    target = (
        folder
        if is_appendable and not folder.has_folder(PUBLISHED)
        else folder / PUBLISHED
    )
    sources = dict.fromkeys(
        [target, find_model_tables(folder), earlier and find_model_tables(earlier)]
    )
    id_dfs = [
        df.select("bundle_id")
        for source in sources
        for table in _TABLES
        for df in _read_existing_table(source, table)
    ]
    max_id = (
        union_by_name(id_dfs).agg(F.max("bundle_id")).first()[0] if id_dfs else None
    )
    members = enumerate(
        [uncalibrated, *(member for member, _ in calibrated.members)],
        start=UNCALIBRATED_FOLD,
    )
    bundle_dfs = {
        "model_terms": union_by_name(
            member.terms(spark).select(F.lit(fold).alias("fold"), "*")
            for fold, member in members
        ),
        "model_knots": calibrated.knots(spark),
        "model_bundles": literal_dataframe(
            spark, [(name, threshold)], model_name="string", threshold="double"
        ),
    }
    for table in _TABLES:
        append_df = bundle_dfs[table].select(
            F.lit((max_id or 0) + 1).cast("long").alias("bundle_id"), "*"
        )
        for source_df in (
            df
            for source in sources
            if source != target
            for df in _read_existing_table(source, table)
        ):
            known_ids_df = (
                union_by_name([append_df, *_read_existing_table(target, table)])
                .select("bundle_id")
                .distinct()
            )
            append_df = append_df.unionByName(
                source_df.join(known_ids_df, "bundle_id", "left_anti")
            )
        append_df.write.parquet(target.path_of(f"{table}.parquet"), mode="append")
    return ServedScorecard.find(spark, folder.path).terms


def _read_model_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    try:
        return read_table(spark, data_dir, name)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise ModelNotFoundError(
            f"there is no table {name} in {data_dir}; publish a model first"
        ) from error
