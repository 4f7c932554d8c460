"""Fitted classifiers. Scoring is a projection, so they work on both batch and streaming DataFrames."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel, PredictionModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.expressions import (
    typed_literal,
    literal_dataframe,
    bisect_right_column,
    quoted,
    sql_literal,
)
from holdfast.functions.numbers import logistic, interpolate_linear
from holdfast.models.scorecards import Scorecard, required_features, mean_probability
from holdfast.models.trees import Bins, Ensemble
from holdfast.operators.encoding import Encoder, Scaler, Vocabulary
from holdfast.operators.lookup import INLINE_LIMIT, CategoryLookup
from holdfast.operators.reshape import union_by_name
from holdfast.session import collect_if_small, collect_or_raise, run_concurrently
from holdfast.sources.folder import ResultStore
from holdfast.spec import TableSpec

PROBABILITY = "churn_probability"
INTERCEPT = "intercept"

# An isotonic fit on n rows has around n ** (1/3) knots, so only a corrupt table approaches this limit.
MAX_KNOTS = 1_000_000


class Classifier(Protocol):
    def predict(self, df: DataFrame, output_col: str = PROBABILITY) -> DataFrame:
        """Add each row's churn probability as ``output_col``."""

    def known_categories(self, spark: SparkSession) -> DataFrame:
        """Return a ``feature, category`` row for every category seen in training."""

    def save(self, folder: ResultStore) -> None:
        """Write all artifacts required by ``load`` to ``folder``."""


class NumericTerm(NamedTuple):
    feature: str
    center: float
    spread: float
    weight: float


@dataclass(frozen=True, eq=False)
class LinearClassifier:
    """A linear scorecard with an intercept and one weight per scaled numeric feature and per known category."""

    intercept: float
    numeric: Sequence[NumericTerm] = ()
    weights: CategoryLookup = CategoryLookup("double", {})

    @classmethod
    def of_rows(cls, terms: Sequence[Row], spec: TableSpec) -> LinearClassifier:
        """Build a classifier from ``feature, category, center, spread, weight`` rows, ignoring unknown features."""
        intercepts = []
        numeric_terms = []
        category_weights = []
        for term in terms:
            if term.feature == INTERCEPT:
                intercepts.append(term.weight)
            elif term.feature in spec.numeric:
                numeric_terms.append(
                    NumericTerm(
                        term.feature, term.center, term.spread or 1.0, term.weight
                    )
                )
            elif term.feature in spec.categorical and term.category is not None:
                category_weights.append((term.feature, term.category, term.weight))
        return cls(
            math.fsum(intercepts),
            sorted(numeric_terms),
            CategoryLookup.of_rows("double", category_weights),
        )

    @classmethod
    def of_terms(cls, terms_df: DataFrame, spec: TableSpec) -> LinearClassifier:
        """Like ``of_rows``, but for a terms DataFrame of any size. Large vocabularies stay distributed."""
        rows = collect_if_small(terms_df, INLINE_LIMIT)
        if rows is not None:
            return cls.of_rows(rows, spec)
        numeric_df = terms_df.filter(F.col("feature").isin(INTERCEPT, *spec.numeric))
        numeric_model = cls.of_rows(
            collect_or_raise(
                numeric_df, INLINE_LIMIT, "the numeric part of the scorecard"
            ),
            spec,
        )
        categorical_df = terms_df.filter(
            F.col("feature").isin(*spec.categorical) & F.isnotnull("category")
        )
        weights = CategoryLookup.of_table(
            categorical_df.selectExpr("feature", "category", "weight AS value")
        )
        return cls(numeric_model.intercept, numeric_model.numeric, weights)

    def terms(self, spark: SparkSession) -> DataFrame:
        """Return the model terms in the schema expected by ``of_terms``."""
        rows = (
            (name, None, *params)
            for name, *params in [(INTERCEPT, 0.0, 1.0, self.intercept), *self.numeric]
        )
        numeric_df = literal_dataframe(
            spark,
            rows,
            feature="string",
            category="string",
            center="double",
            spread="double",
            weight="double",
        )
        return numeric_df.union(
            self.weights.entries(spark).selectExpr(
                "feature", "category", "0D", "1D", "value"
            )
        )

    def _terms_sql(self) -> list[tuple[str, str]]:
        """Return a ``(feature, SQL expression)`` pair for each feature term in the margin."""
        numeric_terms = (
            (
                name,
                f"{sql_literal(weight)} * ({quoted(name)} - {sql_literal(center)}) / {sql_literal(scale)}",
            )
            for name, center, scale, weight in self.numeric
        )
        categorical = sorted({*self.weights.inline, *self.weights.joined})
        return [
            *numeric_terms,
            *(
                (name, f"coalesce({self.weights.value_sql(name)}, 0D)")
                for name in categorical
            ),
        ]

    def with_margin(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the log odds of churn as ``output_col``."""
        margin_sql = " + ".join(
            [sql_literal(self.intercept), *(sql for _, sql in self._terms_sql())]
        )
        return self.weights.with_columns(df, {output_col: margin_sql})

    def with_terms(
        self, df: DataFrame, features: Sequence[str], output_col: str
    ) -> DataFrame:
        """Add ``output_col``, an array with the margin contribution of each feature in ``features``."""
        terms = self._terms_sql()
        contributions = (
            " + ".join(sql for name, sql in terms if name == feature) or "0D"
            for feature in features
        )
        return self.weights.with_columns(
            df, {output_col: f"array({', '.join(contributions)})"}
        )

    def predict(self, df: DataFrame, output_col: str = PROBABILITY) -> DataFrame:
        return self.with_margin(df, output_col).withColumn(
            output_col, logistic(F.col(output_col))
        )

    def known_categories(self, spark: SparkSession) -> DataFrame:
        return self.weights.entries(spark).drop("value")

    def save(self, folder: ResultStore) -> None:
        folder.write_table("terms", self.terms(folder.spark))

    @classmethod
    def load(cls, folder: ResultStore, spec: TableSpec) -> LinearClassifier:
        return cls.of_terms(folder.read_table("terms"), spec)


@dataclass(frozen=True, eq=False)
class TreeClassifier:
    """An MLlib decision tree, random forest or boosted ensemble, with the feature encoder used in training."""

    encoder: Encoder
    trees: PredictionModel

    @property
    def _boosted(self) -> bool:
        return isinstance(self.trees, GBTClassificationModel)

    @property
    def _slot_shares(self) -> np.ndarray:
        return self.trees.featureImportances.toArray()

    def with_margin(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the margin as ``output_col``: log odds for boosted models, otherwise the predicted churn rate."""
        # MLlib's raw GBT prediction is half the log odds.
        margin = (
            2 * vector_to_array(F.col("rawPrediction"))[1]
            if self._boosted
            else F.col("prediction")
        )
        return self.trees.transform(self.encoder.with_vectors(df)).select(
            *df.columns, margin.alias(output_col)
        )

    def predict(self, df: DataFrame, output_col: str = PROBABILITY) -> DataFrame:
        margin = F.col(output_col)
        # Weighted leaf rates are computed from differences of sums, so rounding can push them just outside [0, 1].
        clipped = F.when(margin < 0, 0.0).when(margin > 1, 1.0).otherwise(margin)
        return self.with_margin(df, output_col).withColumn(
            output_col, logistic(margin) if self._boosted else clipped
        )

    def impurity_shares(self) -> dict[str, float]:
        """Return each feature's share of the impurity decrease, summed over its slots in the feature vector."""
        widths = self.encoder.widths
        blocks = np.split(self._slot_shares, np.cumsum(list(widths.values()))[:-1])
        return {
            name: float(block.sum()) for name, block in zip(widths, blocks, strict=True)
        }

    def known_categories(self, spark: SparkSession) -> DataFrame:
        return self.encoder.vocabulary.codes.entries(spark).drop("value")

    def save(self, folder: ResultStore) -> None:
        spark = folder.spark
        row = (json.dumps(asdict(self.encoder.scaler)), self.encoder.ordinal)
        encoder_df = literal_dataframe(
            spark, [row], scaler="string", ordinal="array<string>"
        )
        run_concurrently(
            spark,
            lambda: folder.write_all(
                {
                    "encoder": encoder_df,
                    "codes": self.encoder.vocabulary.codes.entries(spark),
                }
            ),
            lambda: self._save_trees(folder),
        )

    @classmethod
    def load(cls, folder: ResultStore, spec: TableSpec) -> TreeClassifier:
        encoder_row = folder.read_table("encoder").first()
        vocabulary = Vocabulary.of(
            spec.categorical, CategoryLookup.of_table(folder.read_table("codes"))
        )
        encoder = Encoder(
            Scaler(**json.loads(encoder_row.scaler)),
            vocabulary,
            tuple(encoder_row.ordinal),
        )
        return cls(encoder, cls._load_trees(folder, encoder))

    def _save_trees(self, folder: ResultStore) -> None:
        PipelineModel([self.trees]).save(folder.path_of("trees"))

    @staticmethod
    def _load_trees(folder: ResultStore, encoder: Encoder) -> PredictionModel:
        return PipelineModel.load(folder.path_of("trees")).stages[0]


@dataclass(frozen=True, eq=False)
class BinnedTreeClassifier(TreeClassifier):
    """A tree ensemble trained on a large table, stored as arrays for vectorized batch scoring."""

    trees: Ensemble

    @property
    def _boosted(self) -> bool:
        return self.trees.boosted

    @property
    def _slot_shares(self) -> np.ndarray:
        return self.trees.shares

    def with_margin(self, df: DataFrame, output_col: str) -> DataFrame:
        trees = self.trees

        @F.arrow_udf("double")
        def predict_margin(*inputs: pa.Array) -> pa.Array:
            return pa.array(
                trees.margins(
                    [values.to_numpy(zero_copy_only=False) for values in inputs]
                )
            )

        return self.encoder.with_inputs(df).select(
            *df.columns, predict_margin(*self.encoder.input_columns).alias(output_col)
        )

    def _save_trees(self, folder: ResultStore) -> None:
        bins, trees, importances, boosted = self.trees
        row = ([edges.tolist() for edges in bins.edges], importances.tolist(), boosted)
        types = {
            "edges": "array<array<double>>",
            "shares": "array<double>",
            "boosted": "boolean",
        }
        slots, split_bins, values = map(list, zip(*trees, strict=True))
        split_bins = [tree_splits.astype(np.int16) for tree_splits in split_bins]
        nodes = pa.table(
            {
                "tree": np.arange(len(trees)),
                "slot": slots,
                "cut": split_bins,
                "value": values,
            }
        )
        spark = folder.spark
        folder.write_all(
            {
                "bins": literal_dataframe(spark, [row], **types),
                "nodes": spark.createDataFrame(nodes),
            }
        )

    @staticmethod
    def _load_trees(folder: ResultStore, encoder: Encoder) -> Ensemble:
        metadata = folder.read_table("bins").first()
        nodes = folder.read_table("nodes").toArrow().sort_by("tree")
        types = {"slot": np.int32, "cut": np.uint8, "value": np.float64}
        columns = (
            [cell.values.to_numpy().astype(dtype) for cell in nodes[name]]
            for name, dtype in types.items()
        )
        trees = list(zip(*columns, strict=True))
        return Ensemble(
            Bins(encoder.indicators, metadata.edges),
            trees,
            np.array(metadata.shares),
            metadata.boosted,
        )


Member = LinearClassifier | TreeClassifier
Knots = Sequence[tuple[float, float]]


def is_inline_scorecard(model: Member) -> bool:
    """Return whether the margin is a row-level SQL expression that needs no join or model call."""
    return isinstance(model, LinearClassifier) and not model.weights.joined


def feature_importances(
    spark: SparkSession, model: Member, spec: TableSpec
) -> DataFrame:
    """Return ``feature, importance, importance_rank`` by descending importance. Non-tree models report 0 for all."""
    importances = (
        model.impurity_shares()
        if isinstance(model, TreeClassifier)
        else dict.fromkeys(spec.features, 0.0)
    )
    ranked_features = sorted(importances, key=lambda name: (-importances[name], name))
    rows = (
        (name, importances[name], rank)
        for rank, name in enumerate(ranked_features, start=1)
    )
    return literal_dataframe(
        spark, rows, feature="string", importance="double", importance_rank="int"
    )


def _calibration_segment(margin: Column, knots: Knots) -> Column:
    """Return the interpolation segment for ``margin``, given ascending ``(margin, probability)`` knots."""
    segments = [
        {"x0": x0, "y0": y0, "x1": x1, "y1": y1}
        for (x0, y0), (x1, y1) in pairwise([*knots, knots[-1]])
    ]
    boundaries = [segment["x0"] for segment in segments[1:]]
    index = bisect_right_column(
        typed_literal(boundaries, "array<double>"), len(boundaries), margin
    )
    return F.get(
        typed_literal(
            segments, "array<struct<x0: double, y0: double, x1: double, y1: double>>"
        ),
        index,
    )


def knots_by_fold(rows: Iterable[Row]) -> dict[int, Knots]:
    """Group ``fold, margin, probability`` rows into an ascending list of knots per fold."""
    fold_knots: dict[int, list[tuple[float, float]]] = {}
    for fold, margin, probability in sorted(
        (row.fold, row.margin, row.probability) for row in rows
    ):
        fold_knots.setdefault(fold, []).append((margin, probability))
    return fold_knots


@dataclass(frozen=True, eq=False)
class CalibratedClassifier:
    """An averaging ensemble in which each member maps margin to probability with its own calibration curve."""

    members: Sequence[tuple[Member, Knots]]

    def predict(self, df: DataFrame, output_col: str = PROBABILITY) -> DataFrame:
        """Add the mean calibrated probability as ``output_col``, or null if the ensemble is empty."""
        input_cols = df.columns
        segments = {}
        total = F.lit(0.0)
        for index, (member, knots) in enumerate(self.members):
            margin_col = f"_margin_{index}"
            segment_col = f"_ramp_{index}"
            df = member.with_margin(df, margin_col)
            segments[segment_col] = _calibration_segment(F.col(margin_col), knots)
            total += interpolate_linear(margin_col, segment_col)
        return df.withColumns(segments).select(
            *input_cols, F.try_divide(total, F.lit(len(self.members))).alias(output_col)
        )

    def predict_in_batches(
        self, df: DataFrame, output_col: str = PROBABILITY
    ) -> DataFrame:
        """Equivalent to ``predict``, but evaluates scorecards on Arrow batches, which is faster on large tables."""
        scorecards = [
            Scorecard(
                member.intercept,
                list(map(tuple, member.numeric)),
                member.weights.inline,
                knots,
            )
            for member, knots in self.members
            if is_inline_scorecard(member)
        ]
        numeric, categorical = required_features(scorecards)
        if len(scorecards) < len(self.members) or not (numeric or categorical):
            return self.predict(df, output_col)

        @F.arrow_udf("double")
        def predict_probability(*values: pa.Array) -> pa.Array:
            return mean_probability(
                scorecards, pa.table(list(values), [*numeric, *categorical])
            )

        numeric_cols = (F.col(quoted(name)).cast("double") for name in numeric)
        return df.select(
            "*",
            predict_probability(*numeric_cols, *map(quoted, categorical)).alias(
                output_col
            ),
        )

    def knots(self, spark: SparkSession) -> DataFrame:
        """Return the calibration knots as ``fold, margin, probability`` rows, numbering members from 1."""
        rows = (
            (fold, *knot)
            for fold, (_, knots) in enumerate(self.members, start=1)
            for knot in knots
        )
        return literal_dataframe(
            spark, rows, fold="int", margin="double", probability="double"
        )

    def known_categories(self, spark: SparkSession) -> DataFrame:
        return union_by_name(
            member.known_categories(spark) for member, _ in self.members
        ).distinct()

    def save(self, folder: ResultStore) -> None:
        save_tasks = (
            partial(member.save, folder / f"fold-{fold}")
            for fold, (member, _) in enumerate(self.members, start=1)
        )
        run_concurrently(
            folder.spark,
            partial(folder.write_table, "knots", self.knots(folder.spark)),
            *save_tasks,
        )

    @classmethod
    def load(cls, folder: ResultStore, spec: TableSpec) -> CalibratedClassifier:
        fold_knots = knots_by_fold(
            collect_or_raise(
                folder.read_table("knots"), MAX_KNOTS, "the calibration map"
            )
        )
        members = run_concurrently(
            folder.spark,
            *(
                partial(load_classifier, folder / f"fold-{fold}", spec)
                for fold in fold_knots
            ),
        )
        return cls(list(zip(members, fold_knots.values(), strict=True)))


def load_classifier(folder: ResultStore, spec: TableSpec) -> Classifier:
    """Load the classifier in ``folder``, inferring its type from the saved tables."""
    if folder.has("knots"):
        return CalibratedClassifier.load(folder, spec)
    if folder.has("nodes"):
        return BinnedTreeClassifier.load(folder, spec)
    return (LinearClassifier if folder.has("terms") else TreeClassifier).load(
        folder, spec
    )
