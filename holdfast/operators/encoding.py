"""Feature scaling and categorical encoding, fitted on training data only."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from holdfast.errors import DataQualityError
from holdfast.functions.expressions import (
    typed_literal,
    literal_dataframe,
    quoted,
    sql_literal,
    codegen_barrier_sql,
)
from holdfast.operators.lookup import INLINE_LIMIT, CategoryLookup
from holdfast.operators.profiles import (
    category_domains,
    distinct_categories,
    index_categories,
)
from holdfast.operators.reshape import aggregate_by_category
from holdfast.session import reliable_checkpoint, collect_if_small, run_concurrently
from holdfast.spec import SUBSCRIBERS, TableSpec

# Up to this many slots, building a dense vector is cheaper than storing a sparse one. Estimators treat both alike.
DENSE_LIMIT = 128

_CODE_PREFIX = "_code_"
_INPUT_PREFIX = "_input_"


def _moments(features: Sequence[str]) -> list[Column]:
    """Build aggregate expressions for the row count, followed by each feature's ``[center, spread]``."""

    def build_stats(name: str) -> Column:
        stats_sql = f"array(avg({name}), stddev_pop({name}))"
        return F.expr(
            f"if(min({name}) < max({name}), {stats_sql}, array(coalesce(min({name}), 0D), 1D))"
        )

    return [F.count("*"), *(build_stats(quoted(name)) for name in features)]


@dataclass(frozen=True)
class Scaler:
    """Standardises numeric features by mean and population standard deviation. Constant features use a scale of 1."""

    center: Mapping[str, float]
    spread: Mapping[str, float]
    n_rows: int

    @classmethod
    def fit(cls, train_df: DataFrame, features: Sequence[str]) -> Scaler:
        return cls._of_moments(features, *train_df.agg(*_moments(features)).first())

    @classmethod
    def fit_folds(
        cls, df: DataFrame, features: Sequence[str], folds: Sequence[int]
    ) -> list[Scaler]:
        """Fit one scaler per held-out fold on the rows with any other ``fold`` value, in a single pass."""
        holdout_fold = F.explode(
            F.array_remove(typed_literal(list(folds), "array<int>"), F.col("fold"))
        )
        moments_df = (
            df.withColumn("_omitted", holdout_fold)
            .groupBy("_omitted")
            .agg(*_moments(features))
        )
        scalers = {
            fold: cls._of_moments(features, *moments)
            for fold, *moments in moments_df.collect()
        }
        return [scalers.get(fold, cls.identity(features)) for fold in folds]

    @classmethod
    def identity(cls, features: Sequence[str]) -> Scaler:
        """Return an unfitted scaler that leaves values unchanged."""
        return cls(dict.fromkeys(features, 0.0), dict.fromkeys(features, 1.0), n_rows=0)

    @classmethod
    def _of_moments(
        cls, features: Sequence[str], n_rows: int, *moments: Sequence[float]
    ) -> Scaler:
        center = {name: mean for name, (mean, _) in zip(features, moments, strict=True)}
        spread = {
            name: stddev or 1.0
            for name, (_, stddev) in zip(features, moments, strict=True)
        }
        if non_finite := [
            name for name in features if not math.isfinite(center[name] + spread[name])
        ]:
            raise DataQualityError(
                f"the values of {non_finite} are too large to have a finite mean and deviation"
            )
        return cls(center, spread, n_rows)

    @property
    def features(self) -> list[str]:
        return list(self.center)

    def scaled_sql(self, name: str) -> str:
        return f"({quoted(name)} - {sql_literal(self.center[name])}) / {sql_literal(self.spread[name])}"

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: F.expr(self.scaled_sql(name)) for name in self.features}
        )


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """Maps each categorical feature's values to zero-based codes, assigned in code point order."""

    sizes: Mapping[str, int]
    codes: CategoryLookup

    @classmethod
    def of(cls, features: Sequence[str], codes: CategoryLookup) -> Vocabulary:
        sizes = codes.sizes()
        return cls({name: sizes.get(name, 0) for name in features}, codes)

    @classmethod
    def fit(cls, train_df: DataFrame, features: Sequence[str]) -> Vocabulary:
        category_rows = (
            collect_if_small(distinct_categories(train_df, features), INLINE_LIMIT)
            if features
            else []
        )
        if category_rows is None:
            return cls._of_domains(features, category_domains(train_df, features))
        return cls._of_rows(features, category_rows)

    @classmethod
    def fit_folds(
        cls, df: DataFrame, features: Sequence[str], folds: Sequence[int]
    ) -> list[Vocabulary]:
        """Fit one vocabulary per held-out fold on the rows with any other ``fold`` value, in a single pass."""
        if not features:
            return [cls._of_rows(features, []) for _ in folds]
        sole_fold = F.expr("if(min(fold) = max(fold), min(fold), NULL)")
        values_df = reliable_checkpoint(
            aggregate_by_category(df, features, only_in=sole_fold).filter(
                "category IS NOT NULL"
            )
        )
        category_rows = collect_if_small(values_df, INLINE_LIMIT)
        if category_rows is None:
            vocab_dfs = (
                values_df.filter(~F.col("only_in").eqNullSafe(fold)) for fold in folds
            )
            return [
                cls._of_domains(features, index_categories(vocab_df))
                for vocab_df in vocab_dfs
            ]
        return [
            cls._of_rows(
                features, [row for row in category_rows if row.only_in != fold]
            )
            for fold in folds
        ]

    @classmethod
    def _of_domains(cls, features: Sequence[str], domains_df: DataFrame) -> Vocabulary:
        codes_df = domains_df.selectExpr("feature", "category", "position - 1 AS value")
        return cls.of(features, CategoryLookup.of_table(codes_df))

    @classmethod
    def _of_rows(
        cls, features: Sequence[str], category_rows: Sequence[Row]
    ) -> Vocabulary:
        rows = (
            (name, category, code)
            for name in features
            for code, category in enumerate(
                sorted(row.category for row in category_rows if row.feature == name)
            )
        )
        return cls.of(features, CategoryLookup.of_rows("int", rows))

    @property
    def features(self) -> list[str]:
        return list(self.sizes)

    @property
    def n_slots(self) -> int:
        return sum(self.sizes.values())

    def first_slots(self, start: int = 0) -> dict[str, int]:
        """Return the slot offset of each feature's indicators, beginning at ``start``."""
        return dict(
            zip(
                self.sizes, accumulate(self.sizes.values(), initial=start), strict=False
            )
        )

    def with_codes(self, df: DataFrame, prefix: str = "") -> DataFrame:
        """Set the column ``prefix + feature`` to each feature's code, or null for an unseen value."""
        return self.codes.with_columns(
            df, {prefix + name: self.codes.value_sql(name) for name in self.sizes}
        )

    def only_known(self, df: DataFrame, trusted: str = "false") -> DataFrame:
        """Drop rows with out-of-vocabulary values. Rows matching the SQL predicate ``trusted`` skip the check."""
        return self._where(df, f"{trusted} OR {self._all_known_sql}")

    def unseen_values(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return one row per out-of-vocabulary value, with the ``keep`` columns, ``feature`` and ``category``."""
        args = ", ".join(
            f"{sql_literal(name)}, {quoted(name)}, {quoted(_CODE_PREFIX + name)}"
            for name in self.sizes
        )
        return (
            self.with_codes(self._where(df, f"NOT {self._all_known_sql}"), _CODE_PREFIX)
            .select(
                *keep,
                F.expr(
                    f"stack({len(self.sizes)}, {args}) AS (feature, category, _code)"
                ),
            )
            .filter("_code IS NULL")
            .drop("_code")
        )

    def with_hot_slots(self, df: DataFrame, start: int = 0) -> DataFrame:
        """Add ``hot_slots``, the row's active one-hot indices in ascending order. Unseen values are omitted."""
        slots = ", ".join(
            f"{offset} + {self.codes.value_sql(name)}"
            for name, offset in self.first_slots(start).items()
        )
        return self.codes.with_columns(
            df, {"hot_slots": f"array_compact(CAST(array({slots}) AS array<int>))"}
        )

    @property
    def _all_known_sql(self) -> str:
        return f"({' AND '.join(f'{self.codes.value_sql(name)} IS NOT NULL' for name in self.sizes) or 'true'})"

    def _where(self, df: DataFrame, condition: str) -> DataFrame:
        return (
            self.codes.with_columns(df, {"_keep": condition})
            .filter("_keep")
            .drop("_keep")
        )


@dataclass(frozen=True, eq=False)
class Encoder:
    """Builds the model matrix: scaled numeric features, then one-hot indicators with no category dropped.

    In vectors, a feature listed in ``ordinal`` instead uses a single slot holding its code, or -1 for an
    unseen value. Ordinal encoding is only suitable for tree models.
    """

    scaler: Scaler
    vocabulary: Vocabulary
    ordinal: tuple[str, ...] = ()

    @classmethod
    def fit(cls, df: DataFrame, spec: TableSpec = SUBSCRIBERS) -> Encoder:
        components = run_concurrently(
            df.sparkSession,
            lambda: Scaler.fit(df, spec.numeric),
            lambda: Vocabulary.fit(df, spec.categorical),
        )
        return cls(*components)

    @classmethod
    def fit_folds(
        cls, df: DataFrame, folds: Sequence[int], spec: TableSpec = SUBSCRIBERS
    ) -> list[Encoder]:
        """Fit one encoder per held-out fold on the rows with any other ``fold`` value, at the cost of one ``fit``."""
        scalers, vocabularies = run_concurrently(
            df.sparkSession,
            lambda: Scaler.fit_folds(df, spec.numeric, folds),
            lambda: Vocabulary.fit_folds(df, spec.categorical, folds),
        )
        return list(map(cls, scalers, vocabularies))

    @classmethod
    def fit_ordinal(cls, train_df: DataFrame, spec: TableSpec = SUBSCRIBERS) -> Encoder:
        """Fit an encoder that ordinal-encodes categorical features and leaves numeric features unscaled."""
        return cls(
            Scaler.identity(spec.numeric),
            Vocabulary.fit(train_df, spec.categorical),
            ordinal=spec.categorical,
        )

    @property
    def widths(self) -> dict[str, int]:
        """The number of slots per feature, in slot order."""
        category_widths = {
            name: 1 if name in self.ordinal else size
            for name, size in self.vocabulary.sizes.items()
        }
        return dict.fromkeys(self.scaler.features, 1) | category_widths

    @property
    def indicators(self) -> list[int | None]:
        """The number of indicators per feature, in slot order; None for numeric and ordinal features."""
        scalar_features = {*self.scaler.features, *self.ordinal}
        return [
            None if name in scalar_features else width
            for name, width in self.widths.items()
        ]

    @property
    def input_columns(self) -> list[str]:
        return [f"{_INPUT_PREFIX}{position}" for position in range(len(self.widths))]

    def slots(self, spark: SparkSession) -> DataFrame:
        """Return ``slot, feature, category`` for each column of the one-hot matrix."""
        numeric = self.scaler.features
        offset = typed_literal(
            self.vocabulary.first_slots(len(numeric)), "map<string, int>"
        )[F.col("feature")]
        rows = ((slot, name, None) for slot, name in enumerate(numeric))
        numeric_df = literal_dataframe(
            spark, rows, slot="int", feature="string", category="string"
        )
        indicators_df = self.vocabulary.codes.entries(spark).withColumn(
            "slot", offset + F.col("value")
        )
        return numeric_df.unionByName(indicators_df.drop("value"))

    def packed_rows(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Pack the one-hot matrix for storage: ``numbers`` holds the leading slots, ``hot_slots`` those set to 1."""
        scaled_values = F.expr(
            f"array({', '.join(map(self.scaler.scaled_sql, self.scaler.features))})"
        )
        encoded_df = self.vocabulary.with_hot_slots(df, start=len(self.scaler.features))
        return encoded_df.select(
            *keep, scaled_values.cast("array<double>").alias("numbers"), "hot_slots"
        )

    def entries(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the one-hot matrix as ``slot, feature, value`` rows for all numeric values and active indicators."""
        numeric = self.scaler.features
        codes = self.vocabulary.codes
        slots = {name: str(slot) for slot, name in enumerate(numeric)}
        for name, offset in self.vocabulary.first_slots(len(numeric)).items():
            slots[name] = f"{offset} + {codes.value_sql(name)}"
        array_exprs = {
            "_slots": f"array({', '.join(slots.values())})",
            "_numbers": f"array({', '.join(map(self.scaler.scaled_sql, numeric))})",
        }
        return (
            codes.with_columns(df, array_exprs)
            .select(
                *keep, "_numbers", F.posexplode("_slots").alias("_position", "slot")
            )
            .filter("slot IS NOT NULL")
            .select(
                *keep,
                "slot",
                F.get(typed_literal(list(slots), "array<string>"), "_position").alias(
                    "feature"
                ),
                F.expr("coalesce(get(_numbers, _position), 1D) AS value"),
            )
        )

    def with_inputs(self, df: DataFrame) -> DataFrame:
        """Add the ``input_columns``, holding each feature's scaled value or category code (-1 if unseen)."""
        scalars = self._single_slots()
        values = (
            F.expr(scalars.get(name, f"coalesce({quoted(_CODE_PREFIX + name)}, -1)"))
            for name in self.widths
        )
        inputs = (
            value.alias(name)
            for value, name in zip(values, self.input_columns, strict=True)
        )
        return self.vocabulary.with_codes(df, _CODE_PREFIX).select(*df.columns, *inputs)

    def with_vectors(self, df: DataFrame) -> DataFrame:
        """Add a ``features`` column holding each encoded row as an MLlib vector."""
        indexed_df = self.vocabulary.with_codes(df, _CODE_PREFIX)
        assemble = (
            self._with_sparse_vectors
            if sum(self.widths.values()) > DENSE_LIMIT
            else self._with_dense_vectors
        )
        return assemble(indexed_df).select(*df.columns, "features")

    def _single_slots(self) -> dict[str, str]:
        """Return SQL expressions for the numeric and ordinal features, which use one slot each."""
        numeric_exprs = {
            name: self.scaler.scaled_sql(name) for name in self.scaler.features
        }
        return numeric_exprs | {
            name: f"coalesce({quoted(_CODE_PREFIX + name)}, -1D)"
            for name in self.ordinal
        }

    def _with_dense_vectors(self, df: DataFrame) -> DataFrame:
        scalars, slot_exprs, attrs = (
            self._single_slots(),
            [],
            {"numeric": [], "binary": []},
        )
        for name, width in self.widths.items():
            # Mark indicators as binary: trees find numeric splits from a sample, which may miss a rare category.
            attrs["numeric" if name in scalars else "binary"] += (
                {"idx": len(slot_exprs) + n} for n in range(width)
            )
            indicators = (
                f"double({quoted(_CODE_PREFIX + name)} <=> {code})"
                for code in range(width)
            )
            slot_exprs += [scalars[name]] if name in scalars else indicators
        vector = array_to_vector(
            F.expr(codegen_barrier_sql(f"array({', '.join(slot_exprs)})"))
        )
        ml_attr = {
            "attrs": {kind: slots for kind, slots in attrs.items() if slots},
            "num_attrs": len(slot_exprs),
        }
        return df.select("*", vector.alias("features", metadata={"ml_attr": ml_attr}))

    def _with_sparse_vectors(self, df: DataFrame) -> DataFrame:
        scalars = self._single_slots()
        sizes = {
            name: width for name, width in self.widths.items() if name not in scalars
        }
        # Unseen values map to an extra code, whose indicator is dropped. Providing the sizes as metadata
        # lets OneHotEncoder skip a scan of the data, so it also works on streaming DataFrames.
        levels = (
            F.coalesce(_CODE_PREFIX + name, F.lit(size)).alias(
                f"_level_{name}",
                metadata={"ml_attr": {"type": "nominal", "num_vals": size + 1}},
            )
            for name, size in sizes.items()
        )
        input_df = df.select(
            "*",
            *levels,
            *(F.expr(sql).alias(f"_slots_{name}") for name, sql in scalars.items()),
        )
        one_hot = OneHotEncoder(
            inputCols=[f"_level_{name}" for name in sizes],
            outputCols=[f"_slots_{name}" for name in sizes],
        )
        assembler = VectorAssembler(
            inputCols=[f"_slots_{name}" for name in self.widths], outputCol="features"
        )
        return assembler.transform(one_hot.fit(input_df).transform(input_df))
