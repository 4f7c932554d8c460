"""Category lookups that scale from low- to very high-cardinality features."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.expressions import (
    literal_dataframe,
    array_literal_sql,
    quoted,
    codegen_barrier_sql,
)
from holdfast.session import reliable_checkpoint, collect_if_small

INLINE_LIMIT = 1024
INLINE_TEXT_BYTES = 1 << 20
STREAM_SALTS = 64


@dataclass(frozen=True, eq=False)
class CategoryLookup:
    """Maps each known ``feature, category`` pair to a numeric value of type ``dtype``, such as a code or weight.

    A feature with at most ``INLINE_LIMIT`` categories and ``INLINE_TEXT_BYTES`` of category text is inlined in
    the query plan as a literal, avoiding a shuffle. Larger features stay in ``table`` and are joined; Spark
    broadcasts the lookup if it is small enough, and otherwise handles hot categories with an AQE skew join.
    """

    dtype: str
    inline: Mapping[str, Mapping[str, float]]
    joined: tuple[str, ...] = ()
    table: DataFrame | None = None

    @classmethod
    def of_rows(
        cls, dtype: str, rows: Iterable[tuple[str, str, float]]
    ) -> CategoryLookup:
        inline = defaultdict(dict)
        for feature, category, value in sorted(rows):
            inline[feature][category] = value
        return cls(dtype, dict(inline))

    @classmethod
    def of_table(cls, table: DataFrame) -> CategoryLookup:
        """Build a lookup from a ``feature, category, value`` table with one row per category."""
        dtype = dict(table.dtypes)["value"]
        rows = collect_if_small(table, INLINE_LIMIT)
        if rows is not None:
            return cls.of_rows(dtype, rows)
        table = reliable_checkpoint(table)
        sizes = (
            table.groupBy("feature")
            .agg(F.count("*"), F.zeroifnull(F.sum(F.octet_length("category"))))
            .collect()
        )
        large_features = sorted(
            name
            for name, n_rows, n_bytes in sizes
            if n_rows > INLINE_LIMIT or n_bytes > INLINE_TEXT_BYTES
        )
        inline_lookup = cls.of_rows(
            dtype, table.filter(~F.col("feature").isin(large_features)).collect()
        )
        return replace(inline_lookup, joined=tuple(large_features), table=table)

    def sizes(self) -> dict[str, int]:
        """Return the category count per feature, omitting features with no categories."""
        if self.table is None:
            return {feature: len(values) for feature, values in self.inline.items()}
        return dict(self.table.groupBy("feature").count().collect())

    def entries(self, spark: SparkSession) -> DataFrame:
        if self.table is not None:
            return self.table
        rows = (
            (feature, *entry)
            for feature, values in self.inline.items()
            for entry in values.items()
        )
        return literal_dataframe(
            spark, rows, feature="string", category="string", value=self.dtype
        )

    def value_sql(self, feature: str) -> str:
        """Return SQL that looks up a row's category, for use in ``with_columns``. Unknown categories yield null."""
        if feature in self.joined:
            return quoted(_value_column(feature))
        mapping = self.inline.get(feature, {})
        categories = array_literal_sql(mapping, "string")
        values = array_literal_sql(mapping.values(), self.dtype)
        return f"try_element_at(map_from_arrays({categories}, {values}), {quoted(feature)})"

    def with_columns(self, df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
        """Add or replace ``columns``, given as SQL expressions built from ``value_sql``."""
        for feature in self.joined:
            lookup_df = self.table.filter(F.col("feature") == feature).select(
                F.col("category").alias("_category"),
                F.col("value").alias(_value_column(feature)),
            )
            df = _join_categories(df, feature, lookup_df)
        column_exprs = {
            name: F.expr(codegen_barrier_sql(expression))
            for name, expression in columns.items()
        }
        return df.withColumns(column_exprs).drop(*map(_value_column, self.joined))


def _join_categories(df: DataFrame, feature: str, lookup_df: DataFrame) -> DataFrame:
    """Left join the lookup. Streams have no AQE skew join, so their join key is salted ``STREAM_SALTS`` ways."""
    join_condition = F.col(feature) == F.col("_category")
    if df.isStreaming:
        lookup_df = lookup_df.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(STREAM_SALTS - 1)))
        )
        join_condition &= F.pmod(
            F.hash(*map(quoted, df.columns)), STREAM_SALTS
        ) == F.col("_salt")
    return df.join(lookup_df, join_condition, "left").drop("_category", "_salt")


def _value_column(feature: str) -> str:
    return f"_value_of_{feature}"
