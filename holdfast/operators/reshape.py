"""Join, union, aggregation and deduplication helpers shared by the other operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.batches import first_rows
from holdfast.functions.expressions import typed_literal

# Caps the broadcast in ``prefilter_by_hash`` at about 3 MB, regardless of table size.
PREFILTER_BUCKETS = 1 << 16


def null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``join_keys`` with null-safe equality, so nulls match as they do in ``groupBy``."""
    if not join_keys:
        raise ValueError(
            "name at least one grouping column; add a constant one for a single group"
        )
    right_aliases = {name: f"_right_{name}" for name in join_keys}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def prefilter_by_hash(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Keep the rows of ``df`` whose ``join_keys`` may occur in ``lookup_df``. Matching is null-safe.

    Only the hash buckets of the lookup keys are broadcast, so ``df`` is never shuffled. No match is lost,
    but false positives increase as more buckets are occupied, so follow this with an exact match.
    """
    bucket = F.pmod(F.xxhash64(*join_keys), PREFILTER_BUCKETS)
    lookup_buckets = lookup_df.select(bucket.alias("_bucket")).distinct()
    return df.join(F.broadcast(lookup_buckets), bucket == F.col("_bucket"), "left_semi")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def aggregate_by_category(
    df: DataFrame, features: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Compute ``aggregates`` for each ``feature, category`` pair in ``features``, including null categories.

    The features must share a type and are aggregated in a single scan. Grouping uses each feature's
    index, which is cheaper to hash than the name that ``unpivot`` would produce.
    """
    exploded_df = df.select(
        "*", F.posexplode(F.array(*features)).alias("_position", "_value")
    )
    aggregated_df = exploded_df.groupBy("_position", "_value").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    feature = F.get(typed_literal(list(features), "array<string>"), "_position")
    return aggregated_df.select(
        feature.alias("feature"), F.col("_value").alias("category"), *aggregates
    )


def deduplicate_by_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame by ``key_cols``, tolerating heavily skewed keys.

    Batch queries partially deduplicate before the shuffle. Streaming queries cannot, so each task first
    drops duplicates within each Arrow batch, which needs no state. Duplicates can arrive arbitrarily
    late, so the stream then keeps all keys in state and sets no watermark.
    """
    if df.isStreaming:
        df = df.mapInArrow(
            lambda batches: (
                batch.take(first_rows(batch, key_cols)) for batch in batches
            ),
            df.schema,
        )
    return df.dropDuplicates(list(key_cols))
