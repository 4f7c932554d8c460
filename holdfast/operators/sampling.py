"""Exact-size random splits and folds, without sorting or shuffling the input rows.

A seeded hash of the key defines a random order that is independent of file layout and partitioning.
A few counting passes over the hash prefix locate the keys at the split boundaries, and each row is
then assigned by comparing it with those boundaries. Recomputing a lost partition is therefore
deterministic. Rows with the same key land in the same split, so sizes are exact when keys are unique.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.settings import Split

HASH_BITS = 64
BITS_PER_PASS = 10
SMALL_BUCKET_ROWS = 2048

# Maps (stratum, parent bucket) to its sorted (bucket, row count) pairs.
_BucketCounts = Mapping[tuple[int, int], Sequence[tuple[Any, int]]]


class _CutPoint(NamedTuple):
    """A split boundary, located at row ``offset`` of the ``size`` rows in the hash bucket ``cell``."""

    stratum: int
    cell: Any
    offset: int
    size: int

    def narrowed(self, bucket_counts: _BucketCounts) -> _CutPoint:
        offset = self.offset
        for bucket, size in bucket_counts[self.stratum, self.cell]:
            if offset < size:
                return _CutPoint(self.stratum, bucket, offset, size)
            offset -= size
        raise RuntimeError("the table changed while it was being split")


class _HashOrder:
    """Orders the rows of each stratum by key hash. A bucket (``cell``) holds the rows that share a hash prefix."""

    def __init__(self, df: DataFrame, key: str, stratum: Column, seed: int) -> None:
        self._rows, self._stratum = df, stratum
        self._draw = F.xxhash64(F.lit(seed), key)
        self._place = F.struct(self._draw.alias("draw"), F.col(key).alias("key"))
        self._coarsest = self._census(df, F.lit(0), self._cell(BITS_PER_PASS))
        self.sizes = {
            stratum_id: sum(size for _, size in buckets)
            for (stratum_id, _), buckets in self._coarsest.items()
        }

    def positions_reached(self, positions: Iterable[tuple[int, int]]) -> Column:
        """Count the (stratum, zero-based position) boundaries that each row is at or past."""
        cut_points = [
            _CutPoint(stratum_id, 0, pos, self.sizes[stratum_id])
            for stratum_id, pos in positions
            if pos < self.sizes[stratum_id]
        ]
        n_reached = F.lit(0)
        for cut in self._pinned(cut_points) if cut_points else ():
            boundary = F.struct(
                F.lit(cut.cell.draw).alias("draw"), F.lit(cut.cell.key).alias("key")
            )
            n_reached += (
                (self._stratum == cut.stratum) & (self._place >= boundary)
            ).cast("int")
        return n_reached

    def _pinned(self, cut_points: list[_CutPoint]) -> list[_CutPoint]:
        """Refine the cut points until their buckets are small, then resolve each to its exact key."""
        cut_points, bits = [
            cut.narrowed(self._coarsest) for cut in cut_points
        ], BITS_PER_PASS
        while (
            any(cut.size > SMALL_BUCKET_ROWS for cut in cut_points)
            and bits + BITS_PER_PASS <= HASH_BITS
        ):
            cut_points = self._refined(
                cut_points, bits, self._cell(bits + BITS_PER_PASS)
            )
            bits += BITS_PER_PASS
        return self._refined(cut_points, bits, self._place)

    def _refined(
        self, cut_points: list[_CutPoint], bits: int, child_bucket: Column
    ) -> list[_CutPoint]:
        parent_bucket = self._cell(bits)
        predicate = F.lit(False)
        for cut in cut_points:
            predicate |= (self._stratum == cut.stratum) & (parent_bucket == cut.cell)
        bucket_counts = self._census(
            self._rows.filter(predicate), parent_bucket, child_bucket
        )
        return [cut.narrowed(bucket_counts) for cut in cut_points]

    def _cell(self, bits: int) -> Column:
        return F.shiftright(self._draw, HASH_BITS - bits)

    def _census(
        self, df: DataFrame, parent_bucket: Column, bucket: Column
    ) -> _BucketCounts:
        """Collect bucket row counts: at most 2 ** BITS_PER_PASS buckets, or SMALL_BUCKET_ROWS keys, per parent."""
        counts_df = df.groupBy(
            self._stratum.alias("stratum"),
            parent_bucket.alias("enclosing"),
            bucket.alias("cell"),
        ).count()
        bucket_counts = defaultdict(list)
        for row in sorted(counts_df.collect()):
            bucket_counts[row.stratum, row.enclosing].append((row.cell, row["count"]))
        return bucket_counts


def sample_size(n_rows: int, fraction: float | Fraction) -> int:
    """Return ``fraction`` of ``n_rows``, rounded up. Exact arithmetic avoids float error in e.g. ``0.1 * 30``."""
    return math.ceil(n_rows * Fraction(str(fraction)))


def allocate_holdout_sizes(
    sizes: Mapping[int, int], fraction: float | Fraction
) -> dict[int, int]:
    """Allocate holdout rows proportionally across strata using the largest remainder method."""
    total = sum(sizes.values())
    holdout_size = sample_size(total, fraction)
    quotas = {stratum: holdout_size * size // total for stratum, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda stratum: (-(holdout_size * sizes[stratum] % total), stratum)
    )
    for stratum in by_remainder[: holdout_size - sum(quotas.values())]:
        quotas[stratum] += 1
    return quotas


def _sample_predicate(df: DataFrame, key: str, split: Split, fraction: float) -> Column:
    """Build a predicate that selects the first ``fraction`` of ``df`` in hash order."""
    order = _HashOrder(
        df, key, F.col("label") if split.stratify else F.lit(0), split.seed
    )
    return (
        order.positions_reached(allocate_holdout_sizes(order.sizes, fraction).items())
        == 0
    )


def with_holdout(df: DataFrame, key: str, split: Split) -> DataFrame:
    """Add ``is_test``, true for ``split.test_share`` of the rows (per ``label`` if stratified)."""
    return df.withColumn("is_test", _sample_predicate(df, key, split, split.test_share))


def with_tuning_rows(df: DataFrame, key: str, split: Split) -> DataFrame:
    """Add ``is_tuning``, true for ``split.tuning_share`` of the non-test rows, or for the test rows if no share is set."""
    is_test = F.col("is_test")
    if not split.tuning_share:
        return df.withColumn("is_tuning", is_test)
    return df.withColumn(
        "is_tuning",
        ~is_test
        & _sample_predicate(df.filter(~is_test), key, split, split.tuning_share),
    )


def stratified_sample(df: DataFrame, key: str, n_rows: int, seed: int) -> DataFrame:
    """Sample ``n_rows`` rows stratified by ``label``. Return ``df`` unchanged if it has at most that many."""
    order = _HashOrder(df, key, F.col("label"), seed)
    total = sum(order.sizes.values())
    if total <= n_rows:
        return df
    return df.filter(
        order.positions_reached(
            allocate_holdout_sizes(order.sizes, Fraction(n_rows, total)).items()
        )
        == 0
    )


def with_folds(df: DataFrame, key: str, split: Split) -> DataFrame:
    """Add a one-based ``fold`` column. Within each ``label``, fold sizes differ by at most one row."""
    order = _HashOrder(df, key, F.col("label"), split.seed)
    fold_starts = [
        (label, size * k // split.folds)
        for label, size in order.sizes.items()
        for k in range(1, split.folds)
    ]
    return df.withColumn("fold", order.positions_reached(fold_starts) + 1)


def hashed_fold(key: str, split: Split) -> Column:
    """Derive a one-based fold from the key hash, so a customer gets the same fold in every table.

    This needs no scan, but fold sizes are only approximately equal. It uses MD5 so that other tools
    can reproduce the assignment.
    """
    digest = F.md5(F.concat_ws(":", F.lit(str(split.seed)), F.col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % split.folds + 1


def label_counts(df: DataFrame) -> dict[int, int]:
    return dict(df.groupBy("label").count().collect())


def compute_class_weights(counts: Mapping[int, int]) -> tuple[float, float]:
    """Return the (non-churn, churn) class weights that give each class half of the total weight."""
    return tuple(sum(counts.values()) / (2 * counts.get(label, 1)) for label in (0, 1))


def balanced_weight(counts: Mapping[int, int]) -> Column:
    """Build a sample weight column that balances the two classes, given the output of ``label_counts``."""
    negative_weight, positive_weight = compute_class_weights(counts)
    return F.when(F.col("label") == 1, positive_weight).otherwise(negative_weight)
