"""Ranks and running totals over groups that are too large for one task.

A window function sorts each group in a single task. These operators range-partition the sort key
first, then apply the window within each range, offset by the total of the preceding ranges. The
results match a plain window exactly, regardless of the range boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from holdfast.functions.expressions import typed_literal, bisect_right_column

ROWS_PER_RANGE = 1_000_000
MAX_RANGES = 32_768
SAMPLES_PER_RANGE = 8


@dataclass(frozen=True, eq=False)
class RangePartitioner:
    """Partitions a sort key into ranges with similar row counts."""

    cuts: Column
    n_cuts: int

    @classmethod
    def of(
        cls, df: DataFrame, key: Column | str, n_rows: int | None = None
    ) -> RangePartitioner:
        """Compute range boundaries for ``key``, which must be a number, string or struct of them, never null or NaN.

        Samples about ``SAMPLES_PER_RANGE`` keys per range, regardless of the size of ``df``.
        """
        keys_df = df.select(key).toDF("key")
        n_rows = keys_df.count() if n_rows is None else n_rows
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        sample_size = SAMPLES_PER_RANGE * min(
            MAX_RANGES, max(4 * parallelism, n_rows // ROWS_PER_RANGE)
        )
        sample = sorted(
            keys_df.sample(min(1.0, sample_size / max(n_rows, 1)), seed=0).collect()
        )
        boundary_rows = dict.fromkeys(sample[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE])
        boundaries = [row.asDict(recursive=True)["key"] for row in boundary_rows]
        return cls(
            typed_literal(boundaries, ArrayType(keys_df.schema["key"].dataType)),
            len(boundaries),
        )

    def index(self, key: Column) -> Column:
        """Return the zero-based index of the range containing ``key``. The index is non-decreasing in ``key``."""
        return bisect_right_column(self.cuts, self.n_cuts, key)


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    range_id: Column,
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Compute inclusive cumulative sums of ``amounts`` within each ``by`` group, ordered by ``order_by``.

    ``range_id`` must number consecutive ranges of the sort order, as ``RangePartitioner.index`` does, and
    ``order_by`` must have no ties within a group. Each range gets a leading offset row with the total of
    the preceding ranges. This avoids a join, so null and skewed group keys need no special handling.
    """
    added_columns = {"_part": range_id, "_carry": F.lit(False), **amounts}
    offset_window = (
        Window.partitionBy(*by)
        .orderBy("_part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        df.withColumns(added_columns)
        .groupBy(*by, "_part")
        .agg(*(F.sum(name).alias(name) for name in amounts))
        .withColumns(
            {
                "_carry": F.lit(True),
                **{name: F.sum(name).over(offset_window) for name in amounts},
            }
        )
    )
    cumulative_window = (
        Window.partitionBy(*by, "_part")
        .orderBy(F.desc("_carry"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.withColumns(added_columns)
        .unionByName(offsets_df, allowMissingColumns=True)
        .withColumns({name: F.sum(name).over(cumulative_window) for name in amounts})
        .filter("NOT _carry")
        .drop("_part", "_carry")
    )


def take_top_n(
    df: DataFrame, key: Column, limit: int, rank_col: str, n_rows: int | None = None
) -> DataFrame:
    """Return the ``limit`` rows with the smallest ``key``, with a one-based rank in ``rank_col``.

    ``limit`` can be any fraction of the table, whereas ``orderBy().limit()`` would send those rows through
    one task. Ranges that start past the limit are pruned before the shuffle. Scans ``df`` three times.
    """
    partitioner = RangePartitioner.of(df, key, n_rows)
    partitioned_df = df.withColumn("_part", partitioner.index(key))
    range_sizes = dict(partitioned_df.groupBy("_part").count().collect())
    offsets, next_offset = [], 0
    for range_id in range(partitioner.n_cuts + 1):
        if next_offset >= limit:
            break
        offsets.append(next_offset)
        next_offset += range_sizes.get(range_id, 0)
    range_offset = F.get(typed_literal(offsets, "array<bigint>"), "_part")
    return (
        partitioned_df.filter(F.col("_part") < len(offsets))
        .withColumn(
            rank_col,
            range_offset
            + F.row_number().over(Window.partitionBy("_part").orderBy(key)),
        )
        .filter(F.col(rank_col) <= limit)
        .drop("_part")
    )
