from bisect import bisect_right

import pytest
from pyspark.sql import functions as F

from holdfast.functions.expressions import typed_literal, bisect_right_column
from holdfast.operators.ordered import RangePartitioner, take_top_n


@pytest.mark.parametrize("size", [0, 1, 2, 3, 7, 8, 9])
def test_binary_search_matches_bisect_right(spark, size):
    bounds = [2 * n for n in range(size)]
    result_df = spark.range(-1, 20).select(
        "id",
        bisect_right_column(typed_literal(bounds, "array<bigint>"), size, F.col("id")),
    )
    assert dict(result_df.collect()) == {
        value: bisect_right(bounds, value) for value in range(-1, 20)
    }


def test_range_partitions_are_balanced_for_skewed_keys(spark):
    df = spark.range(50_000).selectExpr(
        "if(id % 10 = 0, id / 50000, 0.5 + id * 1e-15) AS key"
    )
    partition_sizes_df = df.groupBy(
        RangePartitioner.of(df, "key").index(F.col("key"))
    ).count()
    assert (
        partition_sizes_df.agg(F.max("count")).first()[0]
        < 50_000 / spark.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize("n_first", [0, 1, 333, 1000, 1500])
def test_take_top_n_matches_full_sort(spark, n_first):
    df = spark.range(1000).selectExpr(
        "greatest(id % 30, 10) AS risk", "string(id) AS name"
    )
    ranked = take_top_n(df, F.struct("risk", "name"), n_first, "rank").collect()
    assert sorted(ranked) == [
        (*row, rank) for rank, row in enumerate(sorted(df.collect())[:n_first], start=1)
    ]
