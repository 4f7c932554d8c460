import math

import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from holdfast import Split
from holdfast.operators import sampling
from holdfast.plans import features


def create_customers_df(spark, n_rows):
    return spark.range(n_rows).selectExpr(
        "concat('c', id) AS key", "int(id % 7 < 2) AS label"
    )


@given(st.lists(st.integers(1, 10**13), min_size=1, max_size=4))
def test_holdout_sizes_sum_to_target_and_are_proportional_within_one_row(sizes):
    holdout_sizes = sampling.allocate_holdout_sizes(dict(enumerate(sizes)), 0.2)
    n_holdout = -(-sum(sizes) // 5)
    assert sum(holdout_sizes.values()) == n_holdout
    assert all(
        abs(holdout_sizes[stratum] * sum(sizes) - n_holdout * size) < sum(sizes)
        for stratum, size in enumerate(sizes)
    )


def test_sample_size_is_not_rounded_up_by_floating_point_error():
    assert sampling.sample_size(100, 0.07) == 7


@pytest.mark.parametrize("n_rows", [0, 1, 2, 5, 11, 1003])
def test_holdout_and_folds_have_exact_sizes(spark, n_rows):
    df = create_customers_df(spark, n_rows)
    split_pdf = sampling.with_folds(
        sampling.with_holdout(df, "key", Split()), "key", Split()
    ).toPandas()
    assert split_pdf.is_test.sum() == math.ceil(n_rows / 5)
    for _, group in split_pdf.groupby("label"):
        assert (
            abs(group.is_test.sum() - split_pdf.is_test.sum() * len(group) / n_rows) < 1
        )
        fold_sizes = [(group.fold == fold).sum() for fold in range(1, 6)]
        assert sum(fold_sizes) == len(group)
        assert max(fold_sizes) - min(fold_sizes) <= 1


def test_duplicate_keys_are_assigned_to_same_fold(spark):
    hot_keys_df = spark.range(5000).selectExpr(
        "if(id % 2 = 0, 'hot', NULL) AS key", "0 AS label"
    )
    folds_df = sampling.with_folds(
        create_customers_df(spark, 1000).union(hot_keys_df), "key", Split()
    )
    assert folds_df.where("fold BETWEEN 1 AND 5").count() == 6000
    assert folds_df.select("key", "fold").distinct().count() == 1002
