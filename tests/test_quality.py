import math
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from holdfast import DataQualityError, SchemaError
from holdfast.operators import quality, reshape


def keys(spark, values):
    return spark.createDataFrame([(value,) for value in values], "customer_id string")


@pytest.mark.parametrize(
    ("values", "verdict"),
    [
        ("abc", "ok"),
        ("aAb", "ok"),
        ("ab", "too_few_rows"),
        ("aa", "not_unique"),
        (["a", "b", "c", None], "not_unique"),
    ],
)
def test_check_load_validates_row_count_and_key_uniqueness(spark, values, verdict):
    assert (
        quality.check_load(keys(spark, values), min_rows=3).first().verdict == verdict
    )


def test_require_valid_load_raises_on_truncated_load(spark):
    assert quality.require_valid_load(keys(spark, "abc"), min_rows=3).n_rows == 3
    with pytest.raises(DataQualityError, match="too_few_rows.*6000"):
        quality.require_valid_load(keys(spark, "abc"))


def test_null_counts_rejects_unaudited_columns(spark):
    with pytest.raises(SchemaError, match="added_later"):
        quality.null_counts(
            keys(spark, "ab").withColumn("added_later", F.lit(1)),
            audited=["customer_id"],
        )


def test_prefilter_by_hash_keeps_all_matches_with_few_false_positives(spark):
    df = keys(spark, [None, None, "7", *map(str, range(1000))])
    candidates = reshape.prefilter_by_hash(
        df, keys(spark, [None, "7", "7"]), ["customer_id"]
    ).collect()
    assert candidates.count((None,)) == candidates.count(("7",)) == 2
    assert len(candidates) < 10
