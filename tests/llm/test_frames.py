from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from holdfast.llm.frames import balanced_sample, blocks, rebatch_by_key


def test_rebatching_does_not_split_rows_or_groups():
    batch = pa.record_batch(
        {
            "key": [1, 1, 2, 2, 2, 2, 3],
            "text": ["a" * 50, None, "", "b" * 500, "c", "d", "e" * 90],
        }
    )
    assert pa.concat_batches(chunks := list(blocks([batch], 100))) == batch
    assert len(chunks) == 3
    groups = rebatch_by_key((batch.slice(start, 2) for start in range(0, 9, 2)), "key")
    assert [group["key"].to_pylist() for group in groups] == [[1, 1], [2, 2, 2, 2], [3]]


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    df = spark.range(20_000).withColumn(
        "kind", F.expr("if(id < 10, 'rare', if(id < 900, 'some', 'hot'))")
    )
    sample = balanced_sample(df, "kind", 210).collect()
    kinds = [row.kind for row in sample]
    assert (len(sample), kinds.count("rare")) == (210, 10)
    assert 70 < kinds.count("hot") < 130
    assert balanced_sample(df.repartition(5), "kind", 210).collect() == sample


def test_duplicate_rows_are_sampled_once(spark):
    df = spark.range(3000).withColumn("kind", F.col("id") % 3)
    sample = balanced_sample(df, "kind", 90).collect()
    duplicates_df = spark.range(1500).select(*map(F.lit, sample[0]))
    assert balanced_sample(df.union(duplicates_df), "kind", 90).collect() == sample


def test_sample_includes_heavily_duplicated_class(spark):
    df = spark.range(30_000).selectExpr(
        "greatest(id, 9997) AS id", "id < 10000 AS is_copied"
    )
    sample = balanced_sample(df, "is_copied", 50).collect()
    assert (len(sample), sorted(row.id for row in sample if row.is_copied)) == (
        50,
        [9997, 9998, 9999],
    )
