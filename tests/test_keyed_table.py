import random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from holdfast.sources.folder import ResultStore
from holdfast.sources.keyed_table import KeyedTable

SCHEMA = "name string, version int, value string"


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    return KeyedTable(
        ResultStore(spark, str(tmp_path)), ["name"], ["version"], max_pending=3
    )


def test_upsert_keeps_highest_version_across_compactions(spark, table):
    rng, expected = random.Random(3), {}
    for _ in range(8):
        updates = [
            (rng.choice([None, *"abcdefg"]), rng.randrange(30)) for _ in range(6)
        ]
        table.upsert(
            spark.createDataFrame(
                [(name, version, f"{name}{version}") for name, version in updates],
                SCHEMA,
            )
        )
        for name, version in updates:
            expected[name] = max(version, expected.get(name, version))
        assert sorted(table.read().collect(), key=lambda row: row.value) == sorted(
            ((name, version, f"{name}{version}") for name, version in expected.items()),
            key=lambda row: row[2],
        )
    assert table.superseded()
    assert not any(
        superseded_dir in path
        for superseded_dir in table.superseded()
        for path in table.read().inputFiles()
    )


def test_small_upserts_do_not_rewrite_large_snapshot(spark, table, tmp_path):
    table.replace(
        spark.createDataFrame([(str(n), None, "first") for n in range(100)], SCHEMA)
    )
    for n in range(7):
        table.upsert(spark.createDataFrame([(str(n), 1, "second")], SCHEMA))
    assert dict(table.read().groupBy("value").count().collect()) == {
        "first": 93,
        "second": 7,
    }
    assert len(list(tmp_path.glob("*-snapshot"))) == 1
    assert len(list(tmp_path.iterdir())) - len(table.superseded()) <= table.max_pending


def test_failed_upsert_leaves_table_unchanged(spark, table, tmp_path):
    table.replace(spark.createDataFrame([("a", None, "first")], SCHEMA))
    update_df = spark.createDataFrame([("a", 1, "second")], SCHEMA)
    with pytest.raises(SparkRuntimeException, match="stopped"):
        table.upsert(
            update_df.withColumn("value", F.raise_error("stopped").cast("string"))
        )
    assert table.read().collect() == [("a", None, "first")]

    # Simulate a failure after writing the data files but before writing the _SUCCESS marker.
    table.upsert(update_df)
    max(tmp_path.glob("*/_SUCCESS")).unlink()
    assert table.read().collect() == [("a", None, "first")]

    table.upsert(update_df)
    assert table.read().collect() == [("a", 1, "second")]
