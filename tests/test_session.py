from types import SimpleNamespace

import pytest

from holdfast import SettingsError, SizeLimitError
from holdfast.session import (
    cached,
    collect_if_small,
    collect_or_raise,
    ensure_checkpoint_dir,
    spread,
    run_concurrently,
)
from holdfast.sources.folder import ResultStore


def make_fake_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf, chosen=checkpoint_dirs)


def test_uses_checkpoint_dir_from_spark_conf():
    session = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert ensure_checkpoint_dir(session) == "hdfs:///shared"
    assert session.chosen == ["hdfs:///shared"]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(make_fake_session(master, {}))


def test_default_output_dir_is_unique_per_run(spark):
    first_path, second_path = (
        ResultStore.for_job(spark, None, "audit").path for _ in range(2)
    )
    assert first_path != second_path
    assert first_path.startswith(ensure_checkpoint_dir(spark))


def test_collect_or_raise_fails_above_row_limit(spark):
    assert len(collect_or_raise(spark.range(5), 5, "the table")) == 5
    with pytest.raises(SizeLimitError):
        collect_or_raise(spark.range(6), 5, "the table")


@pytest.mark.parametrize(("length", "collected"), [(50, True), (51, False)])
def test_collect_if_small_respects_text_byte_limit(
    spark, monkeypatch, length, collected
):
    monkeypatch.setattr("holdfast.session.COLLECT_TEXT_BYTES", 300)
    df = spark.range(2).selectExpr(
        "id", f"repeat('é', int(id) * {length}) AS `a.b`", "string(null) AS blank"
    )
    assert collect_if_small(df, 2) == (df.collect() if collected else None)


def test_cached_unpersists_on_failure(spark):
    df = spark.range(7)
    with pytest.raises(ZeroDivisionError), cached(df):
        run_concurrently(spark, df.count, lambda: 1 / 0)
    assert not df.is_cached


def test_spread_repartitions_only_below_default_parallelism(spark):
    parallelism = spark.sparkContext.defaultParallelism
    for n_partitions in (parallelism, parallelism + 1):
        partitioned_df = spark.range(0, 1000, 1, n_partitions)
        assert spread(partitioned_df, "id") is partitioned_df
    assert (
        spread(spark.range(0, 1000, 1, 1), "id").rdd.getNumPartitions() == parallelism
    )
