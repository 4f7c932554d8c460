"""Materialize the intermediate tables of an operator run in the cluster's shared storage."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from holdfast.session import reliable_checkpoint
from holdfast.sources.folder import ResultStore

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
}


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query, unless the session already sets this option."""
    if spark.conf.get(_SHUFFLE_CLEANUP, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP)


class ScratchDir:
    """A temporary directory for intermediate tables, scoped to a ``with`` block.

    A table materialized here is computed once and survives executor loss. The directory has a random name,
    contains only these tables and is deleted with them on exit.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = ResultStore.for_job(spark, None, "scratch")
        self._steps = 0

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def table(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and read it back. The result is valid until the ``with`` block exits."""
        self._steps += 1
        path = self._folder.path_of(str(self._steps))
        with _enable_shuffle_cleanup(self._spark):
            df.write.options(**_PARQUET_OPTIONS).parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def result(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df`` so that the result remains valid after the ``with`` block exits."""
        with _enable_shuffle_cleanup(self._spark):
            return reliable_checkpoint(df.select("*"))
