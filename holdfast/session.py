"""Spark session setup and execution helpers shared by all jobs."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from holdfast.errors import SettingsError, SizeLimitError
from holdfast.functions.expressions import quoted

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_TEXT_BYTES = 64 << 20
COLLECT_TEXT_BYTES = 16 << 20


def build_session(
    master: str | None = None, options: Mapping[str, Any] | None = None
) -> SparkSession:
    """Get or create the Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("holdfast").config(
        map={
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.skewJoin.enabled": "true",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Recording a Python call site for every column slows query planning for wide tables.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(options or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Set the checkpoint directory if needed and return its path.

    On a cluster, ``spark.checkpoint.dir`` must point to storage shared by all executors. Only a local
    session falls back to a temporary directory.
    """
    context = spark.sparkContext
    active_dir = context.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or active_dir
    if not checkpoint_dir:
        if not is_local(spark):
            raise SettingsError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="holdfast-")
    if not active_dir:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage so that it survives executor loss."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def splits_per_core(df: DataFrame) -> float:
    """Return the number of partitions per core. ``df`` should have no shuffle, since counting would trigger it."""
    return df.rdd.getNumPartitions() / df.sparkSession.sparkContext.defaultParallelism


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan that would leave at least half of the cores idle. Use before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df if splits_per_core(df) > 0.5 else df.repartition(parallelism, *keys)


def _text_bytes(df: DataFrame) -> Column:
    """Return an expression for the total byte length of a row's string columns."""
    lengths = (
        F.zeroifnull(F.octet_length(quoted(name)))
        for name, dtype in df.dtypes
        if dtype == "string"
    )
    return sum(lengths, F.lit(0).cast("long"))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint a join input of a few scalar columns, and broadcast it if within the row and string size limits.

    Larger inputs use a shuffle join, where Spark's adaptive skew join handles hot keys.
    """
    checkpoint_df = reliable_checkpoint(df)
    n_rows, text_bytes = checkpoint_df.select(
        F.count("*"), F.zeroifnull(F.sum(_text_bytes(checkpoint_df)))
    ).first()
    return (
        F.broadcast(checkpoint_df)
        if n_rows <= MAX_BROADCAST_ROWS and text_bytes <= MAX_BROADCAST_TEXT_BYTES
        else checkpoint_df
    )


def collect_if_small(df: DataFrame, limit: int) -> list[Row] | None:
    """Collect a DataFrame of scalar columns, or return None if it exceeds ``limit`` rows or any row is too large.

    Each row gets an equal share of ``COLLECT_TEXT_BYTES``. Oversized rows are never sent to the driver.
    """
    within_size_limit = _text_bytes(df) <= COLLECT_TEXT_BYTES // (limit + 1)
    rows = [
        row
        for (row,) in df.select(F.when(within_size_limit, F.struct("*"))).take(
            limit + 1
        )
    ]
    return rows if len(rows) <= limit and None not in rows else None


def collect_or_raise(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``df``, raising ``SizeLimitError`` instead of truncating if it is too large for ``collect_if_small``."""
    rows = collect_if_small(df, limit)
    if rows is None:
        raise SizeLimitError(
            f"{description} has more than {limit} rows, or a text that is too long to collect"
        )
    return rows


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int | None = None
) -> list[Any]:
    """Run independent Spark actions concurrently, at most ``at_once`` if set, and return their results in order."""
    with ThreadPoolExecutor(at_once or max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
