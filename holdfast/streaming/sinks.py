"""Streaming query helpers and idempotent ``foreachBatch`` sinks."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from holdfast.session import is_local
from holdfast.sources.folder import ResultStore
from holdfast.sources.keyed_table import KeyedTable

BATCH_ID_COLUMN = "micro_batch"

# Use RocksDB to keep unbounded per-key state on disk instead of on the JVM heap.
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONFIG = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


def start(
    stream_df: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint: ResultStore,
    trigger_interval: str | None,
    output_mode: str = "append",
    large_state: bool = False,
) -> StreamingQuery:
    """Start a query that writes to ``sink``. ``large_state`` selects RocksDB, unless the session sets a state store."""
    spark = stream_df.sparkSession
    default_conf = dict(_ROCKSDB_STATE_CONFIG) if large_state else {}
    if is_local(spark):
        # Stateful shuffle partitions are never coalesced, and Spark's default of 200 is far too many for one machine.
        default_conf["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    temp_conf = {
        name: value
        for name, value in default_conf.items()
        if spark.conf.get(name, None) is None
    }
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint.path)
        .foreachBatch(sink)
    )
    try:
        # The query copies the session config when it starts, so these settings can be unset afterwards.
        for name, value in temp_conf.items():
            spark.conf.set(name, value)
        return (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        ).start()
    finally:
        for name in temp_conf:
            spark.conf.unset(name)


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def append_batch(
    folder: ResultStore, batch_id: int, tables: Mapping[str, DataFrame]
) -> None:
    """Append a micro-batch to each table as a separate partition, which is overwritten on replay."""
    folder.write_all(
        {f"{name}/{BATCH_ID_COLUMN}={batch_id}": df for name, df in tables.items()}
    )


def read_batches(
    folder: ResultStore, name: str, like: DataFrame, min_batch_id: int = 0
) -> DataFrame:
    """Read a table's micro-batches from ``min_batch_id`` onward, using the schema of ``like``."""
    if not folder.has_folder(name):
        return folder.spark.createDataFrame([], like.schema)
    stored_df = folder.spark.read.schema(with_batch_id(like, 0).schema).parquet(
        folder.path_of(name)
    )
    return stored_df.filter(F.col(BATCH_ID_COLUMN) >= min_batch_id).select(
        *like.columns
    )


def aggregate_table(folder: ResultStore, key_columns: list[str]) -> KeyedTable:
    """Return a table for a streaming aggregate that keeps the row with the highest batch id for each group."""
    return KeyedTable(folder, key_columns, [BATCH_ID_COLUMN])


def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn(BATCH_ID_COLUMN, F.lit(batch_id).cast("long"))


def make_upsert_sink(table: KeyedTable) -> Callable[[DataFrame, int], None]:
    """Return an update-mode sink that upserts only the changed groups into an ``aggregate_table``."""
    return lambda batch_df, batch_id: table.upsert(with_batch_id(batch_df, batch_id))


def read_table_or_empty(table: KeyedTable, like: DataFrame) -> DataFrame:
    """Read the columns of ``like`` from a table, or return an empty DataFrame if the table does not exist yet."""
    if not table.exists():
        return table.folder.spark.createDataFrame([], like.schema)
    return table.read().select(*like.columns)
