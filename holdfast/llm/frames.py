"""Shared helpers to select document columns, process them with NumPy in bounded blocks and sample training data."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.functions.expressions import quoted
from holdfast.functions.schemas import require_columns
from holdfast.llm.arrays import run_offsets
from holdfast.session import collect_or_raise

BLOCK_BYTES = 1 << 20
MAX_CLASSES = 1024
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4_000_000

# Composite key that distinguishes documents with duplicate or null ids: the id (nulls sort last) and a text hash.
IDENTITY_COLUMNS = ["doc", "digest"]
_NULL_ID_SENTINEL = (1 << 63) - 1

Columns = Sequence[np.ndarray | pa.Array | list]
BatchFunction = Callable[[pa.RecordBatch], Columns]


def select_core_columns(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id`` as long, ``text`` as string and ``extra_cols``, dropping the rest to avoid name collisions.

    Also sets ``BATCH_SETTING`` on the session if it is unset, because Spark's default batches of 10,000 texts use
    hundreds of megabytes of off-heap memory.
    """
    require_columns(docs, ("doc_id", "text"), "documents")
    if docs.sparkSession.conf.get(BATCH_SETTING, None) is None:
        docs.sparkSession.conf.set(BATCH_SETTING, BATCH_BYTES)
    return docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), *extra_cols
    )


def sort_id() -> Column:
    return F.coalesce("doc_id", F.lit(_NULL_ID_SENTINEL))


def with_identity(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text``, the ``IDENTITY_COLUMNS`` and the full input row as the struct ``row``."""
    core_df = select_core_columns(
        docs, F.struct(*map(quoted, docs.columns)).alias("row")
    )
    return core_df.withColumns({"doc": sort_id(), "digest": F.xxhash64("text")})


def is_held_out(n_folds: int) -> Column:
    """Flag documents whose id hashes to the holdout fold, one of ``n_folds``. Null ids are always held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == 0,
        F.lit(True),
    )


def blocks(
    batches: Iterable[pa.RecordBatch], size: int = BLOCK_BYTES, by: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into blocks of about ``size`` bytes or list items in the column ``by``."""
    for batch in batches:
        length_func = (
            pc.list_value_length
            if pa.types.is_list(batch[by].type)
            else pc.binary_length
        )
        cumulative_sizes = np.cumsum(
            length_func(batch[by]).fill_null(0).to_numpy() + 1, dtype=np.int64
        )
        for start, end in pairwise(run_offsets(cumulative_sizes // size)):
            yield batch.slice(start, end - start)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by ``key`` so that no key spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        last_group_start = run_offsets(batch[key].to_numpy())[-2]
        pending = [batch.slice(last_group_start)]
        if last_group_start:
            yield batch.slice(0, last_group_start)
    yield from pending


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch, reinterpreting uint64 hashes as int64 because Spark has no unsigned types."""
    signed_columns = (
        c.view(np.int64) if isinstance(c, np.ndarray) and c.dtype == np.uint64 else c
        for c in columns
    )
    return pa.RecordBatch.from_arrays(list(signed_columns), schema=schema)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to the batches of each partition. It must yield columns in ``schema`` order."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def map_blocks(
    df: DataFrame,
    func: BatchFunction,
    schema: str,
    keep: Sequence[str] = (),
    size: int = BLOCK_BYTES,
    by: str = "text",
) -> DataFrame:
    """Apply ``func`` to each block. If it returns one row per input row, ``keep`` can list input columns to prepend."""
    output_schema = StructType(
        [*(df.schema[name] for name in keep), *StructType.fromDDL(schema)]
    )

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in blocks(batches, size, by):
            yield [*(block[name] for name in keep), *func(block)]

    return map_batches(df, process_partition, output_schema)


def map_groups(df: DataFrame, key: str, func: BatchFunction, schema: str) -> DataFrame:
    """Apply ``func`` to batches of complete groups, sorted by ``key``. The caller must bound the group size."""
    partitioned_df = df.repartition(key).sortWithinPartitions(key)
    return map_batches(
        partitioned_df, lambda batches: map(func, rebatch_by_key(batches, key)), schema
    )


def apply_block_udf(func: BatchFunction, schema: str, **inputs: Column | str) -> Column:
    """Apply ``func`` to blocks of ``inputs`` as an Arrow UDF and return a struct column.

    ``inputs`` must include ``text``. Columns that are not in ``inputs`` stay in the JVM.
    """
    output_schema = StructType.fromDDL(schema)
    input_names = list(inputs)
    arrow_schema = to_arrow_schema(output_schema)

    def process_batch(*columns):
        results = [
            _to_record_batch(func(block), arrow_schema)
            for block in blocks([pa.record_batch(list(columns), input_names)])
        ]
        return pa.concat_batches(
            results or [pa.RecordBatch.from_pylist([], arrow_schema)]
        ).to_struct_array()

    return F.arrow_udf(process_batch, output_schema)(*inputs.values())


def balanced_sample(df: DataFrame, label_col: str, limit: int) -> DataFrame:
    """Sample at most ``limit`` distinct rows, roughly balanced across the classes in the non-null ``label_col``.

    The sample and its order depend only on row values, not on their frequency, so duplicates can neither dominate
    the sample nor displace other rows of their class. A small class contributes all its distinct rows.
    """
    row_hash = F.xxhash64(*df.columns)
    class_sizes_df = df.groupBy(label_col).agg(F.approx_count_distinct(row_hash))
    class_sizes = collect_or_raise(
        class_sizes_df, MAX_CLASSES, f"the list of values of {label_col}"
    )
    if not class_sizes:
        return df.limit(0)
    class_size = F.create_map(*(F.lit(value) for row in class_sizes for value in row))[
        F.col(label_col)
    ]
    approx_rank = F.shiftrightunsigned(row_hash, 11) / 2.0**53 * class_size
    # Pre-filter so that tasks shuffle only about twice the requested rows, regardless of the number of classes.
    n_candidates = 2 * limit + 100
    counts = [n_rows for _, n_rows in class_sizes]
    rank_cutoff = bisect_left(
        range(n_candidates),
        n_candidates,
        key=lambda cap: sum(min(cap, n_rows) for n_rows in counts),
    )
    return (
        df.where(approx_rank < rank_cutoff).distinct().orderBy(approx_rank).limit(limit)
    )


def group_size_limit(df: DataFrame, min_rows: int, max_rows: int) -> int:
    """Return a group size cap that limits shuffle skew: half the average partition size, clamped to the bounds."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(max_rows, max(min_rows, df.count() // (2 * n_partitions)))
