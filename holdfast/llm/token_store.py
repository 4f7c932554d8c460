"""Store a tokenized corpus as ORC files, with one row per document in ascending ``doc_id`` order.

ORC stores the token ids with integer run-length encoding, in stripes that Spark reads in parallel. Every stripe has
a row index with ``doc_id`` min/max statistics and a Bloom filter per thousand rows, so a lookup decodes
only the row groups that may contain the requested documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.arrays import to_list_array
from holdfast.llm.frames import (
    IDENTITY_COLUMNS,
    Columns,
    blocks,
    with_identity,
    map_batches,
    map_blocks,
    sort_id,
)
from holdfast.llm.tokens import ENCODER_BLOCK_BYTES, Encoder, checksums, read_tokenizer
from holdfast.operators.ordered import RangePartitioner, running_totals
from holdfast.session import reliable_checkpoint

SCHEMA = "doc_id long, digest long, n_tokens long, ids array<int>"
STRIPE_BYTES = 32 << 20
INDEX_ROWS = 1000


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    stripe_bytes: int = STRIPE_BYTES,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, write the rows to the new directory ``path`` and return them as read back.

    A null or empty text encodes to just ``end_id``. Every row is stored, including duplicates. Rows with the same id
    are ordered by ``digest``, the hash of their text, and null ids sort last. Fails if ``path`` already exists.
    """
    tokenizer_json = read_tokenizer(tokenizer_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoder = None
        for block in blocks(batches, ENCODER_BLOCK_BYTES):
            encoder = encoder or Encoder(tokenizer_json)
            ids, offsets = encoder.encode(block["text"], end_id)
            yield [
                block["doc_id"],
                block["digest"],
                np.diff(offsets),
                to_list_array(ids, offsets),
            ]

    # Sort before tokenizing, because sampling the range boundaries runs the upstream plan twice. Adding the input
    # partition id to the sort key lets a large group of identical rows be split across several ranges.
    sorted_docs = (
        with_identity(docs)
        .drop("row")
        .withColumn("split", F.spark_partition_id())
        .orderBy(*IDENTITY_COLUMNS, "split")
    )
    texts = sorted_docs.select(
        "doc_id", "digest", F.make_valid_utf8("text").alias("text")
    )
    options = {
        "compression": "zstd",
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.create.index": True,
        "orc.row.index.stride": INDEX_ROWS,
        "orc.rows.between.memory.checks": INDEX_ROWS,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    map_batches(texts, encode, SCHEMA).write.options(**options).orc(path)
    return read_token_store(docs.sparkSession, path)


def read_token_store(
    spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read the store, optionally filtered to ``doc_ids``. Predicate pushdown skips files, stripes and row groups."""
    store_df = spark.read.schema(SCHEMA).orc(path)
    return (
        store_df
        if doc_ids is None
        else store_df.filter(F.col("doc_id").isin(list(doc_ids)))
    )


def build_manifest(store_df: DataFrame) -> DataFrame:
    """Compute each document's ``start`` in the token stream, ``n_tokens`` and ``ids_crc32`` from the stored token ids."""

    def compute_stats(block: pa.RecordBatch) -> Columns:
        return [block["ids"].value_lengths(), checksums(block["ids"])]

    stats = map_blocks(
        store_df.drop("n_tokens"),
        compute_stats,
        "n_tokens long, ids_crc32 long",
        ["doc_id", "digest"],
        by="ids",
    )
    stats = reliable_checkpoint(
        stats.withColumns({"doc": sort_id(), "copy": F.monotonically_increasing_id()})
    )
    sort_key = F.struct(*IDENTITY_COLUMNS, "copy")
    totals = running_totals(
        stats,
        [],
        RangePartitioner.of(stats, sort_key).index(sort_key),
        [sort_key],
        {"end": F.col("n_tokens")},
    )
    return totals.select(
        "doc_id",
        (F.col("end") - F.col("n_tokens")).alias("start"),
        "n_tokens",
        "ids_crc32",
    )
