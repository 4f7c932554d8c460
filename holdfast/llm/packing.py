"""Pack documents into full training sequences with balanced compute cost.

With attention masked between documents, a piece of ``n`` tokens costs ``n + attention_weight * n**2``. A sequence
with one long piece is therefore more expensive than one with many short pieces, and the most expensive sequence
is the bottleneck of each training step.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.errors import SettingsError
from holdfast.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    concat_ranges,
    to_list_array,
)
from holdfast.llm.frames import Columns, blocks, select_core_columns, map_batches
from holdfast.llm.tokens import ENCODER_BLOCK_BYTES, Encoder, read_tokenizer

POOL_TOKENS = 2 << 20
PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, cost double, ids array<int>"
_BATCH_PIECES = 1024


@dataclass(frozen=True)
class PackingConfig:
    """Settings for packing sequences of ``capacity`` tokens.

    ``slack`` is the fraction of capacity that may be left unused so that fewer documents are split. The default
    ``attention_weight`` corresponds to a causal transformer with a hidden size of 1024.
    """

    capacity: int = 2048
    attention_weight: float = 1 / (12 * 1024)
    slack: float = 0.002

    def cost(self, length):
        return length + self.attention_weight * length * length


def assign(lengths: Sequence[int], config: PackingConfig) -> np.ndarray:
    """Assign every token to a sequence and return sorted (sequence, offset, document, start, length) rows.

    The number of sequences is fixed up front. The longest pending document goes to the lowest-cost sequence with
    enough free space. If it fits in none, it fills the sequence with the most space and the remainder is requeued.
    """
    total_tokens = sum(lengths)
    capacity = config.capacity
    n_sequences = max(
        -(-total_tokens // capacity), int(total_tokens * (1 + config.slack)) // capacity
    )
    pending = sorted((-length, document, 0) for document, length in enumerate(lengths))
    # Lengths never increase, so a sequence that fits one document fits all later ones until it is assigned a piece.
    space_heap = [(-capacity, 0.0, sequence) for sequence in range(n_sequences)]
    cost_heap = []
    pieces = []
    while pending:
        neg_length, document, start = heapq.heappop(pending)
        while space_heap and (space_heap[0][0] <= neg_length or not cost_heap):
            neg_free_space, cost, sequence = heapq.heappop(space_heap)
            heapq.heappush(cost_heap, (cost, sequence, -neg_free_space))
        cost, sequence, free_space = heapq.heappop(cost_heap)
        piece_length = min(free_space, -neg_length)
        pieces.append((sequence, capacity - free_space, document, start, piece_length))
        if piece_length < free_space:
            heapq.heappush(
                space_heap,
                (piece_length - free_space, cost + config.cost(piece_length), sequence),
            )
        if piece_length < -neg_length:
            heapq.heappush(
                pending, (neg_length + piece_length, document, start + piece_length)
            )
    return np.array(sorted(pieces), np.int64).reshape(-1, 5)


def _tokenize_into_pools(
    batches: Iterator[pa.RecordBatch],
    tokenizer_spec: str,
    end_id: int,
    pool_tokens: int,
) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with token ``ids`` and yield the documents in pools of about ``pool_tokens`` tokens."""
    encoder, pool, buffered_tokens = None, [], 0
    for block in blocks(batches, min(ENCODER_BLOCK_BYTES, 2 * pool_tokens)):
        encoder = encoder or Encoder(tokenizer_spec)
        ids, offsets = encoder.encode(block["text"], end_id)
        pool.append(
            block.drop_columns("text").append_column("ids", to_list_array(ids, offsets))
        )
        buffered_tokens += len(ids)
        if buffered_tokens >= pool_tokens:
            yield pa.concat_batches(pool)
            pool, buffered_tokens = [], 0
    if pool:
        yield pa.concat_batches(pool)


def pack(
    docs: DataFrame,
    config: PackingConfig = PackingConfig(),
    tokenizer_path: str | None = None,
    end_id: int = 1,
    pool_tokens: int = POOL_TOKENS,
) -> DataFrame:
    """Tokenize every text, append ``end_id`` and assign each token to exactly one piece of one sequence.

    Returns one row per piece, with its token ``ids``, its ``start`` in the document and its ``offset`` in the
    sequence. No shuffle is needed: each task packs its own partition in pools of about ``pool_tokens``, and a pool
    wastes less than one sequence or its ``slack``. Sequence ids are unique but not consecutive. Both the ids and
    which documents are packed together depend on the partitioning of ``docs``, so repartition first to mix sources.

    Null or empty text produces only ``end_id``, and long text spans multiple sequences. Every row is packed,
    including rows with duplicate or null ids. Documents of equal length are assigned in input order.
    """
    if config.capacity < 1:
        raise SettingsError("a sequence must hold at least one token")
    tokenizer_spec = read_tokenizer(tokenizer_path)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        n_sequences = 0
        for pool in _tokenize_into_pools(batches, tokenizer_spec, end_id, pool_tokens):
            ids, offsets = from_list_array(pool["ids"])
            doc_tokens = np.diff(offsets)
            base_sequence_id = (pool["partition"][0].as_py() << 32) + n_sequences
            pieces = assign(doc_tokens.tolist(), config)
            n_sequences += pieces[-1, 0] + 1
            for batch_start in range(0, len(pieces), _BATCH_PIECES):
                sequence, offset, row, start, length = pieces[
                    batch_start : batch_start + _BATCH_PIECES
                ].T
                sequence_columns = [
                    base_sequence_id + sequence,
                    offset,
                    config.cost(length),
                ]
                token_ids = to_list_array(
                    ids[concat_ranges(offsets[row] + start, length)],
                    lengths_to_offsets(length),
                )
                yield [
                    pool["doc_id"].take(row),
                    start,
                    length,
                    doc_tokens[row],
                    *sequence_columns,
                    token_ids,
                ]

    texts = select_core_columns(docs).withColumns(
        {"text": F.make_valid_utf8("text"), "partition": F.spark_partition_id()}
    )
    return map_batches(texts, pack_partition, PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, capacity: int = PackingConfig.capacity, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its token ``ids``, piece ``lengths`` for the attention mask, and ``cost``.

    The ids are padded to ``capacity`` unless the token count is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "length", "ids"))).alias(
            "pieces"
        ),
        F.sum("length").alias("n_tokens"),
        F.sum("cost").alias("cost"),
    )
    n_pad_tokens = (
        F.when(F.bit_count("n_tokens") == 1, 0)
        .otherwise(capacity - F.col("n_tokens"))
        .cast("int")
    )
    ids = F.concat(F.flatten("pieces.ids"), F.array_repeat(F.lit(pad_id), n_pad_tokens))
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        F.col("pieces.length").alias("lengths"),
        "n_tokens",
        "cost",
    )
