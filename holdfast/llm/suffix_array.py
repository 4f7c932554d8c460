"""Deduplicate byte substrings using suffix arrays built by bucket-pointer refinement.

The algorithm follows Schürmann and Stoye, "An incomplex algorithm for fast suffix array construction" (2007).
``stretches`` groups all suffixes that could share a long prefix into the same batch.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import (
    run_start_mask,
    spans_to_mask,
    sliding_int64,
    from_binary_array,
    duplicate_run_mask,
    lengths_to_offsets,
    row_indices,
    broadcast_row_min,
    run_offsets,
    to_binary_array,
    segment_sum,
)
from holdfast.llm.frames import (
    IDENTITY_COLUMNS,
    Columns,
    with_identity,
    map_blocks,
    map_groups,
)
from holdfast.llm.scratch import ScratchDir
from holdfast.llm.stretches import (
    REPEAT_RANGES_SCHEMA,
    MAX_GROUP,
    SPANS_TYPE,
    STRETCH_KEY,
    Units,
    Windows,
    repeated_spans,
    with_repeats,
)
from holdfast.llm.text import Texts

GRAM_BYTES = 8
WAVE_SUFFIXES = 1 << 14


class ByteWindows(Windows):
    within_document = True

    def units(self, texts: Texts) -> Units:
        edges = np.arange(len(texts.data) + 1, dtype=np.int32)
        return Units(
            texts.data, edges, texts.data.astype(np.uint32), texts.starts, texts.ends
        )

    def window_at(self, content: Column, offset: Column) -> Column:
        return F.substring(content, offset + 1, self.length)


def suffix_array(
    data: np.ndarray, depth: int, batch_size: int = WAVE_SUFFIXES
) -> np.ndarray:
    """Return the positions of ``data``, sorted by at least the first ``depth`` bytes of their suffixes.

    Suffixes are first bucketed by their leading eight bytes, and each points to the start of its bucket.
    A bucket with a common prefix of ``h`` bytes is sorted by the pointers of the suffixes ``h`` bytes further on.
    This repeats on the resulting buckets until each holds one suffix or reaches ``depth``. Pointers are updated
    immediately, so a later bucket that refers to a refined one gains its full depth in one step. For efficient
    vectorization, adjacent buckets are refined together in batches of about ``batch_size`` suffixes.
    """
    size = len(data)
    grams = sliding_int64(data, ">u8")[:size].astype(np.uint64)
    order = np.argsort(grams)
    is_bucket_start = run_start_mask(grams[order])
    # Pointers decrease past the end of the data, so a suffix sorts before any longer suffix it is a prefix of.
    pointer = size - 1 - np.arange(size + depth + GRAM_BYTES, dtype=np.int32)
    pointer[order] = np.maximum.accumulate(
        np.where(is_bucket_start, np.arange(size), 0)
    )
    sorted_depth = np.full(len(pointer), GRAM_BYTES, np.int32)

    unsorted = np.flatnonzero(duplicate_run_mask(is_bucket_start))
    for low, high in pairwise(run_offsets(pointer[order[unsorted]] // batch_size)):
        slots = unsorted[low:high]
        suffixes = order[slots]
        buckets = pointer[suffixes].astype(np.int64)
        prefix_len = sorted_depth[suffixes]
        while len(slots):
            shifted = suffixes + prefix_len
            keys = (buckets << 32) + pointer[shifted]
            by_key = np.argsort(keys, kind="stable")
            suffixes = suffixes[by_key]
            prefix_len = np.minimum(prefix_len + sorted_depth[shifted], depth)[by_key]
            is_bucket_start = run_start_mask(keys[by_key])
            buckets = np.maximum.accumulate(slots * is_bucket_start)
            order[slots], pointer[suffixes], sorted_depth[suffixes] = (
                suffixes,
                buckets,
                prefix_len,
            )
            pending = np.flatnonzero(
                duplicate_run_mask(is_bucket_start) & (prefix_len < depth)
            )
            slots = slots[pending]
            suffixes = suffixes[pending]
            buckets = buckets[pending]
            prefix_len = prefix_len[pending]
    return order


def _equal_windows(data: np.ndarray, positions: np.ndarray, length: int) -> np.ndarray:
    """Return the offsets that split sorted suffixes into runs sharing their first ``length`` bytes."""
    is_run_start = np.ones(len(positions), bool)
    for low in range(0, len(positions), WAVE_SUFFIXES):
        rows = sliding_window_view(data, length)[
            positions[low : low + WAVE_SUFFIXES + 1]
        ]
        is_run_start[low + 1 : low + len(rows)] = (rows[1:] != rows[:-1]).any(axis=1)
    return np.append(np.flatnonzero(is_run_start), len(positions))


def _find_repeat_ranges(stretches: pa.RecordBatch, length: int) -> Columns:
    """Return the ranges of windows that also occur earlier, found by comparing neighbours in the suffix array."""
    candidates = stretches.filter(
        duplicate_run_mask(run_start_mask(stretches["anchor"].to_numpy()))
    )
    candidates = candidates.sort_by(
        [(name, "ascending") for name in (*IDENTITY_COLUMNS, "start")]
    )
    data, offsets = from_binary_array(candidates["content"])
    order = suffix_array(data, length)
    windows = order[
        spans_to_mask(len(data), offsets[:-1], offsets[1:] - length + 1)[order]
    ]
    repeats = np.sort(
        windows[
            windows > broadcast_row_min(windows, _equal_windows(data, windows, length))
        ]
    )
    row = row_indices(offsets)[repeats]
    runs = run_offsets(row, repeats - np.arange(len(repeats)))
    row = row[runs[:-1]]
    low = repeats[runs[:-1]] - offsets[row]
    return [
        *(candidates[name].take(row) for name in STRETCH_KEY),
        low,
        low + np.diff(runs),
    ]


def _remove_repeats(block: pa.RecordBatch) -> Columns:
    data, offsets = from_binary_array(block["text"])
    starts, ends, spans = repeated_spans(block["repeats"], offsets)
    n_bytes = np.diff(offsets)
    n_removed = segment_sum(ends - starts, spans.offsets.to_numpy())
    deduped = to_binary_array(
        data[~spans_to_mask(len(data), starts, ends)],
        lengths_to_offsets(n_bytes - n_removed),
    )
    return [n_bytes, n_removed, spans, deduped]


def remove_repeated_bytes(
    docs: DataFrame, length: int = 100, max_group: int = MAX_GROUP
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or at a smaller offset in the same one. Matches may overlap but
    never cross a text boundary. Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` (the maximal removed
    ranges, half-open) and ``kept``, which is binary because a span may end inside a multi-byte character.

    Nothing is removed from null, empty or short texts. Identical rows count as one document and each gets its result.
    Different texts with the same id are ordered by hash, and null ids sort last. ``max_group`` limits the number of
    stretches that must be processed in the same task and does not affect the result.
    """

    def find_repeats(
        first_occurrences: DataFrame, _limit: int, _scratch: ScratchDir
    ) -> DataFrame:
        stretches = first_occurrences.select(
            *STRETCH_KEY, *IDENTITY_COLUMNS, "start", "content"
        )
        return map_groups(
            stretches,
            "anchor",
            lambda batch: _find_repeat_ranges(batch, length),
            REPEAT_RANGES_SCHEMA,
        )

    annotated = with_repeats(
        with_identity(docs), ByteWindows(length), find_repeats, max_group
    ).select("doc_id", "text", "repeats")
    return map_blocks(
        annotated,
        _remove_repeats,
        f"n_bytes long, n_removed long, spans {SPANS_TYPE}, kept binary",
        ["doc_id"],
    )
