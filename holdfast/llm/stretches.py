"""Find every text window that occurred earlier in the corpus, without shuffling one row per position.

Each window has a *minimizer*: its n-gram with the smallest hash, taking the leftmost on ties. The minimizer
depends only on the window's content, so equal windows select equal n-grams. Consecutive windows usually share
a minimizer, and those that do form a *stretch*, whose *anchor* is the hash of that n-gram. It follows that:

* a stretch whose anchor is unique in the corpus contains no repeated window and is never shuffled;
* only the first of several identical stretches needs indexing, as all windows of the others are repeats;
* the remaining stretches can be indexed per anchor with a suffix array or suffix tree.

A skewed anchor with too many distinct stretches for one task, such as a common line in many different contexts,
is split: each of its windows becomes its own stretch, so the second rule handles all of them.
Stretches are treated as identical if two independent 64-bit hashes match. Nothing is sampled or capped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.errors import SettingsError
from holdfast.llm.arrays import (
    distinct_by_row,
    from_list_array,
    hash_spans,
    hash_windows,
    merge_spans,
    row_indices,
    run_offsets,
    to_list_array,
)
from holdfast.llm.frames import IDENTITY_COLUMNS, Columns, group_size_limit, map_blocks
from holdfast.llm.scratch import ScratchDir
from holdfast.llm.text import Texts
from holdfast.session import broadcast_if_small

STRETCH_KEY = ["anchor", "print"]
# Output of a ``RepeatFinder``: the windows of a stretch in the range [low, high) also occur earlier.
REPEAT_RANGES_SCHEMA = "anchor long, print long, low int, high int"
SPANS_TYPE = "array<struct<start: long, end: long>>"
MIN_GROUP, MAX_GROUP = 256, 8192
_MINIMIZER_BLOCK_SIZE = 1 << 15
_CANDIDATES_SCHEMA = "doc long, digest long, anchor long, print long, starts array<int>, n_windows int, lead int, content binary"

RepeatFinder = Callable[[DataFrame, int, ScratchDir], DataFrame]


class Units(NamedTuple):
    """Texts split into bytes or words. Unit ``i`` is ``data[edges[i]:edges[i + 1]]`` and has the hash ``values[i]``."""

    data: np.ndarray
    edges: np.ndarray
    values: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


@dataclass(frozen=True)
class Windows:
    """Sliding windows of ``length`` units. Subclasses define the unit and whether repeats within a document count."""

    length: int
    within_document: ClassVar[bool]

    @property
    def gram(self) -> int:
        """Minimizer length: long enough to make chance matches rare, short enough for many windows to share one."""
        return max(self.length // 3, 1)

    def units(self, texts: Texts) -> Units:
        raise NotImplementedError

    def window_at(self, content: Column, offset: Column) -> Column:
        raise NotImplementedError


class _Stretches(NamedTuple):
    row: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    leader: np.ndarray
    anchor: np.ndarray


def _minimizer_positions(values: np.ndarray, windows: Windows) -> np.ndarray:
    """Return the position of each window's minimizer, using a sliding minimum whose width doubles at each step."""
    hashes = hash_windows(values, windows.gram)
    minima = ((hashes ^ (hashes >> 15)) * 0x85EBCA6B).astype(
        np.int64
    ) << 31 | np.arange(len(hashes))
    width = 1
    n_grams = windows.length - windows.gram + 1
    while width < n_grams:
        step = min(width, n_grams - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return minima & 0x7FFFFFFF


def _split_into_stretches(units: Units, windows: Windows) -> _Stretches:
    """Compute minimizers over the whole block, then clip each stretch to the text that contains its minimizer."""
    n_windows = max(len(units.values) - windows.length + 1, 0)
    runs = [np.empty((2, 0), np.int64)]
    for offset in range(0, n_windows, _MINIMIZER_BLOCK_SIZE):
        minimizers = _minimizer_positions(
            units.values[offset : offset + _MINIMIZER_BLOCK_SIZE + windows.length - 1],
            windows,
        )
        starts = run_offsets(minimizers)[:-1]
        runs.append(np.stack([starts, minimizers[starts]]) + offset)
    runs = np.concatenate(runs, axis=1)
    start, minimizer = runs[:, run_offsets(runs[1])[:-1]]
    row = np.searchsorted(units.starts, minimizer, "right") - 1
    end = np.minimum(
        np.append(start, n_windows)[1:], units.ends[row] - windows.length + 1
    )
    start = np.maximum(start, units.starts[row])
    row, start, end, minimizer = (
        column[start < end] for column in (row, start, end, minimizer)
    )
    anchor = hash_spans(
        units.data, units.edges[minimizer], units.edges[minimizer + windows.gram]
    )
    return _Stretches(row, start, end - start, minimizer, anchor)


def _extract_anchors(windows: Windows, block: pa.RecordBatch) -> Columns:
    """List each document's distinct anchors. If ``within_document`` is set, repeated anchors are listed twice."""
    stretches = _split_into_stretches(windows.units(Texts.of(block["text"])), windows)
    anchors, counts, offsets = distinct_by_row(
        stretches.anchor, np.searchsorted(stretches.row, np.arange(len(block) + 1))
    )
    indices = np.repeat(
        np.arange(len(anchors)), np.minimum(counts, 1 + windows.within_document)
    )
    return [
        to_list_array(
            anchors[indices].view(np.int64), np.searchsorted(indices, offsets)
        )
    ]


def _extract_candidates(windows: Windows, block: pa.RecordBatch) -> Columns:
    """Return the stretches that have a recurring anchor, with one row per document and distinct stretch."""
    units = windows.units(Texts.of(block["text"]))
    stretches = _split_into_stretches(units, windows)
    is_recurring = np.isin(
        stretches.anchor.view(np.int64), from_list_array(block["anchors"])[0]
    )
    row, start, n_windows, minimizer, anchor = (
        column[is_recurring] for column in stretches
    )
    byte_starts = units.edges[start]
    byte_ends = units.edges[start + n_windows + windows.length - 1]
    fingerprints = hash_spans(units.data, byte_starts, byte_ends)
    order = np.lexsort((fingerprints, row))
    offsets = run_offsets(row[order], fingerprints[order])
    first_idx = order[offsets[:-1]]
    raw = units.data.tobytes()
    return [
        *(block[name].take(row[first_idx]) for name in IDENTITY_COLUMNS),
        anchor[first_idx],
        fingerprints[first_idx],
        to_list_array((start - units.starts[row])[order], offsets),
        n_windows[first_idx],
        (minimizer - start)[first_idx],
        [
            raw[a:b]
            for a, b in zip(
                byte_starts[first_idx].tolist(),
                byte_ends[first_idx].tolist(),
                strict=True,
            )
        ],
    ]


def _find_recurring_anchors(
    texts: DataFrame, windows: Windows, scratch: ScratchDir
) -> DataFrame:
    """Return each document's recurring ``anchors``. The full anchor table is large, so it is deleted as early as possible."""
    with ScratchDir(texts.sparkSession) as tmp:
        doc_anchors = tmp.table(
            map_blocks(
                texts,
                partial(_extract_anchors, windows),
                "anchors array<long>",
                IDENTITY_COLUMNS,
            )
        )
        anchors = doc_anchors.select(
            *IDENTITY_COLUMNS, F.explode("anchors").alias("anchor")
        )
        # Materialize before the join, so that both sides are plain shuffles and a skewed anchor can be split.
        recurring = tmp.table(
            anchors.groupBy("anchor").count().filter("count > 1").select("anchor")
        )
        by_document = anchors.join(recurring, "anchor", "semi").groupBy(
            IDENTITY_COLUMNS
        )
        return scratch.table(by_document.agg(F.collect_set("anchor").alias("anchors")))


def _find_candidate_stretches(
    docs: DataFrame, windows: Windows, scratch: ScratchDir
) -> DataFrame:
    texts = docs.select(*IDENTITY_COLUMNS, "text")
    with_anchors = texts.join(
        _find_recurring_anchors(texts, windows, scratch), IDENTITY_COLUMNS
    )
    return scratch.table(
        map_blocks(
            with_anchors, partial(_extract_candidates, windows), _CANDIDATES_SCHEMA
        )
    )


def _split_skewed_groups(
    stretches: DataFrame, windows: Windows, limit: int
) -> DataFrame:
    skewed_anchors = (
        stretches.select(STRETCH_KEY)
        .distinct()
        .groupBy("anchor")
        .count()
        .filter(F.col("count") > limit)
    )
    flagged = stretches.join(broadcast_if_small(skewed_anchors), "anchor", "left")
    offsets = F.when(
        F.col("count").isNotNull(), F.sequence(F.lit(0), F.col("n_windows") - 1)
    )
    window = windows.window_at(F.col("content"), F.col("offset"))
    is_unsplit = F.col("offset").isNull()
    split_columns = {
        "anchor": F.xxhash64(window),
        "print": F.xxhash64("anchor", window),
        "n_windows": 1,
        "content": None,
    }
    return (
        flagged.withColumn("offset", F.explode_outer(offsets))
        .withColumns(
            {
                name: F.when(is_unsplit, F.col(name)).otherwise(value)
                for name, value in split_columns.items()
            }
        )
        .withColumn("offset", F.zeroifnull("offset"))
    )


def with_repeats(
    docs: DataFrame,
    windows: Windows,
    find_repeats: RepeatFinder,
    max_group: int = MAX_GROUP,
) -> DataFrame:
    """Add a ``repeats`` column to documents returned by ``with_identity``. Decode it with ``repeated_spans``.

    ``find_repeats`` receives the first occurrence of each distinct stretch and the size limit of an anchor group,
    which is at most ``max_group``. It returns ``REPEAT_RANGES_SCHEMA`` rows. ``max_group`` does not affect the result.
    """
    if windows.length < 1:
        raise SettingsError("a repeat must be at least one byte or word long")
    with ScratchDir(docs.sparkSession) as scratch:
        candidates = _find_candidate_stretches(docs, windows, scratch)
        limit = group_size_limit(candidates, MIN_GROUP, max_group)
        occurrences = _split_skewed_groups(candidates, windows, limit)
        start = (F.col("starts")[0] + F.col("offset")).alias("start")
        first_occurrences = scratch.table(
            occurrences.groupBy(STRETCH_KEY)
            .agg(
                F.min(
                    F.struct(*IDENTITY_COLUMNS, start, "n_windows", "lead", "content")
                ).alias("first"),
                F.sum(F.size("starts")).alias("n_copies"),
            )
            .select(*STRETCH_KEY, "n_copies", "first.*")
        )
        location = (
            F.struct(*IDENTITY_COLUMNS, "start")
            if windows.within_document
            else F.col("doc")
        )
        duplicate_ranges = first_occurrences.filter("n_copies > 1").select(
            *STRETCH_KEY,
            F.lit(0).alias("low"),
            F.col("n_windows").alias("high"),
            location.alias("original"),
        )
        matched_ranges = scratch.table(
            find_repeats(
                first_occurrences.filter("content IS NOT NULL"), limit, scratch
            )
        )
        span_start = F.col("start") + F.col("low")
        span_end = F.col("start") + F.col("high") + (windows.length - 1)
        repeats = scratch.result(
            occurrences.join(
                duplicate_ranges.unionByName(matched_ranges, allowMissingColumns=True),
                STRETCH_KEY,
            )
            .withColumn("start", F.explode("starts"))
            .withColumn("start", F.col("start") + F.col("offset"))
            .filter(~location.eqNullSafe(F.col("original")))
            .groupBy(IDENTITY_COLUMNS)
            .agg(
                F.collect_set(
                    F.shiftleft(span_start.cast("long"), 32) + span_end
                ).alias("repeats")
            )
        )
    return docs.join(repeats, IDENTITY_COLUMNS, "left")


def repeated_spans(
    repeats: pa.ListArray, text_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
    """Return the maximal repeated spans as start and end unit offsets in the block, and as ``SPANS_TYPE`` per text."""
    packed, offsets = from_list_array(repeats)
    row_prefix = row_indices(offsets) << 32
    starts, ends = merge_spans(
        row_prefix | packed >> 32, row_prefix | packed & 0xFFFFFFFF
    )
    row = starts >> 32
    starts = starts & 0xFFFFFFFF
    ends = ends & 0xFFFFFFFF
    pairs = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    spans = to_list_array(pairs, np.searchsorted(row, np.arange(len(offsets))))
    return starts + text_starts[row], ends + text_starts[row], spans
