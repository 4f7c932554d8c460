"""Remove passages that appear in an earlier document, using prefix-partitioned suffix trees over words.

The tree is sparse: it only indexes suffixes that start at the minimizers selected in ``stretches``, which every
long repeat must contain. The full tree is never built. Prefixes are extended until each one's suffixes fit in memory
(as in Mansour et al., "ERA", 2011), and each subtree is built top-down by one task. A sufficiently deep
internal node is a right-maximal repeat; extending it to the left makes it maximal.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.expressions import pushdown_barrier
from holdfast.llm.arrays import (
    run_start_mask,
    spans_to_mask,
    duplicate_run_mask,
    lengths_to_offsets,
    row_indices,
    gather_padded,
    concat_ranges,
    broadcast_row_min,
    run_offsets,
    to_binary_array,
    segment_sum,
)
from holdfast.llm.frames import Columns, apply_block_udf, with_identity, map_groups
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
from holdfast.llm.text import SPACE, Texts, is_space


class WordWindows(Windows):
    within_document = False

    def units(self, texts: Texts) -> Units:
        """Split texts into words, normalizing whitespace to exactly one space after each word."""
        words = texts.words()
        keep_mask = ~is_space(texts.data)
        normalized = texts.data.copy()
        keep_mask[words.ends], normalized[words.ends] = True, SPACE
        edges = lengths_to_offsets(words.ends - words.starts + 1)
        return Units(
            normalized[keep_mask],
            edges,
            words.hashes().astype(np.uint32),
            words.offsets[:-1],
            words.offsets[1:],
        )

    def window_at(self, content: Column, offset: Column) -> Column:
        return F.slice(F.split(content.cast("string"), " "), offset + 1, self.length)


class SuffixForest(NamedTuple):
    """Suffix trees in which node ``i`` has string depth ``depth[i]`` and covers ``leaves[first[i]:][:size[i]]``."""

    leaves: np.ndarray
    depth: np.ndarray
    first: np.ndarray
    size: np.ndarray


def build_forest(suffixes: np.ndarray, subtree_ids: np.ndarray) -> SuffixForest:
    """Build one compacted tree per run of equal ``subtree_ids``, processing all trees level by level.

    Each row of ``suffixes`` must end in a unique sentinel. A node's edge extends to the first symbol at which its
    suffixes differ, and sorting them by that symbol gives its children.
    """
    leaves = np.arange(len(suffixes))
    is_node_start = run_start_mask(subtree_ids)
    slots = leaves.copy()
    nodes = [np.empty((3, 0), np.int64)]
    while (branching := duplicate_run_mask(is_node_start)).any():
        slots = slots[branching]
        offsets = np.append(np.flatnonzero(is_node_start[branching]), len(slots))
        node = row_indices(offsets)
        rows = suffixes[leaves[slots]]
        prefix_len = (rows != rows[offsets[node]]).argmax(axis=1)
        prefix_len[offsets[:-1]] = rows.shape[1]
        depth = np.minimum.reduceat(prefix_len, offsets[:-1])
        nodes.append(np.stack([depth, slots[offsets[:-1]], np.diff(offsets)]))
        child = (node << 32) + rows[np.arange(len(rows)), depth[node]]
        order = np.argsort(child, kind="stable")
        leaves[slots], is_node_start = leaves[slots][order], run_start_mask(
            child[order]
        )
    return SuffixForest(leaves, *np.concatenate(nodes, axis=1))


def maximal_repeats(
    forest: SuffixForest, left_context: np.ndarray, doc_ids: np.ndarray, min_depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find occurrences that share a node of at least ``min_depth`` with an occurrence that has a smaller document id.

    Returns each leaf and the number of symbols to its left and right that match such an earlier occurrence.
    ``left_context`` holds the symbols preceding each suffix, nearest first and ending in a unique sentinel.
    """
    is_deep = forest.depth >= min_depth
    leaf = forest.leaves[concat_ranges(forest.first[is_deep], forest.size[is_deep])]
    group = row_indices(lengths_to_offsets(forest.size[is_deep]))
    right = forest.depth[is_deep][group]
    left = np.full(len(leaf), -1)
    active = np.arange(len(leaf))
    for n_matched, symbols in enumerate(left_context.T):
        offsets = run_offsets(group)
        docs = doc_ids[leaf[active]]
        left[active[docs > broadcast_row_min(docs, offsets)]] = n_matched
        group = (row_indices(offsets) << 32) + symbols[leaf[active]]
        order = np.argsort(group, kind="stable")
        order = order[duplicate_run_mask(run_start_mask(group[order]))]
        active, group = active[order], group[order]
    return leaf[left >= 0], left[left >= 0], right[left >= 0]


def _find_repeat_ranges(windows: WordWindows, stretches: pa.RecordBatch) -> Columns:
    words = Texts.of(stretches["content"]).words()
    minimizer_offset = stretches["lead"].to_numpy()
    symbols = words.binaries().dictionary_encode().indices.to_numpy()
    minimizer = words.offsets[:-1] + minimizer_offset
    sentinels = -1 - np.arange(len(minimizer_offset), dtype=np.int32)[:, None]
    suffixes = gather_padded(
        symbols, minimizer, words.offsets[1:] - minimizer, windows.length + 1, sentinels
    )
    left_context = gather_padded(
        symbols,
        minimizer - 1,
        minimizer_offset,
        windows.length - windows.gram + 1,
        sentinels,
        step=-1,
    )
    forest = build_forest(suffixes, stretches["prefix"].to_numpy())
    leaf, left, right = maximal_repeats(
        forest, left_context, stretches["doc"].to_numpy(), windows.gram
    )
    leaf, left, right = (
        column[left + right >= windows.length] for column in (leaf, left, right)
    )
    low = minimizer_offset[leaf] - left
    high = minimizer_offset[leaf] + right - windows.length + 1
    return [*(stretches[name].take(leaf) for name in STRETCH_KEY), low, high]


def prefix_groups(
    grams: DataFrame, gram_words: int, limit: int, scratch: ScratchDir
) -> DataFrame:
    """Assign each ``anchor`` the shortest ``prefix`` of its ``words`` that is shared by at most ``limit`` suffixes.

    ``grams`` holds ``n_suffixes`` for each anchor. Prefixes of 1, 2, 4, ... words are all counted in one pass.
    """
    lengths = sorted(
        {min(1 << power, gram_words) for power in range(gram_words.bit_length() + 1)}
    )
    candidates = [
        F.struct(
            F.lit(n).alias("n_words"),
            F.xxhash64(F.slice("words", 1, n)).alias("prefix"),
        )
        for n in lengths
    ]
    prefixes = scratch.table(
        grams.select("anchor", "n_suffixes", F.inline(F.array(*candidates)))
    )
    eligible = scratch.table(
        prefixes.groupBy("n_words", "prefix")
        .agg(F.sum("n_suffixes").alias("n_suffixes"))
        .filter((F.col("n_suffixes") <= limit) | (F.col("n_words") == gram_words))
    )
    shortest = F.min_by("prefix", "n_words").alias("prefix"), F.min("n_words").alias(
        "n_words"
    )
    return scratch.table(
        prefixes.join(eligible, ["n_words", "prefix"], "semi")
        .groupBy("anchor")
        .agg(*shortest)
    )


def _find_repeats(
    windows: WordWindows, firsts: DataFrame, limit: int, scratch: ScratchDir
) -> DataFrame:
    gram = F.slice(windows.window_at(F.col("content"), F.col("lead")), 1, windows.gram)
    grams = firsts.groupBy("anchor").agg(
        F.count("*").alias("n_suffixes"), F.first(gram).alias("words")
    )
    groups = prefix_groups(grams.filter("n_suffixes > 1"), windows.gram, limit, scratch)
    suffixes = firsts.join(groups, "anchor").select(
        "prefix", *STRETCH_KEY, "doc", "lead", "content"
    )
    return map_groups(
        suffixes, "prefix", partial(_find_repeat_ranges, windows), REPEAT_RANGES_SCHEMA
    )


def _remove_repeats(block: pa.RecordBatch) -> Columns:
    """Remove each repeated span of words with its trailing whitespace, and its leading whitespace if no word follows."""
    texts = Texts.of(block["text"])
    words = texts.words()
    start_word, end_word, spans = repeated_spans(block["repeats"], words.offsets)
    offsets = spans.offsets.to_numpy()
    row = row_indices(offsets)
    at_start = start_word == words.offsets[row]
    at_end = end_word == words.offsets[row + 1]
    low = np.where(
        at_end,
        np.where(at_start, texts.starts[row], words.ends[start_word - 1]),
        words.starts[start_word],
    )
    high = np.where(at_end, texts.ends[row], words.starts.take(end_word, mode="clip"))
    drop_mask = spans_to_mask(len(texts.data), low, high)
    drop_mask[texts.ends] = True
    deduped = to_binary_array(
        texts.data[~drop_mask],
        lengths_to_offsets(
            texts.ends - texts.starts - segment_sum(high - low, offsets)
        ),
    )
    return [
        np.diff(words.offsets),
        segment_sum(end_word - start_word, offsets),
        spans,
        deduped.view(pa.string()),
    ]


def _with_removal(docs: DataFrame, length: int, max_group: int) -> DataFrame:
    windows = WordWindows(length)
    schema = f"n_words long, n_removed long, spans {SPANS_TYPE}, kept string"
    annotated = with_repeats(
        with_identity(docs), windows, partial(_find_repeats, windows), max_group
    )
    return annotated.withColumn(
        "removal",
        apply_block_udf(_remove_repeats, schema, text="text", repeats="repeats"),
    )


def remove_repeated_passages(
    docs: DataFrame, length: int = 50, max_group: int = MAX_GROUP
) -> DataFrame:
    """Remove every word covered by a sequence of ``length`` words that also appears in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Returns ``doc_id``, ``n_words``, ``n_removed``,
    ``spans`` (the maximal removed word ranges, half-open) and ``kept``, the remaining text with its line breaks intact.

    Nothing is removed from null, empty or short texts, and repeats within a document are kept. Rows with the same id
    are not deduplicated against each other, and null ids sort last. ``max_group`` limits the number of suffixes per
    subtree and does not affect the result.
    """
    return _with_removal(docs, length, max_group).select("doc_id", "removal.*")


def strip_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Return ``docs`` with ``text`` replaced by the ``kept`` output of ``remove_repeated_passages``.

    Rows whose words are all removed are dropped. Rows that had no words, such as null texts, are left unchanged.
    """
    removals = _with_removal(docs, length, MAX_GROUP).select(
        "row", pushdown_barrier(F.col("removal")).alias("removal")
    )
    is_unchanged = F.col("removal.n_removed") == 0
    deduped_text = F.when(is_unchanged, F.col("row.text")).otherwise(
        F.col("removal.kept")
    )
    remaining = removals.filter(
        is_unchanged | (F.col("removal.n_removed") < F.col("removal.n_words"))
    )
    return remaining.select(
        F.col("row").withField("text", deduped_text).alias("row")
    ).select("row.*")
