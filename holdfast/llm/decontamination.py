"""Detect benchmark contamination in training text, including edited copies, using seeded local alignment.

Every trigram of an item is a seed regardless of frequency, because a leak inflates the frequency of the trigrams it
preserves. Passages containing a seed are joined to the item and aligned with word-level Smith-Waterman, ignoring
case and punctuation. The benchmark stays distributed and can be any size: only its Bloom filter is sent to tasks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.schemas import require_columns
from holdfast.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    row_indices,
    gather_padded,
    concat_ranges,
    run_offsets,
    to_list_array,
)
from holdfast.llm.frames import IDENTITY_COLUMNS, Columns, with_identity, map_blocks
from holdfast.llm.scratch import ScratchDir
from holdfast.llm.sieve import probe_bloom_filter, build_bloom_filter
from holdfast.llm.text import Texts, ngrams
from holdfast.session import broadcast_if_small

SEED_WORDS = 3
MATCH, MISMATCH, GAP = 2, -1, -1
# Passages overlap by half, so any span of STRIDE words fits within one. Long items are split into overlapping parts.
STRIDE, PART_WORDS, PART_STEP = 96, 72, 40
_ALIGNMENT_BLOCK_WORDS = 1 << 17
_PARTS_PER_SALT = 64


@dataclass(frozen=True)
class MatchThresholds:
    """Minimum alignment score for a match, measured in matching words, where two edits cancel one match.

    The score must reach ``share`` of the item's word count, capped at ``ample_words``. Matches shorter than
    ``least_words`` can occur by chance, so items below that length must match in full.
    """

    share: float = 0.5
    least_words: int = 8
    ample_words: int = 13


def smith_waterman(
    items: np.ndarray, passages: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best local alignment score for each pair of rows, and its earliest end position in the passage.

    All pairs are processed together, one item word at a time, so gaps along the passage reduce to a cumulative max.
    """
    passages = np.ascontiguousarray(passages.T)
    gap_penalties = GAP * np.arange(len(passages), dtype=np.int16)[:, None]
    dp_row = np.zeros((len(passages) + 1, len(items)), np.int16)
    best_scores = np.zeros(passages.shape, np.int16)
    for words in items.T:
        diagonal_scores = (
            dp_row[:-1] + MISMATCH + (passages == words) * np.int16(MATCH - MISMATCH)
        )
        partial_scores = np.maximum(diagonal_scores, dp_row[1:] + GAP).clip(0)
        dp_row[1:] = (
            np.maximum.accumulate(partial_scores - gap_penalties, axis=0)
            + gap_penalties
        )
        np.maximum(best_scores, dp_row[1:], out=best_scores)
    return best_scores.max(axis=0), best_scores.argmax(axis=0)


def _tokenize_block(block: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Return 32-bit word hashes and their offsets, then trigram hashes, their start positions and their offsets."""
    terms = Texts.caseless(block["text"]).terms()
    hashes = terms.hashes()
    return (
        (hashes >> 33).astype(np.int32),
        terms.offsets,
        *ngrams(hashes, terms.offsets, SEED_WORDS),
    )


def _split_benchmark_items(benchmark: DataFrame) -> DataFrame:
    def tokenize_items(block: pa.RecordBatch) -> Columns:
        words, offsets, trigrams, _, trigram_offsets = _tokenize_block(block)
        return [
            to_list_array(words, offsets),
            to_list_array(trigrams.view(np.int64), trigram_offsets),
        ]

    require_columns(benchmark, ("item_id", "text"), "benchmark")
    items = benchmark.select(
        "item_id", F.make_valid_utf8(F.col("text").cast("string")).alias("text")
    ).distinct()
    max_offset = F.greatest(F.size("words") - PART_WORDS, F.lit(0))
    part_start = F.least(F.col("step") * PART_STEP, max_offset) + 1
    return (
        map_blocks(
            items, tokenize_items, "words array<int>, grams array<long>", ["item_id"]
        )
        .filter(F.size("grams") > 0)
        .withColumn(
            "step",
            F.explode(F.sequence(F.lit(0), F.ceil(max_offset / PART_STEP).cast("int"))),
        )
        .select(
            F.monotonically_increasing_id().alias("part"),
            "item_id",
            F.slice("words", part_start, PART_WORDS).alias("item"),
            F.slice("grams", part_start, PART_WORDS - SEED_WORDS + 1).alias("grams"),
        )
    )


def _extract_passages(sieve: np.ndarray, block: pa.RecordBatch) -> Columns:
    """Return the passages with trigrams that pass the Bloom filter ``sieve``, along with those trigrams."""
    words, offsets, trigrams, trigram_starts, trigram_offsets = _tokenize_block(block)
    hits = probe_bloom_filter(sieve, trigrams)
    row_ids = row_indices(trigram_offsets)[hits]
    window_ids = (trigram_starts[hits] - offsets[row_ids]) // STRIDE
    max_window_ids = np.maximum((np.diff(offsets)[row_ids] - 1) // STRIDE - 1, 0)
    starts = np.concatenate(
        [
            offsets[row_ids] + STRIDE * np.clip(ids, 0, max_window_ids)
            for ids in (window_ids - 1, window_ids)
        ]
    )
    row_ids, trigrams = np.tile(row_ids, 2), np.tile(trigrams[hits].view(np.int64), 2)
    order = np.lexsort((trigrams, starts))
    order = order[run_offsets(starts[order], trigrams[order])[:-1]]
    passage_offsets = run_offsets(starts[order])
    row_ids, starts = (
        row_ids[order[passage_offsets[:-1]]],
        starts[order[passage_offsets[:-1]]],
    )
    lengths = np.minimum(offsets[row_ids + 1] - starts, 2 * STRIDE)
    return [
        *(block[name].take(row_ids) for name in IDENTITY_COLUMNS),
        starts - offsets[row_ids],
        to_list_array(
            words[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        ),
        to_list_array(trigrams[order], passage_offsets),
    ]


def _find_candidate_pairs(passages: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the distinct (``passage``, ``part``) pairs that share a trigram.

    Hot trigrams are salted into buckets of about ``_PARTS_PER_SALT`` parts, and passages are replicated per salt.
    The join's input size then reflects its cost, so Spark's adaptive skew join can split any remaining hot partitions.
    """
    hot_keys = seeds.groupBy("gram").agg(
        F.ceil(F.count("*") / _PARTS_PER_SALT).alias("lanes")
    )
    hot_keys = broadcast_if_small(hot_keys.filter(F.col("lanes") > 1))
    n_salts = F.coalesce("lanes", F.lit(1))
    seeds = seeds.join(hot_keys, "gram", "left").select(
        "part", "gram", F.pmod(F.xxhash64("part"), n_salts).alias("lane")
    )
    hits = passages.select("passage", F.explode("grams").alias("gram")).join(
        hot_keys, "gram", "left"
    )
    hits = hits.select(
        "passage", "gram", F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("lane")
    )
    return hits.join(seeds, ["gram", "lane"]).select("passage", "part").distinct()


def _align_pairs(pairs: pa.RecordBatch) -> Columns:
    padded_inputs = []
    for name, fill_value in (("item", -1), ("words", -2)):
        words, offsets = from_list_array(pairs[name])
        padded_inputs.append(
            gather_padded(
                words,
                offsets[:-1],
                np.diff(offsets),
                np.diff(offsets).max(),
                fill_value,
            )
        )
    return smith_waterman(*padded_inputs)


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, thresholds: MatchThresholds
) -> DataFrame:
    """Return the best alignment meeting ``thresholds`` per document and item. ``docs`` comes from ``with_identity``."""
    texts = docs.select(*IDENTITY_COLUMNS, F.make_valid_utf8("text").alias("text"))
    with ScratchDir(docs.sparkSession) as scratch:
        parts = scratch.table(_split_benchmark_items(benchmark))
        seeds = scratch.table(
            parts.select("part", F.explode(F.array_distinct("grams")).alias("gram"))
        )
        schema = (
            "doc long, digest long, start long, words array<int>, grams array<long>"
        )
        passages = map_blocks(
            texts,
            partial(_extract_passages, build_bloom_filter(seeds.select("gram"))),
            schema,
        )
        passages = scratch.table(
            passages.withColumn("passage", F.monotonically_increasing_id())
        )
        pairs = (
            _find_candidate_pairs(passages, seeds)
            .join(parts, "part")
            .join(passages, "passage")
        )
        pairs = pairs.select(
            *IDENTITY_COLUMNS,
            "item_id",
            "start",
            F.size("item").alias("size"),
            "item",
            "words",
        )
        alignments = map_blocks(
            pairs,
            _align_pairs,
            "points int, end int",
            pairs.columns[:-2],
            _ALIGNMENT_BLOCK_WORDS,
            by="words",
        )
        matched_words = F.col("points") / MATCH
        part_size = F.col("size")
        required_words = F.greatest(
            part_size * thresholds.share,
            F.least(part_size, F.lit(thresholds.least_words)),
        )
        match_struct = F.struct(
            (matched_words / part_size).alias("score"),
            (F.col("start") + F.col("end") + 1).alias("end_word"),
        )
        return scratch.result(
            alignments.filter(
                matched_words >= F.least(required_words, F.lit(thresholds.ample_words))
            )
            .groupBy(*IDENTITY_COLUMNS, "item_id")
            .agg(F.max(match_struct).alias("found"))
            .select(*IDENTITY_COLUMNS, "item_id", "found.*")
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """Align each document with its candidate items from ``benchmark``, a table of ``item_id`` and ``text``.

    Returns ``doc_id``, ``contaminated``, ``n_items``, and the best match's ``item_id``, ``score`` (1 for a full
    copy, 0 for no match) and ``end_word`` (the 1-based position of its last word in the document). Any copy that
    preserves three consecutive words of an item is guaranteed to be aligned, regardless of the other documents.

    Null or empty text is never contaminated, and items shorter than three words never match. Identical items are
    deduplicated, and ties go to the lowest ``item_id``. Each row is evaluated on its own text, regardless of its id.
    """
    keyed_docs = with_identity(docs)
    best_match = F.min(
        F.struct((-F.col("score")).alias("rank"), "item_id", "score", "end_word")
    ).alias("best")
    matches = (
        _find_matches(keyed_docs, benchmark, thresholds)
        .groupBy(IDENTITY_COLUMNS)
        .agg(F.count("*").alias("n_items"), best_match)
    )
    return keyed_docs.join(matches, IDENTITY_COLUMNS, "left").select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        "best.item_id",
        F.zeroifnull("best.score").alias("score"),
        "best.end_word",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag as contaminated."""
    keyed_docs = with_identity(docs)
    return keyed_docs.join(
        _find_matches(keyed_docs, benchmark, thresholds), IDENTITY_COLUMNS, "anti"
    ).select("row.*")
