"""Classify lines as content or boilerplate, and keep the documents that are mostly content.

A linear-chain conditional random field (CRF) labels a document's lines jointly, so neighboring lines provide context
for short, ambiguous ones. It uses structural features rather than vocabulary, so it is language-independent.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import (
    run_start_mask,
    spans_to_mask,
    hash_spans,
    duplicate_run_mask,
    mix64,
    lengths_to_offsets,
    row_indices,
    concat_ranges,
    to_list_array,
    segment_sum,
)
from holdfast.llm.crf import fit_crf, viterbi
from holdfast.llm.frames import (
    Columns,
    balanced_sample,
    apply_block_udf,
    select_core_columns,
    map_blocks,
)
from holdfast.llm.learning import Weights
from holdfast.llm.text import NEWLINE, Texts, between, is_space, ngrams

CONTENT, BOILERPLATE = 0, 1
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 20
REPEAT_WORDS = 8
MAX_REPEAT_PERCENT = 30
N_FEATURES = 14
RUN_LINES, CHAIN_LINES = 8, 16
_QUALITY_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "kept boolean, content_share double, n_lines long, boilerplate_lines array<int>"
)


class Lines(NamedTuple):
    """Statistics and features for a block's non-blank lines, grouped into texts by ``offsets``.

    ``number`` is the zero-based line number within the text, counting blank lines.
    """

    offsets: np.ndarray
    number: np.ndarray
    n_words: np.ndarray
    n_chars: np.ndarray
    n_symbols: np.ndarray
    is_duplicate: np.ndarray
    n_repeat_words: np.ndarray
    features: np.ndarray


def _argsort_within_texts(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return stable sort indices that group equal hashes from the same text, and a mask of each group's start."""
    keys = hashes + mix64(row_indices(offsets).astype(np.uint64))
    order = np.argsort(keys, kind="stable")
    return order, run_start_mask(keys[order])


def extract_line_features(column: pa.Array) -> Lines:
    texts = Texts.of(column)
    data, words = texts.data, texts.words()
    line_bounds = np.append(0, np.flatnonzero(data == NEWLINE) + 1)
    word_offsets = np.searchsorted(words.starts, line_bounds)
    text_line_offsets = np.searchsorted(line_bounds, texts.offsets)
    nonblank = np.flatnonzero(np.diff(word_offsets))
    offsets = np.searchsorted(nonblank, text_line_offsets)
    n_words = np.diff(word_offsets)[nonblank]

    def count_per_line(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), line_bounds))[nonblank]

    order, is_first = _argsort_within_texts(
        hash_spans(data, line_bounds[nonblank], line_bounds[nonblank + 1]), offsets
    )
    is_duplicate = np.zeros(len(nonblank), bool)
    is_duplicate[order[~is_first]] = True

    hashes = words.hashes()
    ngram_hashes, ngram_starts, ngram_offsets = ngrams(
        hashes, words.offsets, REPEAT_WORDS
    )
    order, is_first = _argsort_within_texts(ngram_hashes, ngram_offsets)
    repeat_starts = ngram_starts[order[duplicate_run_mask(is_first)]]
    n_repeat_words = segment_sum(
        spans_to_mask(len(hashes), repeat_starts, repeat_starts + REPEAT_WORDS),
        word_offsets,
    )[nonblank]
    is_local_repeat = np.zeros(len(hashes), bool)
    for lag in (1, 2):
        word_indices = concat_ranges(
            word_offsets[nonblank] + lag, np.maximum(n_words - lag, 0)
        )
        is_local_repeat[word_indices] |= (
            hashes[word_indices] == hashes[word_indices - lag]
        )

    spaces = is_space(data)
    digits = between(data, "0", "9")
    letters = between(data | 0x20, "a", "z") | (data >= 0x80)
    n_chars = np.maximum(
        np.diff(line_bounds)[nonblank] - count_per_line(spaces | (data >> 6 == 2)), 1
    )
    n_symbols = count_per_line(np.isin(np.arange(256), list(SYMBOLS))[data])
    last_byte = data[words.ends[word_offsets[nonblank + 1] - 1]]
    first_byte = data[words.starts[word_offsets[nonblank]]]
    ratios = [
        n_symbols / n_chars,
        count_per_line(between(data, "A", "Z")) / n_chars,
        count_per_line(digits) / n_chars,
        count_per_line(~(spaces | digits | letters)) / n_chars,
        segment_sum(~letters[words.ends - 1], word_offsets)[nonblank] / n_words,
        segment_sum(~letters[words.starts], word_offsets)[nonblank] / n_words,
        segment_sum(is_local_repeat, word_offsets)[nonblank] / n_words,
        n_repeat_words / n_words,
    ]
    # Down-weight ratios on short lines, where they are noisy.
    length_weight = n_words / (n_words + 3)
    features = [
        np.ones(len(nonblank)),
        length_weight,
        length_weight * np.minimum(n_chars / n_words, 20) / 10,
        np.isin(last_byte, list(b".?")),
        between(first_byte, "a", "z"),
        is_duplicate,
        *(length_weight * ratio for ratio in ratios),
    ]
    line_numbers = nonblank - text_line_offsets[row_indices(offsets)]
    return Lines(
        offsets,
        line_numbers,
        n_words,
        n_chars,
        n_symbols,
        is_duplicate,
        n_repeat_words,
        np.column_stack(features),
    )


def _extract_training_chains(block: pa.RecordBatch) -> Columns:
    lines = extract_line_features(block["text"])
    line_counts = np.diff(lines.offsets)
    run_lengths = np.minimum(line_counts, RUN_LINES)
    line_indices = concat_ranges(
        lines.offsets[:-1] + block["draw"].to_numpy() % (line_counts - run_lengths + 1),
        run_lengths,
    )
    return [
        to_list_array(
            lines.features[line_indices].ravel(),
            lengths_to_offsets(run_lengths * N_FEATURES),
        )
    ]


def fit_line_labeller(
    docs: DataFrame, labels: DataFrame, max_examples: int = 4000
) -> Weights:
    """Train on at most ``max_examples`` texts whose ``quality`` in ``labels`` is 1 (content) or 0 (boilerplate).

    A labeled text may be a document or a single line. Each contributes up to ``RUN_LINES`` consecutive lines, starting
    at a position determined by its hash. These runs are concatenated in pseudorandom order, so the training chains
    include transitions both within and between labels. Rows that share an id produce one example. Other label values
    and nulls are ignored. Unless both classes are present, the model labels every line as content.
    """
    valid_labels = labels.filter(F.col("quality").isin(0, 1)).select(
        "doc_id", (1 - F.col("quality")).alias("label")
    )
    sampled_labels = F.broadcast(
        balanced_sample(valid_labels.dropna(), "label", max_examples)
    )
    texts = (
        select_core_columns(docs)
        .join(sampled_labels, "doc_id")
        .withColumn("draw", F.xxhash64("doc_id", "text"))
    )
    runs = map_blocks(
        texts,
        _extract_training_chains,
        "features array<double>",
        ["doc_id", "label", "draw"],
    )
    first_run = F.min(F.struct("draw", "label", "features")).alias("run")
    examples = sorted(
        row.run
        for row in runs.filter("size(features) > 0")
        .groupBy(sampled_labels.columns)
        .agg(first_run)
        .collect()
    )
    if len({example.label for example in examples}) < 2:
        return {"emission": np.zeros((N_FEATURES, 2)), "transition": np.zeros((2, 2))}
    features = np.concatenate([example.features for example in examples]).reshape(
        -1, N_FEATURES
    )
    line_labels = np.concatenate(
        [[int(e.label)] * (len(e.features) // N_FEATURES) for e in examples]
    )
    chains = np.resize(
        np.arange(len(features)), (-(-len(features) // CHAIN_LINES), CHAIN_LINES)
    ).T
    return fit_crf(features[chains], line_labels[chains], n_labels=2)


def _score_block(model: Weights, min_content: float, block: pa.RecordBatch) -> Columns:
    lines = extract_line_features(block["text"])
    is_content = (
        viterbi(lines.features @ model["emission"], model["transition"], lines.offsets)
        == CONTENT
    )
    line_metrics = (
        lines.n_words,
        lines.n_chars,
        lines.n_symbols,
        lines.is_duplicate,
        lines.n_repeat_words,
    )
    n_words, n_chars, *_, n_repeat_words = doc_metrics = [
        segment_sum(values, lines.offsets) for values in line_metrics
    ]
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    content_share = segment_sum(lines.n_chars * is_content, lines.offsets) / np.maximum(
        n_chars, 1
    )
    boilerplate = to_list_array(
        lines.number[~is_content],
        lengths_to_offsets(segment_sum(~is_content, lines.offsets)),
    )
    return [
        *doc_metrics,
        base_failed,
        ~base_failed & (content_share >= min_content),
        content_share,
        np.diff(lines.offsets),
        boilerplate,
    ]


def score_quality(
    docs: DataFrame, model: Weights, min_content: float = 0.5
) -> DataFrame:
    """Compute quality metrics, line labels and a ``kept`` flag for every document.

    ``base_failed`` flags texts with fewer than 20 words, or with over 30% of their words in repeated 8-grams. Any
    other text is kept if ``content_share``, the fraction of ``word_chars`` in content lines, is at least
    ``min_content``. ``boilerplate_lines`` lists the zero-based numbers of the boilerplate lines. ``n_lines`` counts
    non-blank lines, ``n_dup_lines`` counts those that duplicate an earlier line, and ``n_symbols`` counts
    characters in ``SYMBOLS``.

    Null or empty text gets all-zero metrics and fails. Labeling ties resolve to content. Each row is scored
    independently, regardless of its id.
    """
    return map_blocks(
        select_core_columns(docs),
        partial(_score_block, model, min_content),
        _QUALITY_SCHEMA,
        ["doc_id"],
    )


def filter_by_quality(
    docs: DataFrame, model: Weights, min_content: float = 0.5
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as ``kept``."""
    return docs.filter(
        apply_block_udf(
            partial(_score_block, model, min_content), _QUALITY_SCHEMA, text="text"
        )["kept"]
    )
