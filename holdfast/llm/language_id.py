"""Document-level language identification with a byte-level bidirectional GRU.

The model predicts language probabilities for every byte and averages them over the document. Texts are split into
consecutive segments that are processed in large batches, so the cost per byte does not grow with text length.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.schemas import require_columns
from holdfast.llm.arrays import (
    from_binary_array,
    lengths_to_offsets,
    row_indices,
    gather_padded,
    concat_ranges,
    scatter_add_rows,
)
from holdfast.llm.frames import (
    Columns,
    balanced_sample,
    apply_block_udf,
    select_core_columns,
)
from holdfast.llm.gru import PAD, gradients, init_weights, predict_positions
from holdfast.llm.learning import Adam, Weights
from holdfast.llm.text import lower_ascii

UNDETERMINED = "und"
SEGMENT_BYTES = 64
EXAMPLE_BYTES = 1024
_INFERENCE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class LanguageIdentifier:
    languages: tuple[str, ...]
    weights: Weights

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the language probabilities for each text, or zeros for a null or empty text."""
        data, offsets = from_binary_array(texts)
        symbols = lower_ascii(data).astype(np.int16)
        segment_counts = -(-np.diff(offsets) // SEGMENT_BYTES)
        text_idx = row_indices(lengths_to_offsets(segment_counts))
        starts = offsets[text_idx] + SEGMENT_BYTES * concat_ranges(
            np.zeros_like(segment_counts), segment_counts
        )
        lengths = offsets[text_idx + 1] - starts
        prob_sums = np.zeros((len(text_idx), len(self.languages)))
        for batch_start in range(0, len(text_idx), _INFERENCE_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _INFERENCE_BATCH_SIZE)
            segments = gather_padded(
                symbols, starts[batch], lengths[batch], SEGMENT_BYTES, PAD
            ).T
            prob_sums[batch] = (
                (predict_positions(self.weights, segments) * (segments != PAD)[:, None])
                .sum(axis=0)
                .T
            )
        return (
            scatter_add_rows(prob_sums, text_idx, len(segment_counts))
            / np.maximum(np.diff(offsets), 1)[:, None]
        )


def _has_letter() -> Column:
    return F.col("text").cast("string").rlike(r"\p{L}")


def fit_language_identifier(
    labelled_df: DataFrame,
    max_examples: int = 8000,
    hidden_size: int = 16,
    steps: int = 200,
    batch_size: int = 64,
    seed: int = 0,
) -> LanguageIdentifier:
    """Train on the ``text`` and ``lang`` columns of at most ``max_examples`` rows, balanced across languages.

    Each row contributes an excerpt of up to ``EXAMPLE_BYTES`` at a hash-derived offset, and duplicates count once.
    Rows with a null ``lang`` or no letters are skipped; if none remain, the model has no languages. Increase
    ``hidden_size`` and ``steps`` when training on many languages.
    """
    require_columns(labelled_df, ("text", "lang"), "the labelled documents")
    text_bytes = F.col("text").cast("string").cast("binary")
    start = (
        F.pmod(
            F.xxhash64(text_bytes),
            F.greatest(F.length(text_bytes) - EXAMPLE_BYTES, F.lit(0)) + 1,
        ).cast("int")
        + 1
    )
    valid_df = labelled_df.filter(F.col("lang").isNotNull() & _has_letter())
    excerpts_df = valid_df.select(
        F.col("lang").cast("string"),
        F.substring(text_bytes, start, EXAMPLE_BYTES).alias("text"),
    )
    examples = balanced_sample(excerpts_df, "lang", max_examples).collect()
    if not examples:
        return LanguageIdentifier((), {})

    languages, labels = np.unique(
        [example.lang for example in examples], return_inverse=True
    )
    data, offsets = from_binary_array(
        pa.array([example.text for example in examples], pa.binary())
    )
    symbols = lower_ascii(data).astype(np.int16)
    lengths = np.diff(offsets)
    rng = np.random.default_rng(seed)
    sampling_probs = lengths / np.bincount(labels, lengths)[labels] / len(languages)
    weights = init_weights(hidden_size, len(languages), rng)
    optimizer = Adam(weights)
    for step in range(steps):
        batch_idx = rng.choice(len(examples), batch_size, p=sampling_probs)
        crop_starts = rng.integers(
            np.maximum(lengths[batch_idx] - SEGMENT_BYTES // 2, 1)
        )
        segments = gather_padded(
            symbols,
            offsets[batch_idx] + crop_starts,
            lengths[batch_idx] - crop_starts,
            SEGMENT_BYTES,
            PAD,
        ).T
        optimizer.step(
            gradients(weights, segments, labels[batch_idx]),
            rate=0.02 * (1 - step / steps),
        )
    return LanguageIdentifier(tuple(languages.tolist()), weights)


def predict_language(model: LanguageIdentifier) -> Column:
    """Return a struct column of ``lang_pred`` and ``score``, predicted from the ``text`` column."""

    def predict(block: pa.RecordBatch) -> Columns:
        probs = np.zeros((len(block), 1 + len(model.languages)))
        if model.languages:
            probs[:, 1:] = model.probabilities(block["text"])
        return [
            pa.array([UNDETERMINED, *model.languages]).take(probs.argmax(axis=1)),
            probs.max(axis=1).clip(0, 1),
        ]

    return apply_block_udf(
        predict,
        "lang_pred string, score double",
        text=F.when(_has_letter(), F.col("text")),
    )


def identify_languages(docs: DataFrame, model: LanguageIdentifier) -> DataFrame:
    """Return ``doc_id``, the most likely language ``lang_pred`` and its probability ``score``, using only the text.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model has no languages.
    Ties are broken alphabetically. Each row is classified independently, regardless of its id.
    """
    return (
        select_core_columns(docs)
        .select("doc_id", predict_language(model).alias("found"))
        .select("doc_id", "found.*")
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageIdentifier,
    min_score: float = 0.4,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: all model languages) with at least ``min_score``.

    Texts without letters are always dropped. If the model has no languages and ``languages`` is not given, there is
    no basis for filtering, so all other rows are kept.
    """
    if not model.languages and languages is None:
        return docs.filter(_has_letter())
    prediction = predict_language(model)
    allowed_languages = list(model.languages if languages is None else languages)
    return docs.filter(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )
