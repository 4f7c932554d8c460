"""Text scoring with a log-bilinear neural language model trained on the corpus itself.

A token is a lowercased word or the end-of-text marker. The network predicts *symbols*: the most frequent tokens
each have a dedicated symbol, and the rest are hashed into classes by their prefix bytes. A symbol's probability is
split among its tokens in proportion to their smoothed training counts, with one share reserved for unseen tokens.
This keeps the network size fixed while the full vocabulary is stored in a table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import (
    hash_spans,
    lengths_to_offsets,
    to_list_array,
    segment_sum,
)
from holdfast.llm.bilinear import NormalisedModel, contrastive_gradients, init_weights
from holdfast.llm.frames import (
    Columns,
    blocks,
    select_core_columns,
    map_batches,
    map_blocks,
)
from holdfast.llm.learning import Adam, Weights
from holdfast.llm.scratch import ScratchDir
from holdfast.llm.text import Texts, Words

SMOOTHING = 0.1
N_CLASSES = 256
CLASS_BYTES = 2
COMMON_TOKEN_BYTES = 64
_TEXT_BYTES = 4 << 20
_NOISE_TABLE_SIZE = 1 << 18


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training schedule.

    ``phase_ends`` splits the corpus into phases, and each training text is used once. In each phase, every task
    trains a model replica on its partition and the replicas are averaged; the short first phase is a warm-up that
    keeps them aligned. At most ``common_tokens`` token counts are sent to each task; the rest are looked up with a
    join, which gives the same result.
    """

    own_symbols: int = 1024
    width: int = 16
    n_noise: int = 2
    batch: int = 2048
    rate: float = 0.03
    phase_ends: tuple[float, ...] = (0.1, 1.0)
    common_tokens: int = 1 << 18
    seed: int = 0


def _tokenize(texts: pa.Array) -> Words:
    """Split each text into lowercased words and append an empty end-of-text token."""
    lowercased = Texts.of(texts).lower_ascii()
    words = lowercased.words()
    starts, ends = (
        np.insert(bounds, words.offsets[1:], lowercased.ends)
        for bounds in (words.starts, words.ends)
    )
    return Words(
        words.data, starts, ends, words.offsets + np.arange(len(words.offsets))
    )


def _token_classes(tokens: Words, token_idx: np.ndarray) -> np.ndarray:
    starts = tokens.starts[token_idx]
    hashes = hash_spans(
        tokens.data, starts, np.minimum(tokens.ends[token_idx], starts + CLASS_BYTES)
    )
    return (hashes % N_CLASSES).astype(np.int32)


def _count_tokens(block: pa.RecordBatch) -> Columns:
    tokens = _tokenize(block["text"])
    encoded = tokens.binaries().dictionary_encode()
    codes = encoded.indices.to_numpy()
    occurrence_idx = np.empty(len(encoded.dictionary), np.int64)
    occurrence_idx[codes] = np.arange(len(codes))
    return [
        encoded.dictionary,
        _token_classes(tokens, occurrence_idx),
        np.bincount(codes),
    ]


@dataclass(frozen=True)
class Vocabulary:
    """Bounded summary of token counts: ``common`` tokens, most frequent first, and each symbol's smoothed ``mass``."""

    common: pa.BinaryArray
    counts: np.ndarray
    mass: np.ndarray
    n_tokens: int
    n_distinct: int

    @classmethod
    def of(cls, counts_df: DataFrame, training: TrainingConfig) -> Vocabulary:
        """Build the vocabulary from token counts. A histogram sets the frequency cutoff, avoiding a global sort."""
        freq_bucket = F.when(
            F.length("token") <= COMMON_TOKEN_BYTES, F.floor(4 * F.log2("n"))
        ).otherwise(-1)
        histogram = (
            counts_df.groupBy("class", freq_bucket)
            .agg(F.count("*"), F.sum("n"))
            .toArrow()
        )
        classes, buckets, distinct_counts, occurrences = (
            column.to_numpy() for column in histogram.columns
        )
        n_at_or_above = np.cumsum(np.bincount(buckets + 1, distinct_counts)[::-1])[
            ::-1
        ][1:]
        common = counts_df.filter(
            freq_bucket >= int((n_at_or_above > training.common_tokens).sum())
        ).toArrow()
        common = common.sort_by([("n", "descending"), ("token", "ascending")])

        dedicated = common.slice(0, training.own_symbols)
        dedicated_mass = dedicated["n"].to_numpy() + SMOOTHING
        class_mass = (
            np.bincount(classes, occurrences + SMOOTHING * distinct_counts, N_CLASSES)
            + SMOOTHING
        )
        mass = np.concatenate(
            [
                dedicated_mass,
                class_mass
                - np.bincount(dedicated["class"].to_numpy(), dedicated_mass, N_CLASSES),
            ]
        )
        tokens = common["token"].combine_chunks()
        return cls(
            tokens,
            common["n"].to_numpy(),
            mass,
            int(occurrences.sum()),
            int(distinct_counts.sum()),
        )

    @property
    def prior(self) -> np.ndarray:
        return self.mass / self.mass.sum()

    def read(
        self, tokens: Words, token_bytes: pa.BinaryArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's index in ``common`` (-1 if absent), its two preceding symbols and its own symbol."""
        vocab_idx = pc.index_in(token_bytes, self.common).fill_null(-1).to_numpy()
        symbols = vocab_idx.astype(np.intp)
        n_dedicated = len(self.mass) - N_CLASSES
        hashed_idx = np.flatnonzero((vocab_idx < 0) | (vocab_idx >= n_dedicated))
        symbols[hashed_idx] = n_dedicated + _token_classes(tokens, hashed_idx)
        contexts = [symbols]
        for _ in range(2):
            contexts.insert(0, np.roll(contexts[0], 1))
            contexts[0][tokens.offsets[:-1]] = len(self.mass)
        return vocab_idx, np.stack(contexts[:2]), symbols


def _train_replica(
    start: Weights,
    vocabulary: Vocabulary,
    training: TrainingConfig,
    rate: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    weights = {name: value.copy() for name, value in start.items()}
    n_seen = 0
    optimizer = Adam(weights)
    noise_table = np.searchsorted(
        np.cumsum(vocabulary.prior)[:-1], np.linspace(0, 1, _NOISE_TABLE_SIZE)
    )
    rng = np.random.default_rng([training.seed, TaskContext.get().partitionId()])
    for block in blocks(batches, _TEXT_BYTES):
        tokens = _tokenize(block["text"])
        _, contexts, targets = vocabulary.read(tokens, tokens.binaries())
        n_steps = -(-len(targets) // training.batch)
        for step in range(n_steps):
            batch_idx = np.arange(step, len(targets), n_steps)
            noise = rng.choice(noise_table, (len(batch_idx), training.n_noise))
            gradients = contrastive_gradients(
                weights, contexts.take(batch_idx, axis=1), targets[batch_idx], noise
            )
            optimizer.step(
                gradients, rate / (1 + n_seen / (100 * training.batch)) ** 0.5
            )
            n_seen += len(batch_idx)
    if n_seen:
        yield [
            [n_seen] * len(weights),
            list(weights),
            [value.ravel() for value in weights.values()],
        ]


def train(
    texts_df: DataFrame, vocabulary: Vocabulary, training: TrainingConfig
) -> NormalisedModel:
    """Train for one epoch with noise-contrastive estimation, averaging the replicas weighted by token count."""
    weights = init_weights(
        len(vocabulary.mass), training.width, np.random.default_rng(training.seed)
    )
    hash_fraction = F.pmod(F.xxhash64("text"), F.lit(1000)) / 1000
    for phase, (phase_start, phase_end) in enumerate(
        pairwise((0.0, *training.phase_ends)), start=1
    ):
        train_func = partial(
            _train_replica, dict(weights), vocabulary, training, training.rate / phase
        )
        phase_df = texts_df.filter(
            (hash_fraction >= phase_start) & (hash_fraction < phase_end)
        )
        replicas_df = map_batches(
            phase_df, train_func, "n long, name string, values array<float>"
        )
        avg_weights = (
            replicas_df.select("n", "name", F.posexplode("values"))
            .groupBy("name", "pos")
            .agg(
                (F.sum(F.col("n") * F.col("col").cast("double")) / F.sum("n")).alias(
                    "value"
                )
            )
            .toArrow()
            .sort_by("pos")
        )
        for name in avg_weights["name"].unique().to_pylist():
            values = avg_weights.filter(pc.field("name") == name)["value"].to_numpy()
            weights[name] = values.astype(np.float32).reshape(weights[name].shape)
    return NormalisedModel.of(weights, vocabulary.prior)


def _score_block(
    vocabulary: Vocabulary, model: NormalisedModel, block: pa.RecordBatch
) -> Columns:
    """Compute each text's partial score and list its rare tokens, whose counts are added later by a join."""
    tokens = _tokenize(block["text"])
    token_bytes = tokens.binaries()
    vocab_idx, contexts, symbols = vocabulary.read(tokens, token_bytes)
    log_prob_per_count = (
        model.log_probabilities(contexts, symbols) - np.log(vocabulary.mass)[symbols]
    ) / np.log(10)
    log_counts = np.append(np.log10(vocabulary.counts + SMOOTHING), 0)[vocab_idx]
    rare_tokens = to_list_array(
        token_bytes.filter(vocab_idx < 0),
        lengths_to_offsets(segment_sum(vocab_idx < 0, tokens.offsets)),
    )
    return [
        np.diff(tokens.offsets),
        segment_sum(log_prob_per_count, tokens.offsets),
        segment_sum(log_counts, tokens.offsets),
        rare_tokens,
    ]


def score_texts(
    docs: DataFrame, held_out: Column, training: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train on the rows where ``held_out`` is false, then score every row.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, the
    text's log10 probability under a smoothed unigram baseline (``base_score``) and under the network (``score``),
    and its ``perplexity``. Words are split on ASCII whitespace, and only A to Z are lowercased.

    A null or empty text has only the end-of-text token. Each row is counted and scored independently, even if its
    id is duplicated or null. With no training rows, all tokens are unknown and all classes are about equally likely.
    Counts are exact; ``score`` varies slightly with partitioning, which determines each replica's training data.
    """
    core_df = select_core_columns(
        docs, F.coalesce(held_out, F.lit(True)).alias("held_out")
    )
    train_df = core_df.filter("NOT held_out").select("text")
    with ScratchDir(docs.sparkSession) as scratch:
        by_token = map_blocks(
            train_df, _count_tokens, "token binary, class int, n long", size=_TEXT_BYTES
        ).groupBy("token")
        counts_df = scratch.table(
            by_token.agg(F.max("class").alias("class"), F.sum("n").alias("n"))
        )
        vocabulary = Vocabulary.of(counts_df, training)
        score_func = partial(
            _score_block, vocabulary, train(train_df, vocabulary, training)
        )
        schema = (
            "n_tokens long, per_count double, log_counts double, rare array<binary>"
        )
        scored_df = map_blocks(
            core_df, score_func, schema, ["doc_id", "held_out"], _TEXT_BYTES
        )
        scored_df = scratch.table(
            scored_df.withColumns(
                {"row": F.monotonically_increasing_id(), "n_rare": F.size("rare")}
            )
        )
        rare_counts_df = (
            scored_df.select("row", F.explode("rare").alias("token"))
            .join(counts_df, "token", "left")
            .groupBy("row")
            .agg(
                F.count("n").alias("n_found"),
                F.sum(F.log10(F.zeroifnull("n") + SMOOTHING)).alias("rare_counts"),
            )
        )
        log_counts = F.col("log_counts") + F.zeroifnull("rare_counts")
        log_total = float(
            np.log10(vocabulary.n_tokens + SMOOTHING * (vocabulary.n_distinct + 1))
        )
        result_df = scored_df.join(rare_counts_df, "row", "left").select(
            "doc_id",
            "held_out",
            "n_tokens",
            (F.col("n_tokens") - F.col("n_rare") + F.zeroifnull("n_found")).alias(
                "n_known"
            ),
            F.lit(vocabulary.n_tokens).cast("long").alias("train_tokens"),
            (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
            (log_counts + F.col("per_count")).alias("score"),
        )
        return scratch.result(
            result_df.withColumn(
                "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
            )
        )
