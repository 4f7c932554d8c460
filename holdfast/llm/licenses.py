"""Detect license notices with a trained paragraph classifier and confirm them against templates.

A multinomial logistic regression over binary unigram and bigram features predicts each paragraph's license family,
or ``unknown``. Its probabilities are calibrated on a holdout set. A prediction is confirmed only if the paragraph
also contains most of the bigrams in one of that family's templates.
"""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import compress, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import find, row_indices, scatter_add_rows, to_list_array
from holdfast.llm.frames import Columns, select_core_columns, map_blocks
from holdfast.llm.learning import Adam, softmax
from holdfast.llm.license_notices import HARD_NEGATIVES, NOTICES
from holdfast.llm.text import NEWLINE, Texts, Words, between

UNKNOWN = "unknown"
PROPRIETARY = "proprietary"
N_VARIANTS = 40
BACKGROUND_CHARS = 1000
_FINDINGS_TYPE = "array<struct<line: long, family: string, probability: double, similarity: double, confirmed: boolean>>"


def _term_hashes(terms: Words) -> np.ndarray:
    """Hash each term, mapping all numbers to the same value so that versions and years are ignored."""
    return np.where(between(terms.data[terms.starts], "0", "9"), 0, terms.hashes())


@dataclass(frozen=True)
class NgramFeatures:
    """The classifier's unigram and bigram vocabulary, used to encode paragraphs as sparse binary features."""

    words: np.ndarray
    pairs: np.ndarray

    @classmethod
    def of(cls, sentences: Sequence[str]) -> NgramFeatures:
        terms = Texts.caseless(pa.array(sentences)).terms()
        words, word_ids = np.unique(_term_hashes(terms), return_inverse=True)
        return cls(
            words,
            np.unique(
                (word_ids[:-1] * len(words) + word_ids[1:])[
                    np.diff(row_indices(terms.offsets)) == 0
                ]
            ),
        )

    def __len__(self) -> int:
        return len(self.words) + len(self.pairs)

    def present(self, terms: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (paragraph, feature) indices of the features that occur."""
        word_ids = find(self.words, _term_hashes(terms))
        positions = np.flatnonzero(word_ids >= 0)
        rows = np.searchsorted(terms.offsets, positions, "right") - 1
        word_ids = word_ids[positions]
        left = np.flatnonzero((np.diff(positions) == 1) & (np.diff(rows) == 0))
        bigram_ids = find(
            self.pairs, word_ids[left] * len(self.words) + word_ids[left + 1]
        )
        flat_indices = [
            rows * len(self) + word_ids,
            (rows[left] * len(self) + len(self.words) + bigram_ids)[bigram_ids >= 0],
        ]
        return np.divmod(np.unique(np.concatenate(flat_indices)), len(self))

    def present_in(self, paragraphs: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        return self.present(Texts.caseless(pa.array(paragraphs)).terms())


@dataclass(frozen=True)
class LicenseClassifier:
    """A trained license family classifier, where class 0 is ``unknown``.

    Each column of ``templates`` gives one template's bigrams equal weights that sum to 1.
    """

    families: tuple[str, ...]
    features: NgramFeatures
    weights: np.ndarray
    bias: np.ndarray
    templates: np.ndarray
    template_classes: np.ndarray

    def classify(self, paragraphs: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each paragraph's class probabilities and similarity to the closest template of its predicted class."""
        (rows, columns), n_paragraphs = (
            self.features.present(paragraphs),
            len(paragraphs.offsets) - 1,
        )
        probabilities = softmax(
            scatter_add_rows(self.weights[columns], rows, n_paragraphs) + self.bias
        )
        classes = probabilities.argmax(axis=1)
        notice_rows = np.flatnonzero(classes)
        in_notice = classes[rows] > 0
        similarity = np.zeros(n_paragraphs)
        overlap = scatter_add_rows(
            self.templates[columns[in_notice]],
            np.searchsorted(notice_rows, rows[in_notice]),
            len(notice_rows),
        )
        similarity[notice_rows] = (
            overlap * (classes[notice_rows, None] == self.template_classes)
        ).max(axis=1)
        return probabilities, similarity.round(6)


def _augment_examples(
    sentences: Sequence[tuple[str, int]],
    background: Sequence[str],
    proprietary_notices: Sequence[str],
    rng: random.Random,
) -> list[tuple[str, int]]:
    """Build shuffled training examples from background negatives and random variants of each sentence.

    A variant may drop a word, prepend a rights-reserved notice, or add background text before or after the sentence.
    """
    examples = [(paragraph, 0) for paragraph in (*background, *[""] * N_VARIANTS)]
    for (sentence, label), _ in product(sentences, range(N_VARIANTS)):
        words = sentence.split()
        if len(words) > 4 and rng.random() < 0.4:
            del words[rng.choice([0, rng.randrange(len(words))])]
        if label and proprietary_notices and rng.random() < 0.15:
            words.insert(0, proprietary_notices[0])
        if background and rng.random() < 0.5:
            words.insert(rng.choice([0, len(words)]), rng.choice(background))
        examples.append((" ".join(words), label))
    rng.shuffle(examples)
    return examples


def _fit_logistic_regression(
    rows: np.ndarray, columns: np.ndarray, targets: np.ndarray, n_features: int
) -> tuple[np.ndarray, ...]:
    model = {
        "weights": np.zeros((n_features, targets.shape[1])),
        "bias": np.zeros(targets.shape[1]),
    }
    optimizer, n_steps = Adam(model), 80
    for step in range(n_steps):
        error = (
            softmax(
                scatter_add_rows(model["weights"][columns], rows, len(targets))
                + model["bias"]
            )
            - targets
        ) / len(targets)
        d_weights = (
            scatter_add_rows(error[rows], columns, n_features) + 1e-4 * model["weights"]
        )
        optimizer.step(
            {"weights": d_weights, "bias": error.sum(axis=0)},
            0.3 * (1 - step / n_steps),
        )
    return model["weights"], model["bias"]


def calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Grid-search the logit scale and unknown-class shift that minimize log loss on held-out labels."""
    is_unknown = np.arange(logits.shape[1]) == 0

    def log_loss(params: tuple[float, float]) -> float:
        probabilities = softmax(params[0] * logits + params[1] * is_unknown)
        return -np.log(probabilities[np.arange(len(labels)), labels] + 1e-12).mean()

    return min(
        product(np.geomspace(0.25, 2, 13).tolist(), np.linspace(-2, 2, 9).tolist()),
        key=log_loss,
    )


def train_license_classifier(
    background: Sequence[str],
    notices: Mapping[str, Sequence[str]] = NOTICES,
    seed: int = 0,
) -> LicenseClassifier:
    """Train on augmented ``notices`` with ``background`` paragraphs as negatives, and calibrate on a 25% holdout."""
    families = (UNKNOWN, *notices)
    templates = [
        (notice, families.index(family))
        for family, family_notices in notices.items()
        for notice in family_notices
    ]
    sentences = [*templates, *((negative, 0) for negative in HARD_NEGATIVES)]
    features = NgramFeatures.of([sentence for sentence, _ in sentences])
    examples = _augment_examples(
        sentences, background, notices.get(PROPRIETARY, ()), random.Random(seed)
    )
    texts = [text for text, _ in examples]
    labels = np.array([label for _, label in examples])

    n_holdout = len(examples) // 4
    weights, bias = _fit_logistic_regression(
        *features.present_in(texts[n_holdout:]),
        np.eye(len(families))[labels[n_holdout:]],
        len(features),
    )
    rows, columns = features.present_in(texts[:n_holdout])
    scale, shift = calibrate(
        scatter_add_rows(weights[columns], rows, n_holdout) + bias, labels[:n_holdout]
    )
    weights = scale * weights
    bias = scale * bias + shift * (np.arange(len(families)) == 0)

    rows, columns = features.present_in([notice for notice, _ in templates])
    bigram_mask = np.zeros((len(features), len(templates)))
    bigram_mask[columns, rows] = columns >= len(features.words)
    template_weights = bigram_mask / np.maximum(bigram_mask.sum(axis=0), 1)
    return LicenseClassifier(
        families,
        features,
        weights,
        bias,
        template_weights,
        np.array([label for _, label in templates]),
    )


def fit_license_classifier(
    docs: DataFrame,
    max_background: int = 2000,
    notices: Mapping[str, Sequence[str]] = NOTICES,
) -> LicenseClassifier:
    """Train on ``notices``, sampling one line from each of at most ``max_background`` documents as negatives.

    The sampled lines are unlabeled, so an initial model trained without them filters out any license notices.
    """
    lines = F.split("text", "\n")
    sample_hash = F.xxhash64("doc_id", "text")
    line = F.substring(
        F.get(lines, F.pmod(F.col("draw"), F.size(lines)).cast("int")),
        1,
        BACKGROUND_CHARS,
    )
    hashed_docs = (
        select_core_columns(docs)
        .filter("text IS NOT NULL")
        .withColumn("draw", F.shiftrightunsigned(sample_hash, 1))
    )
    candidates = hashed_docs.filter(
        F.col("draw") / 2.0**63 * docs.count() < 2 * max_background
    )
    sample = [
        row[1]
        for row in candidates.select("draw", F.make_valid_utf8(line))
        .orderBy("draw")
        .take(max_background)
    ]
    initial_model = train_license_classifier([], notices)
    _, similarity = initial_model.classify(
        Texts.caseless(pa.array(sample, pa.string())).terms()
    )
    return train_license_classifier(list(compress(sample, similarity < 0.5)), notices)


def _paragraph_boundaries(texts: Texts) -> np.ndarray:
    """Return the byte offsets of paragraph boundaries.

    A paragraph ends at the end of its text, an empty line, or a line that ends a sentence. Other newlines are
    treated as line wrapping.
    """
    data = texts.data
    newlines = np.flatnonzero(texts.data == NEWLINE)
    last_byte = data[newlines - 1 - (data[newlines - 1] == ord("\r"))]
    return np.union1d(newlines[np.isin(last_byte, list(b"\n.!?"))] + 1, texts.offsets)


def _scan_block(
    model: LicenseClassifier,
    min_probability: float,
    min_similarity: float,
    block: pa.RecordBatch,
) -> Columns:
    texts = Texts.caseless(block["text"])
    paragraphs = replace(texts, offsets=_paragraph_boundaries(texts))
    probabilities, similarity = model.classify(paragraphs.terms())
    notice_rows = np.flatnonzero(probabilities.argmax(axis=1))
    classes = probabilities[notice_rows].argmax(axis=1)
    probability = probabilities[notice_rows].max(axis=1)
    starts = paragraphs.starts[notice_rows]
    newlines = np.flatnonzero(texts.data == NEWLINE)
    finding_offsets = np.searchsorted(starts, texts.offsets)
    findings = {
        "line": np.searchsorted(newlines, starts)
        - np.searchsorted(newlines, texts.starts)[row_indices(finding_offsets)],
        "family": pa.array(model.families).take(classes),
        "probability": probability,
        "similarity": similarity[notice_rows],
        "confirmed": (probability >= min_probability)
        & (similarity[notice_rows] >= min_similarity),
    }
    return [to_list_array(pa.record_batch(findings).to_struct_array(), finding_offsets)]


def scan_licenses(
    docs: DataFrame,
    model: LicenseClassifier,
    min_probability: float = 0.5,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Classify every paragraph of every document.

    ``findings`` lists the paragraphs classified as notices, with their zero-based starting ``line`` and whether they
    were ``confirmed``. ``licenses`` lists the confirmed families in alphabetical order. ``license``, ``probability``
    and ``similarity`` describe the most probable confirmed finding, with ties going to the earliest; a license grant
    takes precedence over a proprietary notice. If nothing is confirmed, as with null or empty text, ``license`` is
    ``unknown`` and both scores are null. Each row is scanned independently, regardless of its id.
    """
    texts = select_core_columns(docs).withColumn("text", F.make_valid_utf8("text"))
    scan_fn = partial(_scan_block, model, min_probability, min_similarity)
    confirmed = F.filter("findings", lambda finding: finding["confirmed"])
    ranked = F.transform(
        confirmed,
        lambda f: F.struct(
            f["family"] != PROPRIETARY, f["probability"], -f["line"], f.alias("finding")
        ),
    )
    top_finding = F.array_max(ranked)["finding"]
    return map_blocks(texts, scan_fn, f"findings {_FINDINGS_TYPE}", ["doc_id"]).select(
        "doc_id",
        F.coalesce(top_finding["family"], F.lit(UNKNOWN)).alias("license"),
        top_finding["probability"].alias("probability"),
        top_finding["similarity"].alias("similarity"),
        F.sort_array(F.array_distinct(confirmed["family"])).alias("licenses"),
        "findings",
    )
