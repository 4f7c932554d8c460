import math
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast.llm import jobs
from holdfast.llm.bilinear import NormalisedModel, contrastive_gradients, init_weights
from holdfast.llm.frames import is_held_out
from holdfast.llm.language_model import TrainingConfig, score_texts
from tests.llm.corpora import create_documents_df
from tests.llm.gradients import assert_gradients_match_numerical


def compute_logits(weights, contexts):
    predicted_embeddings = sum(
        weights["context"][symbols] @ matrix
        for symbols, matrix in zip(contexts, weights["position"])
    )
    return predicted_embeddings @ weights["target"].T + weights["bias"]


@pytest.fixture
def weights():
    rng = np.random.default_rng(0)
    return {
        name: rng.normal(size=value.shape) / 2
        for name, value in init_weights(6, 3, rng).items()
    }


def test_contrastive_gradients_match_numerical_gradients(weights):
    contexts = np.array([[6, 6, 1, 2], [6, 1, 2, 2]])
    targets = np.array([1, 2, 2, 0])
    noise_samples = np.array([[0, 5, 5], [2, 3, 4], [1, 1, 0], [4, 0, 2]])

    def compute_loss():
        logits = compute_logits(weights, contexts) - math.log(3)
        target_logits = logits[np.arange(4), targets]
        noise_logits = np.take_along_axis(logits, noise_samples, axis=1)
        return (
            np.logaddexp(0, -target_logits).sum() + np.logaddexp(0, noise_logits).sum()
        ) / 4

    assert_gradients_match_numerical(
        contrastive_gradients(weights, contexts, targets, noise_samples),
        compute_loss,
        weights,
    )


def test_probabilities_match_softmax_for_every_context(weights):
    prior, (*contexts, targets) = np.arange(1, 7) / 21, np.indices((7, 7, 6)).reshape(
        3, -1
    )
    actual = np.exp(
        NormalisedModel.of(weights, prior).log_probabilities(
            np.array(contexts), targets
        )
    )
    unnormalised = np.exp(compute_logits(weights, contexts))[::6] * prior
    assert actual == pytest.approx(
        (unnormalised / unnormalised.sum(axis=1, keepdims=True)).ravel(), rel=1e-5
    )


def test_word_order_is_learned(spark):
    words = [f"w{n}" for n in range(12)]
    rng = random.Random(1)
    rows = [
        *((n, " ".join(words * 30)) for n in range(1, 400)),
        (0, " ".join(rng.sample(words * 30, 360))),
    ]
    scored_df = score_texts(
        create_documents_df(spark, rows).coalesce(1), F.col("doc_id") < 2
    ).where("held_out")
    shuffled, ordered = sorted(scored_df.collect())
    assert shuffled.base_score == pytest.approx(ordered.base_score)
    assert ordered.perplexity < 2 < 12 < shuffled.perplexity


def test_model_outperforms_count_baseline_on_held_out_documents(spark, sample_data):
    held_out_pdf = (
        jobs.language_model_scores(spark, sample_data).where("held_out").toPandas()
    )
    assert (
        held_out_pdf.score - held_out_pdf.base_score
    ).sum() > 0.2 * held_out_pdf.n_tokens.sum()


def test_averaged_replicas_outperform_baseline_after_many_training_steps(sample_docs):
    scored_df = score_texts(
        sample_docs.repartition(3), is_held_out(10), TrainingConfig(batch=128)
    )
    held_out_pdf = scored_df.where("held_out").toPandas()
    assert (
        held_out_pdf.score - held_out_pdf.base_score
    ).sum() > 0.2 * held_out_pdf.n_tokens.sum()


def test_handles_empty_training_set(spark, no_docs):
    (row,) = score_texts(
        create_documents_df(spark, [(1, "a b")]), F.lit(True)
    ).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (
        3,
        0,
        0,
        pytest.approx(0),
    )
    assert score_texts(no_docs, F.lit(False)).collect() == []
