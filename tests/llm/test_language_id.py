import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from holdfast.llm import jobs
from holdfast.llm.gru import PAD, gradients, init_weights, predict_positions
from holdfast.llm.language_id import (
    fit_language_identifier,
    identify_languages,
    filter_by_language,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_sorted_tuples,
    create_documents_df,
    generate_text,
)
from tests.llm.gradients import assert_gradients_match_numerical


def generate_language_text(language: str, seed: int, n_words: int) -> str:
    """Generate text in one of two synthetic languages that differ only in letter order."""
    syllables = {"up": {"1": "abc", "2": "de"}, "down": {"1": "cba", "2": "ed"}}[
        language
    ]
    return generate_text(seed, n_words, "12").translate(str.maketrans(syllables))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (language, generate_language_text(language, n, 20))
        for language, n_docs in (("up", 300), ("down", 20))
        for n in range(n_docs)
    ]
    rows += [(None, "abc"), ("digits", "123"), ("empty", None)]
    return fit_language_identifier(
        spark.createDataFrame(rows, "lang string, text string"),
        max_examples=60,
        steps=60,
    )


def test_backpropagation_matches_numerical_cross_entropy_gradients():
    weights = {
        name: value.astype(float)
        for name, value in init_weights(4, 3, np.random.default_rng(0)).items()
    }
    weights["recurrent"] *= 8
    symbols = np.array([[97, 98, 97, 200, 5], [98, 98, 0, PAD, PAD]]).T
    labels = np.array([2, 0])

    def compute_loss():
        return -np.log(predict_positions(weights, symbols)[:, labels, [0, 1]])[
            symbols != PAD
        ].mean()

    assert_gradients_match_numerical(
        gradients(weights, symbols, labels), compute_loss, weights
    )


def test_probabilities_aggregate_over_all_bytes(model):
    down_text = generate_language_text("down", 1000, 3000)
    up_text = generate_language_text("up", 1001, 9000)
    probabilities = model.probabilities(
        pa.array([down_text, up_text, f"{down_text} {up_text}", down_text.upper()])
    )
    assert model.languages == ("down", "up")
    assert probabilities[:, 0] == pytest.approx([1, 0, 0.25, 1], abs=0.03)
    assert probabilities.sum(axis=1) == pytest.approx(1)
    assert model.probabilities(pa.array([up_text])) == pytest.approx(
        probabilities[1:2], abs=1e-6
    )


def test_texts_without_letters_are_undetermined(odd_docs, model):
    rows = identify_languages(odd_docs, model).collect()
    assert to_sorted_tuples(
        row for row in rows if row.lang_pred == "und"
    ) == to_sorted_tuples((doc_id, "und", 0.0) for doc_id in (1, 2, 3, 6, None))
    assert (
        sum(row.lang_pred in model.languages and 0.499 < row.score <= 1 for row in rows)
        == len(EDGE_CASE_ROWS) - 5
    )


def test_filter_keeps_requested_languages_and_preserves_columns(spark, model):
    down_text = generate_language_text("down", 5, 50)
    up_text = generate_language_text("up", 5, 50)
    docs_df = create_documents_df(
        spark,
        [
            (1, up_text),
            (2, down_text),
            (3, f"{up_text} {down_text}"),
            (4, None),
            (5, "..."),
        ],
    )
    assert to_sorted_tuples(
        filter_by_language(docs_df, model).collect()
    ) == to_sorted_tuples(docs_df.where("doc_id < 4").collect())
    assert (
        filter_by_language(docs_df, model, 0.8, ["down"]).collect()
        == docs_df.where("doc_id = 2").collect()
    )


def test_handles_no_usable_training_data(odd_docs, no_docs):
    untrained_model = fit_language_identifier(odd_docs)
    assert {
        row[1:] for row in identify_languages(odd_docs, untrained_model).collect()
    } == {("und", 0)}
    assert (
        filter_by_language(odd_docs, untrained_model).count() == len(EDGE_CASE_ROWS) - 5
    )
    assert identify_languages(no_docs, fit_language_identifier(no_docs)).collect() == []


def test_held_out_documents_are_identified_without_their_labels(
    spark, sample_docs, tmp_path
):
    is_held_out = F.expr("crc32(string(doc_id)) % 5 = 0")
    masked_df = sample_docs.withColumn(
        "lang", F.when(is_held_out, "hidden").otherwise(F.col("lang"))
    )
    masked_df.write.parquet(str(tmp_path / "documents.parquet"))
    predictions_pdf = (
        jobs.languages(spark, str(tmp_path))
        .where("held_out")
        .join(sample_docs, "doc_id")
        .toPandas()
    )
    assert len(predictions_pdf) == sample_docs.where(is_held_out).count()
    assert (predictions_pdf.lang_pred == predictions_pdf.lang).mean() > 0.97
