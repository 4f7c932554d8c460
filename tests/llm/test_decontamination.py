import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import jobs
from holdfast.llm.decontamination import (
    GAP,
    MATCH,
    MISMATCH,
    drop_contaminated,
    find_contamination,
    smith_waterman,
)
from holdfast.llm.tables import read_corpus_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_sorted_tuples,
    create_documents_df,
    generate_text,
)


def create_benchmark_df(spark, items):
    return spark.createDataFrame(list(items), "item_id long, text string")


def best_alignment(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, j in np.ndindex(len(item), len(passage)):
        diagonal_score = scores[i, j] + (MATCH if item[i] == passage[j] else MISMATCH)
        scores[i + 1, j + 1] = max(
            0, diagonal_score, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
        )
    return scores.max(), scores[:, 1:].max(axis=0).argmax()


@settings(deadline=None)
@given(st.integers(1, 9), st.integers(1, 14), st.integers(0, 999))
def test_smith_waterman_matches_reference(item_length, passage_length, seed):
    rng = np.random.default_rng(seed)
    items = rng.integers(3, size=(4, item_length))
    passages = rng.integers(4, size=(4, passage_length))
    assert list(zip(*smith_waterman(items, passages))) == list(
        map(best_alignment, items, passages)
    )


@pytest.mark.parametrize("n_copies", [1, 1000])
def test_detects_edited_copy_without_exact_match(spark, n_copies):
    # The benchmark item and its edited copy are synthetic.
    item = generate_text(1, 40)
    edited_copy = " ".join(
        "other" if n % 4 == 0 else word for n, word in enumerate(item.split())
    )
    docs_df = create_documents_df(
        spark,
        [
            (n, f"{generate_text(100 + n, 30)} {edited_copy} {generate_text(2, 30)}")
            for n in range(n_copies)
        ],
    )
    benchmark_df = create_benchmark_df(spark, [(5, item)])
    expected_score = (30 * MATCH + 9 * MISMATCH) / MATCH / 40
    assert sorted(find_contamination(docs_df, benchmark_df).collect()) == [
        (n, True, 1, 5, expected_score, 70) for n in range(n_copies)
    ]
    assert drop_contaminated(docs_df, benchmark_df).count() == 0


def test_handles_edge_case_documents_and_benchmark_items(spark, odd_docs):
    benchmark_df = create_benchmark_df(
        spark,
        [
            (9, generate_text(7, 30)),
            (9, generate_text(7, 30)),
            (4, generate_text(7, 30)),
            (1, None),
            (2, ""),
            (3, "one"),
        ],
    )
    contamination_df = find_contamination(odd_docs, benchmark_df).drop("end_word")
    leak_flags = [generate_text(7, 30) in (text or "") for _, text in EDGE_CASE_ROWS]
    expected_results = [
        (True, 2, 4, 1.0) if has_leak else (False, 0, None, 0.0)
        for has_leak in leak_flags
    ]
    assert to_sorted_tuples(contamination_df.collect()) == to_sorted_tuples(
        (row[0], *result) for row, result in zip(EDGE_CASE_ROWS, expected_results)
    )
    expected_df = create_documents_df(
        spark,
        [row for row, has_leak in zip(EDGE_CASE_ROWS, leak_flags) if not has_leak],
    )
    decontaminated_df = drop_contaminated(
        odd_docs, create_benchmark_df(spark, [(None, generate_text(7, 30))])
    )
    assert to_sorted_tuples(decontaminated_df.collect()) == to_sorted_tuples(
        expected_df.collect()
    )


def test_handles_empty_corpus_or_benchmark(spark, odd_docs, no_docs):
    assert (
        find_contamination(
            no_docs, create_benchmark_df(spark, [(1, generate_text(1, 20))])
        ).collect()
        == []
    )
    assert drop_contaminated(odd_docs, create_benchmark_df(spark, [])).count() == len(
        EDGE_CASE_ROWS
    )


def test_job_flags_documents_containing_benchmark_items(
    spark, sample_data, sample_docs
):
    items = [
        " ".join(row.text.split())
        for row in read_corpus_table(spark, sample_data, "benchmark").collect()
    ]
    exact_match_ids = {
        doc.doc_id
        for doc in sample_docs.collect()
        if any(item in " ".join(doc.text.split()) for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in jobs.benchmark_contamination(spark, sample_data)
        .filter("contaminated")
        .collect()
    }
    assert exact_match_ids and exact_match_ids <= flagged_ids
    assert len(flagged_ids) <= 1.25 * len(exact_match_ids)
