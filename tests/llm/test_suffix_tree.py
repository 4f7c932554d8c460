from collections import Counter
from itertools import combinations
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm.scratch import ScratchDir
from holdfast.llm.suffix_tree import (
    build_forest,
    prefix_groups,
    remove_repeated_passages,
    strip_repeated_passages,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_sorted_tuples,
    create_documents_df,
    sort_distinct_documents,
    generate_overlapping_documents,
    generate_text,
    words_of,
)


def reference_deduplication(rows, min_length):
    first_doc_by_ngram, results = {}, {}
    for doc_id, text in sort_distinct_documents(rows):
        words, duplicate_positions = words_of(text), set()
        for start in range(len(words) - min_length + 1):
            if (
                first_doc_by_ngram.setdefault(
                    tuple(words[start : start + min_length]), doc_id
                )
                != doc_id
            ):
                duplicate_positions.update(range(start, start + min_length))
        results[doc_id, text] = (
            doc_id,
            len(words),
            len(duplicate_positions),
            [w for n, w in enumerate(words) if n not in duplicate_positions],
        )
    return to_sorted_tuples(results[row] for row in rows)


def run_deduplication(docs_df, *args):
    return to_sorted_tuples(
        (*row[:3], words_of(row.kept))
        for row in remove_repeated_passages(docs_df, *args).collect()
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 1), min_size=5, max_size=5), min_size=1, max_size=12
    )
)
def test_internal_nodes_match_suffix_branch_points(strings):
    rows = [[*string, -1 - n] for n, string in enumerate(strings)]
    forest = build_forest(np.array(rows), np.zeros(len(rows)))
    nodes = [
        (
            tuple(rows[forest.leaves[first]][:depth]),
            sorted(forest.leaves[first : first + size]),
        )
        for depth, first, size in zip(forest.depth, forest.first, forest.size)
    ]
    common_prefixes = {tuple(commonprefix(pair)) for pair in combinations(rows, 2)}
    assert sorted(nodes) == sorted(
        (p, [n for n, row in enumerate(rows) if tuple(row[: len(p)]) == p])
        for p in common_prefixes
    )


def test_prefixes_extend_only_until_group_is_within_size_limit(spark):
    ngrams = [
        "a b c d",
        "a b c e",
        "a b x y",
        "a f g h",
        "a f i j",
        "k l m n",
        "k o p q",
    ]
    rows = [(anchor, 5, ngram.split()) for anchor, ngram in enumerate(ngrams)]
    with ScratchDir(spark) as scratch:
        ngrams_df = spark.createDataFrame(
            rows, "anchor long, n_suffixes long, words array<string>"
        )
        groups = sorted(prefix_groups(ngrams_df, 4, 10, scratch).collect())
    assert [row.n_words for row in groups] == [4, 4, 4, 2, 2, 1, 1]
    assert sorted(Counter(row.prefix for row in groups).values()) == [1, 1, 1, 2, 2]


@pytest.mark.parametrize(("length", "max_group"), [(50, 8192), (50, 3), (4, 20)])
def test_removes_exactly_the_passages_seen_in_earlier_documents(
    spark, length, max_group
):
    rows = generate_overlapping_documents(length, 80)
    assert run_deduplication(
        create_documents_df(spark, rows), length, max_group
    ) == reference_deduplication(rows, length)


def test_handles_edge_case_rows_and_match_boundaries(spark):
    passage = generate_text(1, 50)
    other_passage = generate_text(2, 60)
    boundary_texts = [
        f"{passage} x {passage}",
        generate_text(1, 49),
        passage.replace(" ", "\r\n"),
        passage.upper(),
        passage.replace(" ", " "),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(boundary_texts, start=20),
        (30, other_passage + " a"),
        (30, other_passage + " b"),
    ]
    result = run_deduplication(create_documents_df(spark, rows))
    assert result == reference_deduplication(rows, 50)
    assert [row[2] for row in result if row[0] in range(20, 31)] == [
        0,
        0,
        50,
        0,
        0,
        0,
        0,
    ]


def test_stripping_preserves_whitespace_and_other_columns(spark):
    passage = generate_text(3, 55)
    cases = {
        1: (f" {passage}\n", f" {passage}\n"),
        2: (f"Title\n\n{passage}  the\tend\n", "Title\n\nthe\tend\n"),
        3: (f"{passage}\nrest", "rest"),
        4: (f"start\n{passage}\n", "start"),
        5: (None, None),
        6: ("", ""),
    }
    docs_df = create_documents_df(
        spark,
        [*((doc_id, before) for doc_id, (before, _) in cases.items()), (7, passage)],
    )
    expected_df = create_documents_df(
        spark, [(doc_id, after) for doc_id, (_, after) in cases.items()]
    )
    stripped_df = strip_repeated_passages(docs_df)
    assert (stripped_df.dtypes, to_sorted_tuples(stripped_df.collect())) == (
        docs_df.dtypes,
        to_sorted_tuples(expected_df.collect()),
    )


def test_empty_input_returns_no_rows(no_docs):
    assert run_deduplication(no_docs) == []
