from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm.suffix_array import remove_repeated_bytes, suffix_array
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_sorted_tuples,
    create_documents_df,
    sort_distinct_documents,
    generate_overlapping_documents,
    generate_text,
)


def reference_deduplication(rows, min_length):
    seen, results = set(), {}
    for doc_id, text in sort_distinct_documents(rows):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                duplicate_mask[start : start + min_length] = b"\1" * min_length
            seen.add(data[start : start + min_length])
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id, text] = (
            doc_id,
            len(data),
            sum(duplicate_mask),
            [(run[0], run[-1] + 1) for run in runs],
            retained_bytes,
        )
    return to_sorted_tuples(results[row] for row in rows)


def run_deduplication(docs_df, *args):
    rows = remove_repeated_bytes(docs_df, *args).collect()
    return to_sorted_tuples(
        (*row[:3], list(map(tuple, row.spans)), bytes(row.kept)) for row in rows
    )


@settings(deadline=None)
@given(
    pieces=st.lists(
        st.sampled_from(
            [b"\0", b"\0" * 9, b"ab", b"abababababab", b"\xff", b"mississippi"]
        ),
        max_size=25,
    ),
    depth=st.sampled_from([1, 8, 9, 30, 400]),
    wave=st.sampled_from([1, 7, 1000]),
)
def test_suffixes_are_sorted_to_depth_regardless_of_batch_size(pieces, depth, wave):
    data = b"".join(pieces)
    suffix_offsets = suffix_array(np.frombuffer(data, np.uint8), depth, wave)
    assert sorted(suffix_offsets) == list(range(len(data)))
    assert [data[start:][:depth] for start in suffix_offsets] == sorted(
        data[start:][:depth] for start in range(len(data))
    )


@pytest.mark.parametrize(("length", "max_group"), [(100, 8192), (100, 3), (7, 8192)])
def test_removes_exactly_the_previously_seen_substrings(spark, length, max_group):
    rows = generate_overlapping_documents(length, 60)
    assert run_deduplication(
        create_documents_df(spark, rows), length, max_group
    ) == reference_deduplication(rows, length)


def test_handles_edge_case_rows_and_match_boundaries(spark):
    text = generate_text(1, 60, "abcdefgh")
    boundary_texts = [
        text[:100],
        "<" + text[:99],
        text[:100] + ">",
        text[100:160],
        text[160:220],
        text[100:220],
        "é" * 51,
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(boundary_texts, start=20)]
    result = run_deduplication(create_documents_df(spark, rows))
    assert result == reference_deduplication(rows, 100)
    assert [row[2] for row in result if row[0] in range(20, 27)] == [
        0,
        0,
        100,
        0,
        0,
        0,
        100,
    ]


def test_shared_substring_is_kept_once_for_duplicate_doc_id(spark):
    text = generate_text(2, 40, "abcdefgh")
    assert sorted(
        row[2]
        for row in run_deduplication(
            create_documents_df(spark, [(1, text + "!"), (1, text + "?")])
        )
    ) == [0, len(text)]


def test_empty_input_returns_no_rows(no_docs):
    assert run_deduplication(no_docs) == []
