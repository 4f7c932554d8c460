import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from holdfast.llm.arrays import spans_to_mask, hash_spans, hash_windows
from holdfast.llm.scratch import ScratchDir
from holdfast.llm.text import Texts
from holdfast.session import ensure_checkpoint_dir
from holdfast.sources.folder import ResultStore
from tests.llm.corpora import words_of


@settings(deadline=None)
@given(st.lists(st.none() | st.text(" \t\n\x0b\x1cab é", max_size=12), max_size=6))
def test_splits_words_on_ascii_whitespace_only(texts):
    words = Texts.of(pa.array(["skipped", *texts], pa.string())[1:]).words()
    decoded_words = [word.decode() for word in words.binaries().to_pylist()]
    assert [
        decoded_words[a:b] for a, b in zip(words.offsets, words.offsets[1:])
    ] == list(map(words_of, texts))


@settings(deadline=None)
@given(st.lists(st.sampled_from([0, 1]), max_size=40))
def test_span_hashes_match_iff_spans_are_equal(values):
    data = np.array(values, np.uint8)
    starts, ends = np.triu_indices(len(data) + 1)
    spans = [data[a:b].tobytes() for a, b in zip(starts, ends)]
    hashes = hash_spans(data, starts, ends).tolist()
    assert len(set(spans)) == len(set(hashes)) == len(set(zip(spans, hashes)))


@given(st.integers(1, 20), st.integers(0, 30))
def test_sliding_window_hashes_match_individual_hashes(width, size):
    values = np.random.default_rng(size).integers(1 << 63, size=size, dtype=np.uint64)
    expected = [
        hash_windows(values[start : start + width], width)[0]
        for start in range(size - width + 1)
    ]
    assert hash_windows(values, width).tolist() == expected


@given(st.lists(st.tuples(st.integers(0, 20), st.integers(1, 5)), max_size=6))
def test_mask_covers_union_of_overlapping_spans(spans):
    starts, lengths = np.array(spans, np.int64).reshape(-1, 2).T
    expected = [
        any(start <= index < start + length for start, length in spans)
        for index in range(25)
    ]
    assert spans_to_mask(25, starts, starts + lengths).tolist() == expected


def test_scratch_dir_removes_intermediate_tables_and_keeps_results(spark):
    scratch_root = ResultStore(spark, ensure_checkpoint_dir(spark)) / "holdfast"
    conf_before = spark.conf.getAll
    names_before = scratch_root.names()
    with ScratchDir(spark) as scratch:
        result = scratch.result(
            scratch.table(spark.range(9)).groupBy(F.col("id") % 3).count()
        )
        assert len(scratch_root.names()) == len(names_before) + 1
    assert (scratch_root.names(), spark.conf.getAll) == (names_before, conf_before)
    assert sorted(result.collect()) == [(0, 3), (1, 3), (2, 3)]
