import os
import struct
import zlib
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.orc as orc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from holdfast.llm import jobs, tokens
from holdfast.llm.token_store import build_manifest, write_token_store
from holdfast.llm.tokens import Encoder, read_tokenizer
from tests.llm.corpora import EDGE_CASE_ROWS, to_sorted_tuples, generate_text

EDGE_CASE_STRINGS = [
    *" \n\t\r\x1c\x00 \u0085 　 a'sé1.!<漢😀×яЖς",
    "  ",
    " the",
    "'ll",
    "<|endoftext|>",
]


def crc(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def split_by_offsets(ids, offsets):
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.fixture(scope="module")
def encoder():
    return Encoder(read_tokenizer())


@settings(deadline=None, max_examples=600)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(EDGE_CASE_STRINGS), max_size=14).map("".join),
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, encode, texts):
    assert split_by_offsets(*encoder.encode(pa.array(texts, pa.string()), 7)) == [
        [*encode(text), 7] for text in texts
    ]


def test_trailing_whitespace_is_encoded_independently_of_next_text(encoder, encode):
    texts = ["\n\n", "a\n\n", "b"]
    assert split_by_offsets(*encoder.encode(pa.array(texts), 7)) == [
        [*encode(text), 7] for text in texts
    ]


def test_cache_eviction_does_not_change_token_ids(encoder, encode, monkeypatch):
    monkeypatch.setattr(tokens, "MEMORY_BYTES", 20_000)
    for text in (generate_text(seed % 3, 1500) for seed in range(6)):
        assert split_by_offsets(*encoder.encode(pa.array([text]), 0)) == [
            [*encode(text), 0]
        ]


def test_other_tokenizers_fall_back_to_full_text_encoding():
    path = str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    text = "Some  WORDS, é\n"
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert split_by_offsets(
        *Encoder(read_tokenizer(path)).encode(pa.array([text, None]), 1)
    ) == [[*expected, 1], [1]]


def test_token_store_round_trips_edge_case_rows_in_doc_id_order(
    odd_docs, encode, tmp_path
):
    stored_df = write_token_store(odd_docs, str(tmp_path / "store"))
    assert to_sorted_tuples(
        stored_df.select("doc_id", "ids").collect()
    ) == to_sorted_tuples(
        (doc_id, [*encode(text), 0]) for doc_id, text in EDGE_CASE_ROWS
    )
    rows = [
        row
        for path in sorted(tmp_path.glob("store/*.orc"))
        for row in orc.read_table(path).to_pylist()
    ]
    assert [row["doc_id"] for row in rows] == [
        -9,
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        7,
        8,
        10,
        None,
        None,
    ]
    offsets = accumulate((row["n_tokens"] for row in rows), initial=0)
    expected = [
        (row["doc_id"], offset, len(row["ids"]), crc(row["ids"]))
        for row, offset in zip(rows, offsets)
    ]
    assert to_sorted_tuples(build_manifest(stored_df).collect()) == to_sorted_tuples(
        expected
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(odd_docs, str(tmp_path / "store"))


def test_empty_input_writes_empty_store(no_docs, tmp_path):
    assert (
        build_manifest(write_token_store(no_docs, str(tmp_path / "store"))).collect()
        == []
    )


def test_job_manifest_lists_every_document_with_its_offset(
    spark, sample_data, sample_docs, encode
):
    ids = {doc.doc_id: [*encode(doc.text), 0] for doc in sorted(sample_docs.collect())}
    expected = zip(
        ids,
        accumulate(map(len, ids.values()), initial=0),
        map(len, ids.values()),
        map(crc, ids.values()),
    )
    assert sorted(jobs.token_files(spark, sample_data).collect()) == list(expected)
