from collections import defaultdict
from itertools import accumulate

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from holdfast.llm import jobs
from holdfast.llm.packing import PackingConfig, assign, pack, assemble_sequences
from tests.llm.corpora import EDGE_CASE_ROWS, to_sorted_tuples, create_documents_df
from tests.llm.test_tokens import crc


def assert_contiguous(pieces):
    """Assert that (key, start, length) pieces are contiguous from 0 for each key. Return the total length per key."""
    spans_by_key = defaultdict(list)
    for key, start, length in sorted(map(tuple, pieces)):
        spans_by_key[key].append((start, length))
    for spans in spans_by_key.values():
        starts, lengths = zip(*spans)
        assert min(lengths) > 0 and list(starts) == list(
            accumulate(lengths[:-1], initial=0)
        )
    return {key: sum(spans[-1]) for key, spans in spans_by_key.items()}


def reference_packing(lengths, config):
    """Pack documents by brute force, scanning every sequence for each document."""
    used_tokens = [0] * -(-sum(lengths) // config.capacity)
    costs = [0.0] * len(used_tokens)
    pieces = []
    pending = [(-length, n, 0) for n, length in enumerate(lengths)]
    while pending:
        pending.sort()
        neg_length, doc_index, start = pending.pop(0)
        candidates = [
            (costs[n], n)
            for n in range(len(used_tokens))
            if used_tokens[n] - neg_length <= config.capacity
        ]
        sequence_id = min(
            candidates or zip(used_tokens, costs, range(len(used_tokens)))
        )[-1]
        piece_length = min(-neg_length, config.capacity - used_tokens[sequence_id])
        pieces.append(
            [sequence_id, used_tokens[sequence_id], doc_index, start, piece_length]
        )
        used_tokens[sequence_id], costs[sequence_id] = used_tokens[
            sequence_id
        ] + piece_length, costs[sequence_id] + config.cost(piece_length)
        pending += [(neg_length + piece_length, doc_index, start + piece_length)] * (
            piece_length < -neg_length
        )
    return sorted(pieces)


@given(st.lists(st.integers(1, 40), max_size=30), st.integers(1, 25))
def test_assigns_each_document_to_lowest_cost_sequence_with_capacity(lengths, capacity):
    config = PackingConfig(capacity, attention_weight=0.25, slack=0)
    pieces = assign(lengths, config)
    assert pieces.tolist() == reference_packing(lengths, config)
    assert assert_contiguous(pieces[:, 2:]) == dict(enumerate(lengths))
    assert max(assert_contiguous(pieces[:, [0, 1, 4]]).values(), default=0) <= capacity


def test_balances_costs_better_than_sequential_packing():
    doc_lengths = np.random.default_rng(0).integers(5, 700, 3000)
    config = PackingConfig(attention_weight=1 / 512)
    sequence_ids, *_, piece_lengths = assign(doc_lengths.tolist(), config).T
    boundaries = np.union1d(
        np.cumsum(doc_lengths), np.arange(0, doc_lengths.sum(), 2048)
    )
    sequential_costs = np.bincount(
        boundaries[:-1] // 2048, config.cost(np.diff(boundaries))
    )[:-1]
    assert (
        np.bincount(sequence_ids, config.cost(piece_lengths)).std()
        < sequential_costs.std() / 5
    )


def test_slack_reduces_document_splits():
    lengths = np.random.default_rng(0).integers(5, 700, 3000).tolist()
    no_slack_count, low_slack_count, high_slack_count = (
        len(assign(lengths, PackingConfig(slack=slack))) for slack in (0, 0.005, 0.01)
    )
    assert no_slack_count > low_slack_count > high_slack_count
    assert high_slack_count < 1.02 * len(lengths)


def test_packs_each_token_of_edge_case_rows_exactly_once(odd_docs, encode):
    pieces = pack(odd_docs, PackingConfig(capacity=100), pool_tokens=500).collect()
    packed_tokens = [
        (piece.doc_id, piece.start + n, token)
        for piece in pieces
        for n, token in enumerate(piece.ids)
    ]
    assert to_sorted_tuples(packed_tokens) == to_sorted_tuples(
        (doc_id, *indexed_token)
        for doc_id, text in EDGE_CASE_ROWS
        for indexed_token in enumerate([*encode(text), 1])
    )
    assert (
        max(
            assert_contiguous(
                (p.sequence_id, p.offset, len(p.ids)) for p in pieces
            ).values()
        )
        == 100
    )


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark, encode):
    for texts, n_pad_tokens in ((["a b c", "d"], 10), (["a b c d e", "f"], 0)):
        pieces_df = pack(
            create_documents_df(spark, enumerate(texts)).coalesce(1),
            PackingConfig(capacity=16),
        )
        (sequence,) = assemble_sequences(pieces_df, 16, pad_id=9).collect()
        assert sequence.ids == [
            *encode(texts[0]),
            1,
            *encode(texts[1]),
            1,
            *[9] * n_pad_tokens,
        ]
        assert sequence.lengths == [len(encode(text)) + 1 for text in texts]


def test_empty_input_returns_no_sequences(no_docs):
    assert assemble_sequences(pack(no_docs)).collect() == []


def test_job_packs_all_documents_with_low_padding_overhead(
    spark, sample_data, sample_docs, encode
):
    tokens_by_doc = {
        doc.doc_id: [*encode(doc.text), 1] for doc in sample_docs.collect()
    }
    pieces = jobs.packed_pieces(spark, sample_data).collect()
    assert assert_contiguous(piece[:3] for piece in pieces) == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    for doc_id, start, length, ids_crc32, doc_tokens, *_ in pieces:
        assert (ids_crc32, doc_tokens) == (
            crc(tokens_by_doc[doc_id][start : start + length]),
            len(tokens_by_doc[doc_id]),
        )
    sequence_lengths = assert_contiguous(
        (piece.sequence_id, piece.offset, piece.length) for piece in pieces
    ).values()
    assert max(sequence_lengths) == 2048 and sum(sequence_lengths) > 0.99 * 2048 * len(
        sequence_lengths
    )
