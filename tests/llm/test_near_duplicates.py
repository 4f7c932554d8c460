import random
from itertools import combinations

import numpy as np
import pytest

from holdfast.llm import near_duplicates
from holdfast.llm.arrays import GOLDEN_RATIO_64, mix64, lengths_to_offsets
from holdfast.llm.components import connected_components
from holdfast.llm.minhash import EMPTY, super_minhash
from holdfast.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from holdfast.llm.scratch import ScratchDir
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_sorted_tuples,
    create_documents_df,
    replace_random_words,
    ascii_lower,
    generate_text,
    words_of,
)


def reference_connected_components(edges):
    components = {}
    for left, right in edges:
        merged = components.get(left, {left}) | components.get(right, {right})
        components.update(dict.fromkeys(merged, merged))
    return {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }


def reference_near_duplicates(rows):
    def get_shingles(text):
        words = words_of(ascii_lower(text))
        return {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        } - {()}

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    pairs = combinations(
        [
            (doc_id, shingles)
            for doc_id, shingles in shingle_sets
            if shingles and doc_id is not None
        ],
        2,
    )
    canonical_ids = reference_connected_components(
        (a, b) for (a, x), (b, y) in pairs if 175 * len(x & y) >= 75 * (len(x) + len(y))
    )
    return to_sorted_tuples(
        (
            doc_id,
            len(shingles),
            canonical_ids.get(doc_id, doc_id),
            doc_id not in canonical_ids,
        )
        for doc_id, shingles in shingle_sets
    )


def test_early_stopping_matches_full_permutation_signature():
    n_slots, sizes = 16, np.array([0, 1, 2, 9, 300])
    elements = np.random.default_rng(0).integers(
        1 << 63, size=sizes.sum(), dtype=np.uint64
    )
    expected = np.full((len(sizes), n_slots), EMPTY)
    for row, element in zip(np.repeat(np.arange(len(sizes)), sizes), elements):
        slots = list(range(n_slots))
        for rank, hash_value in enumerate(
            mix64(
                element + np.arange(1, n_slots + 1, dtype=np.uint64) * GOLDEN_RATIO_64
            ).tolist()
        ):
            swap_index = rank + ((hash_value >> 32) * (n_slots - rank) >> 32)
            slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
            expected[row, slots[rank]] = min(
                expected[row, slots[rank]], rank << 32 | hash_value & 0xFFFFFFFF
            )
    assert (
        super_minhash(elements, lengths_to_offsets(sizes), n_slots) == expected
    ).all()


def test_jaccard_estimate_is_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(1).integers(
        1 << 63, size=(2000, 40), dtype=np.uint64
    )
    left, right = (
        super_minhash(subsets.ravel(), np.arange(2001) * 30, 128)
        for subsets in (unions[:, :30], unions[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.004)
    assert estimates.var() < 0.65 * 0.5 * 0.5 / 128


def test_connected_components_merges_chains_and_stars_across_tasks(spark, monkeypatch):
    monkeypatch.setattr("holdfast.llm.components.LINKS_PER_TASK", 50)
    ids = random.Random(2).sample(range(-500, 500), 400)
    chain_edges = zip(ids[:200], ids[1:201])
    star_edges = ((999, node) for node in ids[201:330])
    edges = [*chain_edges, *star_edges, *zip(ids[330::2], ids[331::2]), (7, 7)]
    with ScratchDir(spark) as scratch:
        actual = connected_components(
            spark.createDataFrame(edges, "a long, b long").repartition(8), scratch
        ).collect()
    assert sorted(actual) == sorted(reference_connected_components(edges).items())


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(n_bands=16, band_slots=1)],
    ids=["usual", "crowded"],
)
def test_groups_match_all_pairs_reference(spark, similarity):
    texts = [
        replace_random_words(generate_text(seed, 120), 1 + n % 4, 100 * seed + n)
        for seed in range(3)
        for n in range(40)
    ]
    source_words = generate_text(5, 900).split()
    shared_prefix = generate_text(6, 100)
    texts += [
        " ".join(source_words[start : start + 150]) for start in range(0, 700, 19)
    ]
    texts += [f"{shared_prefix} {generate_text(1000 + n, 10 + n)}" for n in range(40)]
    rows = list(zip(random.Random(3).sample(range(5000), len(texts)), texts))
    result = to_sorted_tuples(
        group_near_duplicates(create_documents_df(spark, rows), similarity).collect()
    )
    assert result == reference_near_duplicates(rows)
    assert 20 < sum(is_kept for *_, is_kept in result) < len(rows) - 50


def test_handles_edge_case_rows_and_similarity_threshold_boundary(spark):
    boundary_texts = [
        generate_text(1, 4 + 100),
        generate_text(1, 4 + 75),
        generate_text(2, 4 + 100),
        generate_text(2, 4 + 74),
        "a b",
        "a  B",
        "É b",
        "é b",
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(boundary_texts, start=20),
        (40, "a b"),
        (40, "é b"),
    ]
    result = to_sorted_tuples(
        group_near_duplicates(create_documents_df(spark, rows)).collect()
    )
    assert result == reference_near_duplicates(rows)
    assert [row[2] for row in result if row[0] in range(20, 28)] == [
        20,
        20,
        22,
        23,
        24,
        24,
        26,
        24,
    ]


def test_large_buckets_need_few_comparisons_per_document(spark, monkeypatch):
    pair_counts = []
    original_verified = near_duplicates._verified

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.select("set", "other").distinct().count())
        return original_verified(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified", count_and_verify)
    near_duplicate_rows = [
        (n, replace_random_words(generate_text(1, 200), 1, n)) for n in range(600)
    ]
    shared_prefix_rows = [
        (n, f"{generate_text(2, 100)} {generate_text(n, 30)}") for n in range(600, 1200)
    ]
    deduplicated_rows = (
        group_near_duplicates(
            create_documents_df(spark, near_duplicate_rows + shared_prefix_rows)
        )
        .filter("kept")
        .collect()
    )
    assert sorted(row.doc_id for row in deduplicated_rows) == [0, *range(600, 1200)]
    assert sum(pair_counts) < 6 * 1200


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark, odd_docs):
    expected_df = create_documents_df(
        spark, dict.fromkeys(row for row in EDGE_CASE_ROWS if row[0] not in (5, 8))
    )
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert (deduplicated_df.dtypes, to_sorted_tuples(deduplicated_df.collect())) == (
        odd_docs.dtypes,
        to_sorted_tuples(expected_df.collect()),
    )


def test_empty_input_returns_no_rows(no_docs):
    assert group_near_duplicates(no_docs).collect() == []
