"""Compute word shingle sets and their SuperMinHash signatures (Ertl, 2017).

Standard MinHash gives each element an independent value for every slot. SuperMinHash gives each element a random
permutation of the slots and assigns the ``j``-th slot a value between ``j`` and ``j + 1``. The slot minima are then
negatively correlated, which lowers the variance of the similarity estimate, and a signature is complete as soon as
all its slots have a value.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from holdfast.llm.arrays import GOLDEN_RATIO_64, distinct_by_row, mix64, row_indices
from holdfast.llm.text import Texts, ngrams

EMPTY = np.iinfo(np.int64).max


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles, and the per-text offsets.

    Only ASCII letters are lowercased. A text shorter than ``width`` words yields one shingle, or none if it has
    no words.
    """
    words = Texts.of(texts).lower_ascii().words()
    word_counts = np.diff(words.offsets)
    pad_counts = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    padded_hashes = np.insert(
        words.hashes(), np.repeat(words.offsets[1:], pad_counts), 0
    )
    shingles, _, offsets = ngrams(
        padded_hashes, words.offsets + np.append(0, np.cumsum(pad_counts)), width
    )
    shingles, _, offsets = distinct_by_row(shingles, offsets)
    return shingles, offsets


def super_minhash(
    elements: np.ndarray, offsets: np.ndarray, n_slots: int, seed: int = 0
) -> np.ndarray:
    """Return a signature of ``n_slots`` values for each set.

    Each value stores the rank ``j`` in its upper 32 bits and a fraction in its lower 32 bits.

    Each step of the Fisher-Yates shuffle is vectorized across elements. Elements are dropped once their signature is
    complete, so permutations are stored only for sets that are incomplete after the first step, which are small.
    """
    signatures = np.full((len(offsets) - 1, n_slots), EMPTY)
    rows = row_indices(offsets)
    permutations, perm_offsets = None, None
    for rank in range(n_slots):
        hashes = mix64(
            elements + (seed * n_slots + rank + 1) * GOLDEN_RATIO_64 % (1 << 64)
        )
        slots = rank + ((hashes >> 32) * (n_slots - rank) >> 32).view(np.int64)
        if rank:
            swap_indices = perm_offsets + slots
            slots = permutations[perm_offsets + slots]
            permutations[swap_indices] = permutations[perm_offsets + rank]
        np.minimum.at(
            signatures.reshape(-1),
            rows * n_slots + slots,
            hashes.view(np.int64) & 0xFFFFFFFF | rank << 32,
        )
        active = np.flatnonzero((signatures.max(axis=1) == EMPTY)[rows])
        if not len(active):
            break
        elements, rows = elements[active], rows[active]
        if rank:
            perm_offsets = perm_offsets[active]
        else:
            perm_offsets = np.arange(len(active)) * n_slots
            permutations = np.tile(
                np.arange(n_slots, dtype=np.min_scalar_type(n_slots)), len(active)
            )
            permutations[perm_offsets + slots[active]] = 0
    return signatures


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each signature band to an LSH bucket key. Equal values in different bands produce different keys."""
    bands = signatures.view(np.uint64).reshape(len(signatures), n_bands, -1)
    keys = np.arange(n_bands, dtype=np.uint64) * GOLDEN_RATIO_64
    for values in np.moveaxis(bands, 2, 0):
        keys = mix64(keys + values)
    return keys
