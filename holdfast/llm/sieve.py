"""A size-capped, single-hash Bloom filter that drops most non-matching rows before a join."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BITS = 1 << 28


def build_bloom_filter(hashes: DataFrame, bits_each: int = 1024) -> np.ndarray:
    """Build a Bloom filter from a column of 64-bit hashes, setting one bit per value.

    The false positive rate is about ``1 / bits_each`` and rises once the size is capped at ``MAX_BITS``. There are
    no false negatives.
    """
    n_bits = min(MAX_BITS, 64 << (hashes.count() * bits_each // 64).bit_length())
    word_index = F.shiftright(F.col("hash").bitwiseAND(n_bits - 1), 6)
    bit_mask = F.expr("shiftleft(1L, int(hash & 63))")
    bitmap_words = (
        hashes.toDF("hash").groupBy(word_index).agg(F.bit_or(bit_mask)).toArrow()
    )
    bloom_filter = np.zeros(n_bits // 64, np.int64)
    bloom_filter[bitmap_words[0].to_numpy()] = bitmap_words[1].to_numpy()
    return bloom_filter


def probe_bloom_filter(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the ``hashes`` that may be present in the Bloom filter."""
    signed_hashes = hashes.view(np.int64)
    return np.flatnonzero(
        bloom_filter[(signed_hashes >> 6) & (len(bloom_filter) - 1)]
        >> (signed_hashes & 63)
        & 1
    )
