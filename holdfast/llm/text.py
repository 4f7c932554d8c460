"""Represent a block of texts as a single UTF-8 byte array, and its words as spans of that array."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdfast.llm.arrays import (
    from_binary_array,
    hash_spans,
    hash_windows,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    to_binary_array,
)

NEWLINE, SPACE = 0x0A, 0x20


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return data - ord(first) <= ord(last) - ord(first)


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == SPACE) | between(data, "\t", "\r")


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return data | between(data, "A", "Z").view(np.uint8) * 0x20


@dataclass(frozen=True)
class Words:
    """Word spans in a byte array. Word ``i`` is ``data[starts[i]:ends[i]]``, and ``offsets`` groups words by text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def binaries(self) -> pa.BinaryArray:
        words_and_gaps = to_binary_array(
            self.data,
            np.append(np.column_stack([self.starts, self.ends]), len(self.data)),
        )
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))


@dataclass(frozen=True)
class Texts:
    """Concatenated texts, each with a newline appended so that no word or line crosses a text boundary."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Build from a string or binary column, treating nulls as empty texts."""
        return cls(
            *from_binary_array(
                pc.binary_join_element_wise(
                    column.cast(pa.binary()).fill_null(b""), b"", b"\n"
                )
            )
        )

    @classmethod
    def caseless(cls, column: pa.Array) -> Texts:
        """Build from a column of valid UTF-8, applying Unicode lowercasing."""
        return cls.of(pc.utf8_lower(column))

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def ends(self) -> np.ndarray:
        return self.offsets[1:] - 1

    def lower_ascii(self) -> Texts:
        return Texts(lower_ascii(self.data), self.offsets)

    def words(self) -> Words:
        """Split on ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return."""
        return self._runs(~is_space(self.data))

    def terms(self) -> Words:
        """Split into runs of letters and digits, treating ASCII, Latin-1 and general punctuation as separators."""
        data = self.data
        is_term = (
            between(data | 0x20, "a", "z") | between(data, "0", "9") | (data >= 0x80)
        )
        latin1_punct = np.flatnonzero(data[:-1] == 0xC2)
        punct_candidates = np.flatnonzero(data[:-2] == 0xE2)
        is_term[latin1_punct[:, None] + np.arange(2)] = False
        is_term[
            punct_candidates[data[punct_candidates + 1] == 0x80, None] + np.arange(3)
        ] = False
        return self._runs(is_term)

    def _runs(self, mask: np.ndarray) -> Words:
        boundaries = np.flatnonzero(np.diff(mask, prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return Words(self.data, starts, ends, np.searchsorted(starts, self.offsets))


def ngrams(
    hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash and start index of every word n-gram within a text, and the offsets that group them by text."""
    counts = np.maximum(np.diff(offsets) - n + 1, 0)
    starts = concat_ranges(offsets[:-1], counts)
    return mix64(hash_windows(hashes, n)[starts]), starts, lengths_to_offsets(counts)
