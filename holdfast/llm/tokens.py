"""Encode blocks of text as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
import string
import zlib
from itertools import chain, pairwise
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from holdfast.errors import SettingsError
from holdfast.llm.arrays import (
    from_binary_array,
    from_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    to_binary_array,
)
from holdfast.llm.text import SPACE, between, is_space

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ENCODER_BLOCK_BYTES = 4 << 20
MEMORY_BYTES = 8 << 20
_CALL_BYTES = 1 << 10
_SPECIAL_TOKEN_PATTERN = r"[<\[][!-~]+"
_PLAIN_WORD_PATTERN = r"^ ?[A-Za-zÀ-ÖØ-öø-žα-ωА-я]+$"
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


def read_tokenizer(path: str | None = None) -> str:
    """Read the tokenizer JSON from ``path``, which defaults to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``.

    It is read on the driver and shipped with the tasks, so executors do not need a copy of the file.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise SettingsError("name a tokenizer file, or set TOKENIZER_DIR")
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )


def _is_plain_byte_level_bpe(tokenizer: Tokenizer) -> bool:
    """Return whether ``tokenizer`` is a plain byte-level BPE whose added tokens are all markers such as ``<|end|>``."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            model.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and all(
            re.fullmatch(_SPECIAL_TOKEN_PATTERN, t.content)
            and not (t.lstrip or t.rstrip or t.single_word)
            for t in added_tokens
        )
    )


def _byte_characters() -> np.ndarray:
    """Return the byte-level BPE byte-to-character table: each byte maps to itself or the next code point above 255."""
    alphabet = np.sort(
        [ord(character) for character in pre_tokenizers.ByteLevel.alphabet()]
    )
    characters = np.arange(256, dtype="<u2")
    characters[~np.isin(characters, alphabet)] = alphabet[alphabet > 255]
    return characters


class Encoder:
    """Per-task tokenizer that returns the same ids as the library, without adding special tokens, truncating or padding.

    A byte-level BPE encodes each word independently, so each distinct word is encoded once and up to
    ``MEMORY_BYTES`` of words are cached. Any other kind of tokenizer encodes whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = _is_plain_byte_level_bpe(self._tokenizer)
        added_tokens = [
            token.content.encode()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._opens_word = np.arange(256) > SPACE
        self._opens_word[
            _WHITESPACE_LEAD_BYTES + [token[0] for token in added_tokens]
        ] = False
        self._ends_word = np.isin(
            np.arange(256),
            list(set(string.punctuation.encode()).difference(*added_tokens)),
        )
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode valid UTF-8 texts, appending ``end_id`` to each, and return the token ids and per-text offsets."""
        ids, offsets = (
            self._encode_words(texts)
            if self._by_words
            else self._ask(texts.fill_null("").to_pylist())
        )
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _ask(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        rows = [
            np.array(encode([text], add_special_tokens=False)[0].ids, np.int32)
            for text in texts
        ]
        return np.concatenate([np.empty(0, np.int32), *rows]), lengths_to_offsets(
            np.array(list(map(len, rows)), np.int64)
        )

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = from_binary_array(texts)
        boundaries = self._edges(data, offsets)
        if self._words.nbytes > MEMORY_BYTES:
            self._forget()
        n_cached = len(self._words)
        dict_encoded = pc.dictionary_encode(
            pa.concat_arrays([self._words, to_binary_array(data, boundaries)])
        )
        self._learn(dict_encoded.dictionary[n_cached:])
        starts, lengths = self._places.take(
            dict_encoded.indices.to_numpy()[n_cached:], axis=0
        ).T
        return (
            self._ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[np.searchsorted(boundaries, offsets)],
        )

    def _edges(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Find boundaries no token crosses: before the last whitespace ahead of a word, and between letter and punctuation."""
        is_letter = between(data | 0x20, "a", "z")
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(is_space(data[:-1]))
        ends = np.flatnonzero(is_letter[:-1] & ~is_letter[1:]) + 1
        is_boundary[offsets] = True
        precedes_word = self._opens_word[data[spaces + 1]] & ~is_boundary[spaces + 1]
        is_boundary[spaces[precedes_word]] = is_boundary[
            ends[self._ends_word[data[ends]]]
        ] = True
        return np.flatnonzero(is_boundary)

    def _forget(self) -> None:
        """Reset the word cache. ``_places`` holds the start and length in ``_ids`` of each entry in ``_words``."""
        self._words, self._ids, self._places = (
            pa.array([], pa.binary()),
            np.empty(0, np.int32),
            np.empty((0, 2), int),
        )

    def _learn(self, words: pa.BinaryArray) -> None:
        """Encode new words in bulk and cache them, using each token's byte length to assign the ids to words."""
        is_plain = pc.match_substring_regex(
            words.view(pa.string()), _PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        ids = np.concatenate(
            [
                self._merge_only(words.filter(is_plain)),
                self._split_and_merge(words.filter(~is_plain)),
            ]
        )
        order = np.argsort(~is_plain, kind="stable")
        id_spans = np.empty((len(words), 2), int)
        word_offsets = lengths_to_offsets(pc.binary_length(words).to_numpy()[order])
        offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), word_offsets
        )
        id_spans[order] = np.column_stack(
            [len(self._ids) + offsets[:-1], np.diff(offsets)]
        )
        self._words, self._ids = pa.concat_arrays([self._words, words]), np.concatenate(
            [self._ids, ids]
        )
        self._places = np.concatenate([self._places, id_spans])

    def _merge_only(self, words: pa.BinaryArray) -> np.ndarray:
        """Encode runs of letters directly with the BPE model. Pre-tokenization never splits them, and this is twice as fast."""
        data, offsets = from_binary_array(words)
        byte_level_words = (
            np.insert(_byte_characters()[data], offsets[1:], SPACE)
            .tobytes()
            .decode("utf-16-le")
            .split()
        )
        tokens = chain.from_iterable(
            map(self._tokenizer.model.tokenize, byte_level_words)
        )
        return np.fromiter(map(attrgetter("id"), tokens), np.int32)

    def _split_and_merge(self, words: pa.BinaryArray) -> np.ndarray:
        """Encode words with the full tokenizer pipeline.

        A word that starts with whitespace encodes the same regardless of the preceding word, so many can share one call.
        """
        data, offsets = from_binary_array(words)
        starts = offsets[:-1]
        can_concat = (
            (np.diff(offsets) > 1)
            & is_space(data[starts])
            & self._opens_word[data.take(starts + 1, mode="clip")]
        )
        chunk_offsets = offsets[
            run_offsets(np.cumsum(~can_concat), starts // _CALL_BYTES)
        ]
        return self._ask(
            to_binary_array(data, chunk_offsets).view(pa.string()).to_pylist()
        )[0]


def checksums(column: pa.ListArray) -> list[int]:
    """Return the CRC-32 of each list of token ids, serialized as little-endian unsigned 32-bit integers."""
    ids, offsets = from_list_array(column)
    ids = ids.astype("<u4")
    return [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets.tolist())]
