"""Encode texts as token ids with a tokenizer from the ``tokenizers`` library."""

import itertools
from array import array
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.models import Model

from isopleth.llm.words import Words, bytes_and_offsets

# The dtype of token ids in all binary columns.
TOKEN_ID_DTYPE = np.dtype("<u4")
# Distinct words grow sublinearly with text size, so encoding benefits from larger slices than other vectorised code.
ENCODING_SLICE_BYTES = 4 << 20
_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_BYTES = 64
_WORDS_PER_CALL = 256
_MARKER = "\x01"
# Latin, Greek and Cyrillic letters, no two of which combine under Unicode normalisation.
_LETTERS = [letter for letter in map(chr, range(0x500)) if letter.isalpha()]
_CLOSING_MARKS = ".,;:!?"


class TextEncoder:
    """Encodes texts with a tokenizer file and an end-of-document id. Only the constructing process needs the file.

    Set ``word_by_word`` for a tokenizer that drops whitespace and never merges across it. Each distinct word is
    then encoded once and cached, which gives the same ids in a fraction of the time.
    """

    def __init__(self, path: str, end_id: int, word_by_word: bool = False):
        self.definition = Path(path).read_text(encoding="utf-8")
        self.end_id = end_id
        self.word_by_word = word_by_word
        self._cache: dict[bytes, bytes] = {}

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _model(self) -> Model:
        return self.tokenizer.model

    @cached_property
    def largest_id(self) -> int:
        return max(self.end_id, *self.tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, each terminated by ``end_id``, and the texts' offsets."""
        if self.word_by_word:
            words = Words(texts)
            dict_array = words.values.dictionary_encode()
            encoded = self._encode_words(
                dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
            )
            data, offsets = bytes_and_offsets(
                pa.array(encoded, pa.large_binary()).take(dict_array.indices)
            )
            offsets = offsets[words.bounds]
        else:
            encoded = [self._ids(text).tobytes() for text in texts.to_pylist()]
            data, offsets = bytes_and_offsets(pa.array(encoded, pa.large_binary()))
        offsets = offsets // TOKEN_ID_DTYPE.itemsize
        return np.insert(
            data.view(TOKEN_ID_DTYPE), offsets[1:], self.end_id
        ), offsets + np.arange(len(offsets))

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            TOKEN_ID_DTYPE,
        )

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        encoded = list(map(self._cache.get, words))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        for i in cache_misses:
            encoded[i] = self._encode_plain(words[i].decode())
        for indices in itertools.batched(
            [i for i in cache_misses if encoded[i] is None], _WORDS_PER_CALL
        ):
            for i, ids in zip(
                indices, self._encode_together([words[i] for i in indices])
            ):
                encoded[i] = ids
        # Common words appear early, so a full cache stops accepting entries instead of evicting.
        to_cache = cache_misses[: _MAX_CACHED_WORDS - len(self._cache)]
        self._cache |= {
            words[i]: encoded[i]
            for i in to_cache
            if len(words[i]) <= _MAX_CACHED_WORD_BYTES
        }
        return encoded

    def _pieces(self, text: str) -> list[str]:
        """Normalise and pre-tokenise a text into the pieces that the tokenizer passes to its model."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        return [
            piece
            for piece, _ in pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(text) if normalizer else text
            )
        ]

    @cached_property
    def _plain_parts(self) -> tuple[frozenset[str], dict[int, str], dict[str, bytes]]:
        """Fast-path tables: letters that don't split a word, their normalised forms, and trailing punctuation ids."""
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        if any(
            set(token.content) <= {*_LETTERS, *_CLOSING_MARKS} for token in added_tokens
        ):
            return frozenset(), {}, {}
        normalized = {letter: "".join(self._pieces(letter)) for letter in _LETTERS}
        plain_letters = {
            letter: text
            for letter, text in normalized.items()
            if self._pieces(f"a{letter}a") == [f"a{text}a"]
        }
        punctuation_ids = {
            mark: self._ids(mark).tobytes()
            for mark in _CLOSING_MARKS
            if self._pieces(f"a{mark}") == ["a", mark]
        }
        return frozenset(plain_letters), str.maketrans(plain_letters), punctuation_ids

    def _encode_plain(self, word: str) -> bytes | None:
        """Encode a word of plain letters and at most one trailing punctuation mark. Return None for any other word.

        This fast path calls the model directly, as normalising and pre-tokenising cost twice as much as merging.
        """
        plain_letters, translation_table, punctuation_ids = self._plain_parts
        stem, suffix_ids = (
            (word[:-1], punctuation_ids[word[-1]])
            if word[-1] in punctuation_ids
            else (word, b"")
        )
        if not plain_letters.issuperset(stem):
            return None
        return (
            array(
                "I",
                [
                    token.id
                    for token in self._model.tokenize(stem.translate(translation_table))
                ],
            ).tobytes()
            + suffix_ids
        )

    def _encode_together(self, words: list[bytes]) -> list[bytes]:
        """Encode words in one call, joined by a separator. Fall back to one call each if the separator is ambiguous."""
        separator_ids = self._ids(_MARKER)
        if len(separator_ids) == 1:
            ids = self._ids(f" {_MARKER} ".encode().join([*words, b""]).decode())
            ends = (
                np.flatnonzero(ids == separator_ids[0]) * TOKEN_ID_DTYPE.itemsize
            ).tolist()
            if len(ends) == len(words):
                data = ids.tobytes()
                starts = [0, *(end + TOKEN_ID_DTYPE.itemsize for end in ends)]
                return [data[start:end] for start, end in zip(starts, ends)]
        return [self._ids(word.decode()).tobytes() for word in words]
