"""Batch tokenization with a word-level cache.

A tokenizer that splits on whitespace and discards it gives a word the same ids in any context, so
each distinct word is encoded once. Normalization and pre-tokenization would still dominate the
cost, so *plain* words (letters with at most one trailing punctuation mark) go directly to the
tokenizer's model. The tokenizer is probed to determine whether each optimization is safe, and for
which characters.
"""

import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from kitroom.llm.arrays import as_strings, offsets, split_words

_WORD_CACHE_SIZE = 1_500_000
_TEXTS_PER_CALL = 64
_SPACING_PROBE = "It's  a test,\n\tof 12 34 spaces . . . Über\r\nall ! "
# The Latin, Greek and Cyrillic letters.
_LETTERS = [letter for letter in map(chr, range(0x500)) if letter.isalpha()]
_CLOSING_SIGNS = ".,;:!?"
_ID_LISTS = pa.list_(pa.int32())


class TextEncoder:
    """Produces the same ids as running the tokenizer on whole texts, without special tokens."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spellings = self._plain_letters()
        self._plain_word = (
            f"^[{''.join(map(chr, self._spellings))}]+[{_CLOSING_SIGNS}]?$"
        )
        self._by_word = bool(self._spellings) and self._splits_words_apart()
        self._forget_words()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's offset into it."""
        if self._by_word:
            words, bounds = split_words(texts)
            encoded = self._word_ids(words.dictionary.cast(pa.string())).take(
                words.indices
            )
        else:
            encoded = self._through_tokenizer(texts)
            bounds = slice(None)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[bounds]

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        """Look up each word's ids, splitting plain words into a lowercase stem and punctuation."""
        is_plain = pc.match_substring_regex(words, self._plain_word)
        stripped = pc.ascii_rtrim(words, _CLOSING_SIGNS)
        stems = pc.if_else(
            is_plain, pc.utf8_lower(pc.if_else(is_plain, stripped, "")), words
        )
        punctuated = pc.if_else(
            pc.and_(is_plain, pc.not_equal(stripped, words)), words, ""
        )
        parts = pa.concat_arrays(
            [stems, pc.utf8_slice_codeunits(punctuated, -1)]
        ).dictionary_encode()
        cache_indices = self._remember(parts.dictionary)[parts.indices]
        interleaved = self._ids.take(cache_indices.reshape(2, -1).T.ravel())
        return pa.ListArray.from_arrays(
            interleaved.offsets.to_numpy()[::2], interleaved.values
        )

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Encode uncached words and return each word's cache index. Words must be distinct."""
        if len(self._words) > _WORD_CACHE_SIZE:
            self._forget_words()
        matches = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        indices = np.full(len(words), -1)
        indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)

        misses = np.flatnonzero(indices < 0)
        is_plain = np.array(
            pc.match_substring_regex(words.take(misses), self._plain_word), bool
        )
        plain_words = words.take(misses[is_plain])
        other_words = words.take(misses[~is_plain])
        indices[np.append(misses[is_plain], misses[~is_plain])] = len(
            self._words
        ) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, plain_words, other_words])
        self._ids = pa.concat_arrays(
            [
                self._ids,
                self._through_model(plain_words),
                self._through_tokenizer(other_words),
            ]
        )
        return indices

    def _forget_words(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array([], _ID_LISTS)

    def _through_model(self, stems: pa.Array) -> pa.ListArray:
        tokenize = self._tokenizer.model.tokenize
        ids = []
        id_offsets = [0]
        for pre_token in (
            " ".join(stems.to_numpy(False)).translate(self._spellings).split()
        ):
            ids += [token.id for token in tokenize(pre_token)]
            id_offsets.append(len(ids))
        return pa.ListArray.from_arrays(id_offsets, np.array(ids, np.int32))

    def _through_tokenizer(self, texts: pa.Array) -> pa.ListArray:
        strings, id_lists = as_strings(texts), []
        for start in range(0, len(strings), _TEXTS_PER_CALL):
            batch = strings[start : start + _TEXTS_PER_CALL]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_lists += [encoding.ids for encoding in encodings]
        ids = np.fromiter(chain.from_iterable(id_lists), np.int32)
        return pa.ListArray.from_arrays(offsets(list(map(len, id_lists))), ids)

    def _pieces(self, text: str) -> list[str]:
        """Normalize and pre-tokenize a text into the inputs of the tokenizer's model."""
        normalizer = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if splitter is None
            else [part for part, _ in splitter.pre_tokenize_str(text)]
        )

    def _plain_letters(self) -> dict[int, str]:
        """Map letters to their normalized forms, skipping case-sensitive or word-splitting ones."""
        char_map = {}
        for letter, lower in zip(_LETTERS, pc.utf8_lower(_LETTERS).to_pylist()):
            normalized = "".join(self._pieces(lower))
            is_unsplit = self._pieces("a".join(3 * letter)) == [
                "a".join(3 * [normalized])
            ]
            if is_unsplit and normalized.split() == [normalized]:
                char_map |= dict.fromkeys([ord(letter), ord(lower)], normalized)
        return char_map

    def _splits_words_apart(self) -> bool:
        added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        punctuated = [f"word{punct}" for punct in _CLOSING_SIGNS]
        whole = [_SPACING_PROBE, *punctuated]
        split = [
            *_SPACING_PROBE.split(),
            *chain.from_iterable((w[:-1], w[-1]) for w in punctuated),
        ]
        whole, split = (
            self._through_tokenizer(pa.array(texts)).values for texts in (whole, split)
        )
        return whole == split and not any(
            re.search(rf"\s|{self._plain_word}", t) for t in added
        )
