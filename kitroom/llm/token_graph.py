"""Vectorized extraction of candidate PII tokens and their features from a batch of texts.

A candidate is capitalized, contains a digit, is a name in an email address, or connects two such
tokens (e.g. a hyphen or "van"). Runs of a repeated token and all other tokens serve only as
context. Features are hashes of word forms, affixes, shapes and word classes, taken around the token
and around the contiguous run of candidates that contains it.
"""

import unicodedata
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

from kitroom.llm.arrays import offsets
from kitroom.llm.word_classes import CUE_WORDS

# Number of leading feature templates that describe the word form. The rest describe its context.
FORM_FEATURES = 6

_SPACE, _SIGN, _LOWER, _UPPER, _DIGIT = range(5)
_MAX_CODE_POINT = 0xFFFF
_CONTEXT_WINDOW = 8
# Separate texts with enough padding tokens that no feature reads into an adjacent text.
_PADDING = "\0" * _CONTEXT_WINDOW
_SEGMENT, _MARGIN = 128 << 10, 1 << 10
_HASH_POWERS = np.cumprod(np.full(64, 0x9E3779B97F4A7C15, np.uint64))
_SHAPES = "sign lower short_number number initial long_number code capitals capitalized".split()


class Mentions(NamedTuple):
    """Candidate tokens, ordered by text and position.

    Attributes:
        text: the index of the text that contains the token.
        start, end: the token's code point offsets in that text.
        name: a case- and accent-insensitive hash, or 0 if the token is not a name on its own.
        follows: whether the token immediately follows the previous candidate.
        features: one row per feature template.
    """

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    name: np.ndarray
    follows: np.ndarray
    features: np.ndarray

    def entities(self) -> np.ndarray:
        """Return zero-based entity ids, shared by mentions of the same name in the same text."""
        order = np.lexsort((self.name, self.text))
        name, text = self.name[order], self.text[order]
        is_new = name == 0
        is_new[:1] = True
        is_new[1:] |= (name[1:] != name[:-1]) | (text[1:] != text[:-1])
        return (np.cumsum(is_new) - 1)[np.argsort(order)]


class MentionFinder:
    """Finds candidate tokens and extracts their features using the given word classes."""

    def __init__(self, classes: Mapping[str, Sequence[str]]):
        characters = [chr(code_point) for code_point in range(_MAX_CODE_POINT + 1)]
        self.kinds = np.array(list(map(_classify_character, characters)), np.uint8)
        normalized = [
            ord(unicodedata.normalize("NFD", char.lower())[0]) for char in characters
        ]
        self.plain = np.where(self.kinds == _SPACE, 0, normalized).astype(np.uint32)

        self._class_names = ["unknown", *classes]
        lexicon = _Tokens([" ".join(words) for words in classes.values()], self)
        self._forms, first_indices = np.unique(lexicon.form, return_index=True)
        self._classes = np.append(0, lexicon.text[first_indices] + 1)

    def find(self, texts: Sequence[str], encode: Callable = np.asarray) -> Mentions:
        """Return all candidates, with their features transformed by ``encode``.

        Long texts are processed in overlapping segments, so only candidates accumulate in memory.
        """
        batches = []
        for segments in _iter_segments(texts):
            text_ids, segment_starts = np.array(segments, np.int64).reshape(-1, 2).T
            window_starts = np.maximum(segment_starts - _MARGIN, 0)
            windows = map(slice, window_starts, segment_starts + _SEGMENT + _MARGIN)
            batch = self._mentions(
                _Tokens([texts[i][w] for i, w in zip(text_ids, windows)], self)
            )
            start = batch.start + window_starts[batch.text]
            end = batch.end + window_starts[batch.text]
            in_segment = start - start % _SEGMENT == segment_starts[batch.text]
            metadata = text_ids[batch.text], start, end, batch.name, batch.follows
            batches.append(
                [
                    field[..., in_segment]
                    for field in (*metadata, encode(batch.features))
                ]
            )
        return Mentions(*(np.concatenate(fields, axis=-1) for fields in zip(*batches)))

    def _mentions(self, tokens: "_Tokens") -> Mentions:
        word_class = self._classes[places_in(self._forms, tokens.form)]
        word_class[tokens.is_one_of("\0\n")] = self._class_names.index("stop")
        is_candidate = self._candidates(tokens, word_class)
        idx = np.flatnonzero(is_candidate)
        is_name = (tokens.shape[idx] > _SHAPES.index("initial")) | tokens.names_mailbox[
            idx
        ]
        name = np.where(is_name, tokens.form[idx], 0)
        follows = is_candidate[idx - 1]
        features = _extract_features(tokens, word_class, idx, follows)
        return Mentions(
            tokens.text[idx],
            tokens.start[idx],
            tokens.end[idx],
            name,
            follows,
            features,
        )

    def _candidates(self, tokens: "_Tokens", word_class: np.ndarray) -> np.ndarray:
        def has_class(*class_names: str) -> np.ndarray:
            return np.isin(self._class_names, class_names)[word_class]

        is_dot = tokens.is_one_of(".")
        is_initial = (tokens.shape == _SHAPES.index("initial")) & np.roll(is_dot, -1)
        is_entity_like = (tokens.shape > _SHAPES.index("lower")) & ~has_class(
            *CUE_WORDS
        )
        is_core = (
            is_entity_like | is_initial | tokens.names_mailbox
        ) & ~_flag_repeated_tokens(tokens.form)
        is_infix = tokens.is_attached & np.roll(tokens.is_attached, -1)
        is_connector = has_class("particle", "street") | (
            tokens.is_one_of("-'’") & is_infix
        )
        is_connector |= is_dot & np.roll(is_initial | tokens.names_mailbox, 1)
        return is_core | (is_connector & np.roll(is_core, 1) & np.roll(is_core, -1))


class _Tokens:
    """The word, punctuation and newline tokens of a batch of texts, stored as flat arrays."""

    def __init__(self, texts: Sequence[str], finder: MentionFinder):
        joined = _PADDING + _PADDING.join(texts) + _PADDING
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        code_points = np.minimum(code_points, _MAX_CODE_POINT).astype(np.intp)
        char_types = finder.kinds[code_points]
        self._plain = finder.plain[code_points]
        continues = np.concatenate(
            [[False], (char_types[1:] >= _LOWER) & (char_types[:-1] >= _LOWER)]
        )
        starts = self._starts = np.flatnonzero((char_types != _SPACE) & ~continues)
        ends = self._ends = (
            np.flatnonzero((char_types != _SPACE) & ~np.roll(continues, -1)) + 1
        )

        positions = np.arange(len(code_points)) - np.repeat(
            starts, np.diff(starts, append=len(code_points))
        )
        self.form = np.add.reduceat(self._plain * _HASH_POWERS[positions & 63], starts)
        self.shape = _classify_shapes(char_types, starts, ends - starts)
        self.is_attached = starts == np.roll(ends, 1)
        self._first_point = code_points[starts]

        is_lower = self.shape == _SHAPES.index("lower")
        is_email_dot = (
            self.is_one_of(".")
            & np.roll(self.is_one_of("@"), -2)
            & np.roll(self.is_attached, -1)
        )
        is_email_dot &= np.roll(is_lower, 1) & np.roll(is_lower, -1)
        self.names_mailbox = np.roll(is_email_dot, 1) | np.roll(is_email_dot, -1)

        text_starts = offsets([len(text) + len(_PADDING) for text in texts]) + len(
            _PADDING
        )
        self.text = np.maximum(np.searchsorted(text_starts, starts, "right") - 1, 0)
        self.start, self.end = (
            starts - text_starts[self.text],
            ends - text_starts[self.text],
        )

    def is_one_of(self, chars: str) -> np.ndarray:
        return np.any([self._first_point == ord(char) for char in chars], axis=0)

    def affix(self, idx: np.ndarray, length: int) -> np.ndarray:
        """Hash each token's prefix of ``length`` characters, or its suffix if ``length`` < 0."""
        first = self._starts[idx]
        last = self._ends[idx] - 1
        steps = range(abs(length))
        positions = (first + step if length > 0 else last - step for step in steps)
        return _hash_parts(
            *(self._plain[np.clip(pos, first, last)] for pos in positions)
        )


def places_in(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return each value's one-based index in ``sorted_values``, or 0 if it is missing."""
    indices = np.searchsorted(sorted_values, values, "right").astype(np.int32)
    return np.where(
        np.append(np.uint64(0), sorted_values)[indices] == values, indices, 0
    )


def _extract_features(
    tokens: _Tokens, word_class: np.ndarray, idx: np.ndarray, follows: np.ndarray
) -> np.ndarray:
    form = tokens.form
    class_shape = word_class * len(_SHAPES) + tokens.shape
    run_ids = np.cumsum(~follows) - 1
    first = idx[~follows][run_ids]
    last = idx[~np.roll(follows, -1)][run_ids]
    current = class_shape[idx]
    prev_class = word_class[first - 1]
    next_class = word_class[last + 1]
    length = np.minimum(last - first, 4)
    run_position = _hash_parts(np.minimum(idx - first, 2), np.minimum(last - idx, 2))

    # An out-of-vocabulary (OOV) capitalized word is uninformative in OOV text, e.g. other languages.
    cum_oov = offsets((word_class == 0) & (tokens.shape == _SHAPES.index("lower")))
    oov_count = np.minimum(
        cum_oov[idx + _CONTEXT_WINDOW] - cum_oov[idx - _CONTEXT_WINDOW], 2
    )
    templates = [
        (current,),
        (form[idx],),
        (current, np.minimum(tokens.end[idx] - tokens.start[idx], 12) // 3),
        *((tokens.affix(idx, size),) for size in (3, -2, -3)),
        *((form[pos],) for pos in (first - 2, first - 1, last + 1, last + 2)),
        *((class_shape[pos],) for pos in (first - 3, first - 2, last + 2, last + 3)),
        *((class_shape[pos], length) for pos in (first, last)),
        *((current, class_shape[pos]) for pos in (idx - 1, idx + 1)),
        *((feature, oov_count) for feature in (prev_class, next_class, run_position)),
        (prev_class, tokens.is_attached[first]),
        (next_class, tokens.is_attached[last + 1]),
        (prev_class, next_class, length > 0),
        (word_class[first - 2], prev_class),
        (next_class, word_class[last + 2]),
        (current, run_position),
    ]
    return np.array([_hash_parts(i, *parts) for i, parts in enumerate(templates)])


def _flag_repeated_tokens(forms: np.ndarray) -> np.ndarray:
    """Flag runs of three or more identical word forms, with at most one token between repeats."""
    repeats = {lag: forms == np.roll(forms, lag) for lag in (-2, -1, 1, 2)}
    in_run = sum(repeats.values()) > 1
    return in_run | np.any(
        [mask & np.roll(in_run, lag) for lag, mask in repeats.items()], axis=0
    )


def _hash_parts(*parts: np.ndarray | int) -> np.ndarray:
    hashes = np.ones(1, np.uint64)
    for part in parts:
        hashes = (hashes + np.asarray(part).astype(np.uint64)) * _HASH_POWERS[0]
        hashes ^= hashes >> 29
    return hashes


def _iter_segments(texts: Sequence[str]) -> Iterator[list[tuple[int, int]]]:
    """Yield batches of (text index, start offset) pairs covering about ``_SEGMENT`` characters."""
    segments, num_chars = [], 0
    for text_id, text in enumerate(texts):
        for start in range(0, len(text), _SEGMENT):
            if num_chars >= _SEGMENT:
                yield segments
                segments, num_chars = [], 0
            segments.append((text_id, start))
            num_chars += len(text) - start
    yield segments


def _classify_character(character: str) -> int:
    if character.isalpha() or unicodedata.combining(character):
        return _UPPER if character.isupper() else _LOWER
    if character.isdigit():
        return _DIGIT
    return _SPACE if character.isspace() and character != "\n" else _SIGN


def _classify_shapes(
    char_types: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    num_digits = np.add.reduceat(char_types == _DIGIT, starts, dtype=np.int32)
    num_upper = np.add.reduceat(char_types == _UPPER, starts, dtype=np.int32)
    masks = {
        "sign": char_types[starts] == _SIGN,
        "short_number": (num_digits == lengths) & (lengths <= 2),
        "number": (num_digits == lengths) & (lengths <= 5),
        "long_number": num_digits == lengths,
        "code": num_digits > 0,
        "initial": (num_upper == lengths) & (lengths == 1),
        "capitals": num_upper == lengths,
        "capitalized": char_types[starts] == _UPPER,
    }
    return np.select(
        list(masks.values()), list(map(_SHAPES.index, masks)), _SHAPES.index("lower")
    )
