"""Minimizer-based text splitting and duplicate window detection.

A window's anchor (minimizer) is the position near its start whose byte n-gram has the lowest hash.
It depends only on the window's content, so identical windows have the same anchor offset and seed
(the bytes after the anchor). Consecutive windows that share an anchor form a piece, bucketed by
the seed's hash. Only suffixes that start at anchors need sorting: about 1% of all suffixes.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from xxhash import xxh3_64_intdigest

from kitroom.llm.deep_shallow import common_prefix_length, sort_suffixes

PIECE_FIELDS = ("start", "length", "reach", "lead", "bucket", "digest")
MIN_WINDOW = 8

_WINDOWS_PER_BATCH = 1 << 16
_POSITION_BITS = 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ByteWindows:
    """Sliding windows of ``length`` bytes over a text."""

    length: int

    @property
    def seed_length(self) -> int:
        """Number of bytes guaranteed to follow the anchor in every window."""
        return max(MIN_WINDOW, self.length // 3, self.length - _WINDOWS_PER_BATCH)

    @property
    def leads(self) -> int:
        """Number of possible anchor offsets within a window."""
        return self.length - self.seed_length + 1

    def pieces(self, text: bytes) -> np.ndarray:
        """Split a text into pieces, returning an array with one row per field in ``PIECE_FIELDS``.

        A piece spans ``length`` bytes from ``start``, with its anchor at offset ``lead``. In
        periodic text, consecutive identical pieces collapse into one, and ``reach`` is the run's end.
        """
        batch_starts = range(0, len(text) - self.length + 1, _WINDOWS_PER_BATCH)
        batches = [
            self._stretch_pieces(text, batch_start) for batch_start in batch_starts
        ]
        return np.hstack([np.empty((len(PIECE_FIELDS), 0), np.int64), *batches])

    def repeated_leads(
        self,
        piece_texts: Sequence[bytes],
        anchor_offsets: Sequence[int],
        buckets: Sequence[range],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's max and min anchor offset among windows shared with another piece.

        Both are -1 if no window is shared. Pieces are sorted by the bytes after the anchor and by
        the reversed bytes before it. Two pieces share a window if, in both orders, their common
        prefix covers the part of the window on that side of the anchor.
        """
        forward = _SuffixArray(
            [text[offset:] for text, offset in zip(piece_texts, anchor_offsets)],
            buckets,
        )
        backward = _SuffixArray(
            [text[:offset][::-1] for text, offset in zip(piece_texts, anchor_offsets)],
            buckets,
        )
        max_offsets, min_offsets = np.full((2, len(piece_texts)), -1)
        for offset in range(self.leads):
            window_keys = backward.classes(offset) * (
                len(piece_texts) + 1
            ) + forward.classes(self.length - offset)
            _, inverse, counts = np.unique(
                window_keys, return_inverse=True, return_counts=True
            )
            is_duplicate = counts[inverse] > 1
            max_offsets[is_duplicate] = offset
            min_offsets[is_duplicate & (min_offsets < 0)] = offset
        return max_offsets, min_offsets

    def _stretch_pieces(self, text: bytes, batch_start: int) -> np.ndarray:
        chunk = text[batch_start : batch_start + _WINDOWS_PER_BATCH + self.length - 1]
        anchors = self._anchors(chunk)
        starts = _find_run_starts(anchors)
        ends = np.append(starts[1:], len(anchors)) + self.length - 1
        anchors = anchors[starts]
        hashes = np.fromiter(
            self._hashes(chunk, starts, anchors, ends), np.uint64
        ).view(np.int64)
        buckets, digests = hashes[0::2], hashes[1::2]
        pieces = np.array(
            [
                batch_start + starts,
                ends - starts,
                ends,
                anchors - starts,
                buckets,
                digests,
            ]
        )
        run_starts = _find_run_starts(digests)
        pieces = pieces[:, run_starts]
        pieces[PIECE_FIELDS.index("reach")] = batch_start + np.maximum.reduceat(
            ends, run_starts
        )
        return pieces

    def _anchors(self, chunk: bytes) -> np.ndarray:
        """Find each window's anchor with a sliding minimum over spans that double in length."""
        num_ngrams = len(chunk) - self.seed_length + 1
        ngrams = np.ndarray(num_ngrams, "<u8", chunk, strides=1)
        minima = (
            ngrams * _HASH_MULTIPLIER >> _POSITION_BITS << _POSITION_BITS
            | np.arange(num_ngrams, dtype="u8")
        )
        span = 1
        while span < self.leads:
            step = min(span, self.leads - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span += step
        return (minima & (2**_POSITION_BITS - 1)).view(np.int64)

    def _hashes(self, chunk: bytes, *columns: np.ndarray) -> Iterator[int]:
        seed_length = self.seed_length
        for start, anchor, end in zip(*(column.tolist() for column in columns)):
            yield xxh3_64_intdigest(chunk[anchor : anchor + seed_length])
            yield xxh3_64_intdigest(chunk[start:end], anchor - start)


class _SuffixArray:
    """Suffix array sorted within each bucket, with a longest common prefix (LCP) array."""

    def __init__(self, suffixes: list[bytes], buckets: Sequence[range]):
        order = [
            index for bucket in buckets for index in sort_suffixes(suffixes, bucket)
        ]
        lcp_lengths = (
            common_prefix_length(suffixes[a], suffixes[b]) for a, b in pairwise(order)
        )
        self._shared = np.array([0, *lcp_lengths])
        self._rank = np.argsort(order)

    def classes(self, prefix_length: int) -> np.ndarray:
        """Return a class id per suffix; neighbours with equal first ``prefix_length`` bytes share one."""
        return np.cumsum(self._shared < prefix_length)[self._rank]


def _find_run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
