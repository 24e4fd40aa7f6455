"""Word shingles and their parity sketches.

Each shingle flips one bit of a very wide sketch, indexed by its 64-bit hash. Shared shingles cancel
out between two sketches, so their Hamming distance is a lower bound on the size of the sets'
symmetric difference. The bound still holds if sketches are folded to fewer bits or compared block
by block.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from kitroom.llm.arrays import as_bytes, split_words

_BLOCKS_PER_DIFFERENCE = 1.35
_FOLDED_BITS_PER_SHINGLE = 2
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return sorted, distinct hashes of each text's ``width``-word shingles, ASCII-lowercased.

    A text with fewer than ``width`` words has one shingle, and a text with no words has none.
    """
    words, offsets = split_words(pc.ascii_lower(texts))
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, as_bytes(words.dictionary)), np.uint64
    )
    multipliers = np.array(
        [xxh3_64_intdigest(b"", position) | 1 for position in range(width)], np.uint64
    )
    return [
        (
            _sorted_distinct(np.correlate(hashes, multipliers[: len(hashes)]))
            if len(hashes)
            else hashes
        )
        for hashes in np.split(word_hashes[words.indices], offsets[1:-1])
    ]


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])]


@dataclass(frozen=True)
class Sketcher:
    """Partitions sketches into blocks for a Jaccard threshold of ``percent``.

    A set belongs to the lowest size band ``b`` for which it has at most ``2**b`` shingles. A pair
    is compared in the band of its larger set, where both sketches use the same block boundaries.
    There are more blocks than can differ between similar sets.
    """

    percent: int

    def all_blocks(self, shingles: np.ndarray) -> list[dict]:
        """Return each band's block ``keys`` and the number that may differ (``tolerance``)."""
        return [
            {"tolerance": tolerance, "keys": self._blocks(shingles, band)[0]}
            for band, tolerance in self._bands(len(shingles))
        ]

    def fullest_blocks(self, shingles: np.ndarray) -> list[dict]:
        """Like :meth:`all_blocks`, but keep only the blocks with the most shingles.

        Each band keeps ``tolerance`` blocks plus a band-specific margin (prefix filtering). Equal
        blocks have equal shingle counts, so similar sets still share at least that margin of the
        retained blocks.
        """
        prefixes = []
        for band, tolerance in self._bands(len(shingles)):
            keys, shingle_counts = self._blocks(shingles, band)
            top_indices = np.argsort(-shingle_counts, kind="stable")[
                : tolerance + 1 + len(keys) // 24
            ]
            prefixes.append({"tolerance": tolerance, "keys": keys[top_indices]})
        return prefixes

    def may_be_similar(self, left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
        """Return a boolean matrix of the set pairs that pass the Hamming distance filter."""
        left_sizes = set_sizes(left)
        right_sizes = set_sizes(right)
        max_size = max(left_sizes.max(), right_sizes.max())
        n_bits = 64 * (1 + _FOLDED_BITS_PER_SHINGLE * max_size // 64)
        right_sketches = _build_folded_sketches(right, n_bits)
        distances = [
            np.bitwise_count(left_sketch ^ right_sketches).sum(axis=1)
            for left_sketch in _build_folded_sketches(left, n_bits)
        ]
        return np.array(distances) <= self._max_difference(
            left_sizes[:, None], right_sizes
        )

    def _max_difference(
        self, size: int | np.ndarray, other_size: int | np.ndarray
    ) -> int | np.ndarray:
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)

    def _bands(self, size: int) -> list[tuple[int, int]]:
        if not size:
            return []
        max_match_size = size * 100 // self.percent
        bands = range((size - 1).bit_length(), (max_match_size - 1).bit_length() + 1)
        return [
            (band, self._max_difference(size, min(max_match_size, 2**band)))
            for band in bands
        ]

    def _blocks(self, shingles: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each block's key (XOR of its position and shingle hashes) and shingle count."""
        n_blocks = (
            int(_BLOCKS_PER_DIFFERENCE * self._max_difference(2**band, 2**band)) + 1
        )
        block_indices = np.arange(n_blocks, dtype=np.uint64)
        offsets = np.append(
            np.searchsorted(shingles, block_indices * ((2**64 - 1) // n_blocks)),
            len(shingles),
        )
        parity = np.append(np.uint64(0), np.bitwise_xor.accumulate(shingles))[offsets]
        keys = parity[:-1] ^ parity[1:] ^ (block_indices * 64 + band) * _HASH_MULTIPLIER
        return keys.view(np.int64), offsets[1:] - offsets[:-1]


def set_sizes(sets: pa.ListArray) -> np.ndarray:
    """Return the number of shingles in each set."""
    return sets.value_lengths().to_numpy().astype(np.int64)


def _build_folded_sketches(sets: pa.ListArray, n_bits: int) -> np.ndarray:
    word_indices, bit_indices = np.divmod(sets.flatten().to_numpy() % n_bits, 64)
    sketches = np.zeros((len(sets), n_bits // 64), np.uint64)
    row_indices = pc.list_parent_indices(sets).to_numpy()
    np.bitwise_xor.at(
        sketches,
        (row_indices, word_indices),
        np.uint64(1) << bit_indices.astype(np.uint64),
    )
    return sketches
