"""Define when a document contains a benchmark item, and which spaced seeds guarantee detection."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations


def mask_offsets(mask: str) -> list[int]:
    """Return the offsets of the set bits in a mask."""
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """A rule requiring a minimum number of words to match by position within one window.

    An item shorter than the window is compared in full, with the same proportion of mismatches
    allowed, rounded down. Any item with at least one word can therefore be detected.

    Attributes:
        agreeing_words: the number of words in the window that must match.
        substitutions: the number of additional words that may differ.
        masks: the spaced seeds. They are rejected if any valid overlap would go undetected.
        lighter_masks: fallback seed sets for shorter items. Each length uses the first set that
            guarantees detection.
    """

    agreeing_words: int = 13
    substitutions: int = 3
    masks: tuple[str, ...] = ("1110111", "110010000111")
    lighter_masks: tuple[tuple[str, ...], ...] = (
        ("1111", "11011"),
        ("111",),
        ("11",),
        ("1",),
    )

    def __post_init__(self) -> None:
        if not self._are_sure(self.masks, self.stretch):
            raise ValueError(
                f"No mask finds some overlaps of {self.agreeing_words} words"
            )

    @property
    def stretch(self) -> int:
        """The window size: the maximum number of words that an overlap needs to span."""
        return self.agreeing_words + self.substitutions

    def needed(self, window_size: int) -> int:
        """Return the number of matches required when comparing ``window_size`` words."""
        return window_size - window_size * self.substitutions // self.stretch

    def masks_for(self, window_size: int) -> tuple[str, ...]:
        """Return the first set of masks that detects every overlap within ``window_size`` words."""
        for masks in (self.masks, *self.lighter_masks):
            if self._are_sure(masks, window_size):
                return masks
        raise ValueError(
            f"No mask finds some overlaps with items of {window_size} words"
        )

    def layouts_around_seeds(self, window_size: int) -> Iterator[tuple[str, list[int]]]:
        """For each match layout, yield a mask that hits it and its positions relative to the hit."""
        masks = self.masks_for(window_size)
        for layout in self._layouts(window_size):
            mask, hit_start = next(_find_mask_hits(masks, layout))
            yield mask, [position - hit_start for position in layout]

    def _layouts(self, window_size: int) -> Iterator[list[int]]:
        min_matches = self.needed(window_size)
        for length in range(min_matches, window_size + 1):
            for mismatches in combinations(range(1, length - 1), length - min_matches):
                yield [
                    position for position in range(length) if position not in mismatches
                ]

    def _are_sure(self, masks: Sequence[str], window_size: int) -> bool:
        return all(
            any(_find_mask_hits(masks, layout)) for layout in self._layouts(window_size)
        )


def _find_mask_hits(
    masks: Sequence[str], layout: list[int]
) -> Iterator[tuple[str, int]]:
    for mask in masks:
        yield from (
            (mask, start)
            for start in layout
            if all(start + offset in layout for offset in mask_offsets(mask))
        )
