"""Benchmark overlap rules and the spaced seeds that detect overlaps without false negatives.

A seed is a mask such as `##-#`: it hashes the words under `#` and ignores those under `-`. The masks are
chosen so that, wherever the substitutions fall in a window, at least one mask avoids them all. See Burkhardt and
Kärkkäinen, "Better Filtering with Gapped q-Grams" (2003).
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from porchlight.errors import ConfigurationError


def mask_positions(mask: str) -> list[int]:
    return [position for position, char in enumerate(mask) if char == "#"]


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as `window` consecutive words of a benchmark item with at most `substitutions` mismatches.

    A shorter item is a single window and must match exactly and in full. Case and punctuation are ignored, and
    in scripts written without spaces every character counts as a word. Masks that could miss an overlap are
    rejected. Increase `min_item_words` to exclude trivial benchmark items such as "yes".
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("#####-#", "#-##---###")
    min_item_words: int = 1

    def __post_init__(self) -> None:
        position_sets = list(map(set, self.placements(self.window)))
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(
                positions.isdisjoint(substituted) for positions in position_sets
            ):
                raise ConfigurationError(
                    f"the masks would miss a window with substitutions at {substituted}"
                )

    def masks_for(self, width: int) -> tuple[str, ...]:
        """Return the masks needed to detect a window of this width. An exact match needs only one."""
        eligible_masks = tuple(mask for mask in self.masks if len(mask) <= width) or (
            "#" * width,
        )
        return eligible_masks if width == self.window else eligible_masks[:1]

    def placements(self, width: int) -> list[list[int]]:
        """Return the word positions hashed by each mask in `masks_for(width)` at each shift within the window."""
        return [
            [shift + position for position in mask_positions(mask)]
            for mask in self.masks_for(width)
            for shift in range(width - len(mask) + 1)
        ]
