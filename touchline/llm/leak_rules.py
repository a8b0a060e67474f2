"""Rules for deciding whether a document span aligned with a benchmark item is a leak."""

import math
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from touchline.llm.arrays import counts_to_offsets, span_mask
from touchline.llm.templates import LITERAL, NAME


class AlignedTokens(NamedTuple):
    """A benchmark item's tokens (see ``Tokens``) and the document tokens aligned with them."""

    kinds: np.ndarray
    values: np.ndarray
    sizes: np.ndarray
    found_kinds: np.ndarray
    found_values: np.ndarray


class Match(NamedTuple):
    """An alignment that meets the length and consistency thresholds."""

    is_distinctive: bool
    n_tokens: int
    n_changed_slots: int


@dataclass(frozen=True)
class LeakRules:
    """Thresholds and matching rules for benchmark leak detection.

    Matching windows of ``window`` tokens form an *alignment* if they have the same item-to-document
    offset and are at most ``max_gap`` tokens apart. An item shorter than ``window`` is treated as
    one window. An alignment is a *match* if it covers at least ``min_tokens`` tokens or a
    ``min_share`` fraction of the item, contains a literal word, and at least ``min_consistency`` of
    its slots are consistent: values repeated in the item are also repeated in the document, and
    distinct names remain distinct.

    A match is a *leak* if it is distinctive: it has at least ``distinctive_tokens`` tokens including
    ``distinctive_words`` literal words, or its literal words total at least ``distinctive_bytes``.
    Other matches may be common phrases, so they are reported without flagging the document as
    contaminated.
    """

    window: int = 8
    max_gap: int = 8
    min_tokens: int = 13
    min_share: float = 0.7
    min_consistency: float = 0.85
    distinctive_tokens: int = 5
    distinctive_words: int = 3
    distinctive_bytes: int = 20

    def needed(self, n_item_tokens: int) -> int:
        """Return the minimum number of tokens a match must cover for an item of this length."""
        return min(self.min_tokens, math.ceil(n_item_tokens * self.min_share))

    def alignments(self, starts: np.ndarray, window: int) -> list[np.ndarray]:
        """Merge the windows at ``starts`` into alignments and return the positions each covers."""
        if not len(starts):
            return []
        positions = np.flatnonzero(
            span_mask(starts, starts + window, starts[-1] + window)
        )
        return np.split(
            positions, np.flatnonzero(np.diff(positions) > self.max_gap + 1) + 1
        )

    def best_match(
        self, aligned: AlignedTokens, window: int, n_required: int
    ) -> Match | None:
        """Return the longest distinctive match, falling back to the longest match, or ``None``."""
        is_slot = aligned.kinds != LITERAL
        is_unchanged = aligned.values == aligned.found_values
        match_cumsum = counts_to_offsets(
            (aligned.kinds == aligned.found_kinds) & (is_slot | is_unchanged)
        )
        starts = np.flatnonzero(
            match_cumsum[window:] - match_cumsum[:-window] == window
        )
        matches = []
        for positions in self.alignments(starts, window):
            literal_sizes = aligned.sizes[positions[~is_slot[positions]]]
            if (
                len(positions) >= n_required
                and len(literal_sizes)
                and self._is_consistent(aligned, positions)
            ):
                is_distinctive = int(literal_sizes.sum()) >= self.distinctive_bytes or (
                    len(positions) >= self.distinctive_tokens
                    and len(literal_sizes) >= self.distinctive_words
                )
                matches.append(
                    Match(
                        is_distinctive,
                        len(positions),
                        int(sum(~is_unchanged[positions])),
                    )
                )
        return max(
            matches,
            key=lambda match: (*match[:2], -match.n_changed_slots),
            default=None,
        )

    def _is_consistent(self, aligned: AlignedTokens, positions: np.ndarray) -> bool:
        """Check whether enough of the slots are substituted consistently.

        Each value maps to its most frequent replacement, and names must map one-to-one. Multi-word
        slots at either boundary are ignored because they may include surrounding text.
        """
        slots = positions[aligned.kinds[positions] != LITERAL]
        is_boundary = (slots == positions[0]) | (slots == positions[-1])
        slots = slots[~is_boundary | (aligned.found_values[slots] & 1 == 0)]
        substitutions = Counter(
            zip(
                aligned.kinds[slots], aligned.values[slots], aligned.found_values[slots]
            )
        )
        mapped_values = set()
        used_names = set()
        n_consistent = 0
        for (kind, value, replacement), count in substitutions.most_common():
            if (kind, value) not in mapped_values and (
                kind,
                replacement,
            ) not in used_names:
                n_consistent += count
                mapped_values.add((kind, value))
                if kind == NAME:
                    used_names.add((kind, replacement))
        return n_consistent >= len(slots) * self.min_consistency
