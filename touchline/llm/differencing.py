"""Diff a page against its neighbours, line by line.

Each pair of pages is aligned twice by longest common subsequence (LCS). Aligning line texts finds
the template's static text. Aligning the lines' DOM locations (``place``) finds its *slots*: a menu,
advert or footer is the same slot on every page, even if its text and line count change. A slot is a
run of consecutive lines with the same location in the same element.
"""

from collections.abc import Sequence

import numpy as np
import xxhash

from touchline.llm.markup import Line

# Per-line fingerprint used to compare pages.
OUTLINE = np.dtype(
    [("text", "<u8"), ("place", "<u4"), ("size", "<u4"), ("opens_slot", "?")]
)

# Per-line features from the comparison with neighbouring pages:
# - ``is_repeated``: the text aligns with every neighbour.
# - ``is_fixed``: there are multiple neighbours, all with it at the same offset from a slot boundary.
# - ``in_shared_slot``: the DOM location aligns with at least one neighbour.
# - ``in_new_place``: no neighbour has this DOM location.
# - ``varying``: the line's share of the characters in its slot that only the neighbours have.
_FINDINGS = ("is_repeated", "is_fixed", "in_shared_slot", "in_new_place")
EVIDENCE = np.dtype([*((name, "?") for name in _FINDINGS), ("varying", "<f4")])


def build_outline(lines: Sequence[Line]) -> np.ndarray:
    """Build the ``OUTLINE`` array for a page."""
    entries, prev_slot = [], None
    for text, block, is_links in lines:
        slot = block.place ^ is_links, block.outer
        entries.append(
            (xxhash.xxh3_64_intdigest(text) >> 1, slot[0], len(text), slot != prev_slot)
        )
        prev_slot = slot
    return np.array(entries, OUTLINE)


def compare_outlines(
    outline: np.ndarray, neighbours: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute per-line ``EVIDENCE`` by comparing ``outline`` with zero or more neighbours."""
    slots, places, offsets = _assign_slots(outline)
    (n_repeats, n_fixed), varying = np.zeros((2, len(outline)), int), np.zeros(
        len(places)
    )
    shared_places, seen_places = set(), set()
    for other in neighbours:
        other_slots, other_places, other_offsets = _assign_slots(other)
        indices, other_indices = _lcs_positions(
            outline["text"].tolist(), other["text"].tolist()
        )
        n_repeats[indices] += 1
        same_place = outline["place"][indices] == other["place"][other_indices]
        n_fixed[indices] += same_place & (
            offsets[indices] == other_offsets[other_indices]
        ).any(axis=1)
        unmatched_sizes = other["size"].copy()
        unmatched_sizes[other_indices] = 0
        slot_sizes = np.bincount(other_slots, unmatched_sizes)
        seen_places.update(other_places)
        # Repeat the alignment to match slots that were reordered.
        remaining = places.copy()
        while (pairs := _lcs_positions(remaining, other_places))[0]:
            varying[pairs[0]] += slot_sizes[pairs[1]]
            shared_places.update(places[i] for i in pairs[0])
            remaining = [-1 if place in shared_places else place for place in remaining]

    evidence = np.zeros(len(outline), EVIDENCE)
    line_places = outline["place"].tolist()
    evidence["is_repeated"] = n_repeats >= max(len(neighbours), 1)
    evidence["is_fixed"] = n_fixed >= max(len(neighbours), 2)
    evidence["in_shared_slot"] = [place in shared_places for place in line_places]
    evidence["in_new_place"] = [place not in seen_places for place in line_places]
    evidence["varying"] = varying[slots] / np.bincount(slots)[slots]
    return evidence


def _assign_slots(lines: np.ndarray) -> tuple[np.ndarray, list[int], np.ndarray]:
    """Return each line's slot, each slot's location, and each line's offsets to its slot bounds."""
    slots = np.cumsum(lines["opens_slot"]) - 1
    starts = np.flatnonzero(lines["opens_slot"])
    bounds = np.append(starts, len(lines))[slots[:, None] + [0, 1]]
    return (
        slots,
        lines["place"][starts].tolist(),
        bounds - np.arange(len(lines))[:, None],
    )


def _lcs_positions(left: list[int], right: list[int]) -> tuple[list[int], list[int]]:
    """Return the indices of a longest common subsequence in both inputs."""
    left_indices = common_subsequence(left, right)
    right_indices = [-1]
    for i in left_indices:
        right_indices.append(right.index(left[i], right_indices[-1] + 1))
    return left_indices, right_indices[1:]


def common_subsequence(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the indices in ``left`` of an LCS, using Hirschberg's linear-space algorithm."""
    common = set(left) & set(right)
    indices = [i for i, value in enumerate(left) if value in common]
    left, right = [left[i] for i in indices], [
        value for value in right if value in common
    ]
    if left == right or len(left) <= 1:
        return indices
    mid = len(left) // 2
    forward = _lcs_lengths(left[:mid], right)
    backward = _lcs_lengths(left[mid:][::-1], right[::-1])
    split = int(np.argmax(forward + backward[::-1]))
    return [
        *(indices[i] for i in common_subsequence(left[:mid], right[:split])),
        *(indices[mid + i] for i in common_subsequence(left[mid:], right[split:])),
    ]


def _lcs_lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``."""
    values = np.array(right)
    row = np.zeros(len(right) + 1, np.int32)
    for value in left:
        row[1:] = np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (values == value))
        )
    return row
