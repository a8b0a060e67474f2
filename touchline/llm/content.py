"""Select a page's main content lines based on what it shares with neighbouring pages.

The article is itself a template slot, but the one that varies most between pages. The *region* with
the most varying text is therefore kept, and the other shared slots are removed. Repeated text
within the region is also removed, except for quoted paragraphs: those surrounded by the page's
unique prose, or whose position differs between pages.

Markup is a secondary signal. Element names influence region selection and identify boilerplate
slots inside the region, where the names of the region itself and its ancestors are ignored. A line
is classified by markup alone only if no neighbour has its DOM location (``place``).
"""

from collections import Counter, defaultdict
from collections.abc import Sequence

import numpy as np

from touchline.llm.markup import PLAIN, PROSE_TAGS, SUSPECT, Block, Line

_TEXT_TAGS = (PROSE_TAGS - {"td"}) | {"dl", "figure", "ol", "ul"}
_LEAD_TAGS = _TEXT_TAGS - {"h1"}
_PART_TAGS = ("article", "section")

# Repeated text gets a small nonzero weight because a page may duplicate its neighbours.
_REPEATED_WEIGHT = 0.02
# Minimum weights of an additional section and of lead text, relative to the main article element.
_PART_SHARE, _LEAD_SHARE = 0.2, 0.02


def select_main_lines(lines: Sequence[Line], evidence: np.ndarray) -> list[int]:
    """Return the indices of the lines to keep, given their ``EVIDENCE``."""
    if not lines:
        return []
    is_repeated, is_fixed, in_shared_slot, in_new_place, varying = zip(
        *evidence.tolist()
    )
    weights = [
        (
            0
            if is_links
            else (len(text) * (_REPEATED_WEIGHT if repeated else 1) + bonus)
            * block.odds
        )
        for (text, block, is_links), repeated, bonus in zip(lines, is_repeated, varying)
    ]
    tree = _BlockTree(lines, weights)
    region = tree.region()
    marks = tree.marks_within(region)
    has_content_markup = any(block.in_content or block.in_article for block in region)

    def is_content(line: Line) -> bool:
        max_mark = SUSPECT if line.block.tag in PROSE_TAGS else PLAIN
        return line.block in marks and marks[line.block] <= max_mark

    sizes = {
        i: len(line.text)
        for i, line in enumerate(lines)
        if is_content(line) and weights[i]
    }
    unique_indices = [i for i in sizes if not is_repeated[i]]
    is_near_duplicate = 2 * sum(map(sizes.get, unique_indices)) < sum(sizes.values())
    spans = {}
    for i in unique_indices:
        spans.setdefault(lines[i].block.place, [i, i])[1] = i

    def should_keep(i: int, line: Line) -> bool:
        block = line.block
        is_prose = block.tag in PROSE_TAGS or block.place in spans
        first, last = spans.get(block.place, (i, i))
        is_enclosed = first < i < last
        if is_repeated[i]:
            is_headline = block.tag == "h1" and block.in_article
            is_quoted = is_prose and (
                is_enclosed or is_near_duplicate or not is_fixed[i]
            )
            if not (
                is_content(line) and (is_quoted or is_headline or not unique_indices)
            ):
                return False
        if is_content(line):
            is_eligible = not line.is_links or (
                is_prose and (is_enclosed or block.in_article)
            )
        elif block in marks or line.is_furniture or line.is_links:
            is_eligible = False
        else:
            is_title = block.tag == "h1" and not block.in_article
            is_eligible = is_title or (in_new_place[i] and not has_content_markup)
        return is_eligible or not (in_shared_slot[i] or in_new_place[i])

    return [i for i, line in enumerate(lines) if should_keep(i, line)]


class _BlockTree:
    """Tree of the blocks that contain lines, in document order, with each subtree's line weight."""

    def __init__(self, lines: Sequence[Line], weights: Sequence[float]):
        self._weight: dict[Block, float] = {}
        self._n_lines = Counter(line.block for line in lines)
        for line, weight in zip(lines, weights):
            block = line.block
            while block and block not in self._weight:
                self._weight[block], block = 0, block.outer
            self._weight[line.block] += weight
        self._blocks = sorted(self._weight, key=lambda block: block.number)
        self._inner = defaultdict(list)
        for block in reversed(self._blocks[1:]):
            self._weight[block.outer] += self._weight[block]
            self._inner[block.outer].append(block)

    def region(self) -> set[Block]:
        """Return the blocks that form the main content region.

        Descends into the highest-weight container until doing so would exclude part of the article.
        """
        block, weight = self._blocks[0], self._weight
        while not block.is_article:
            containers = [
                child for child in self._inner[block] if self._is_container(child)
            ]
            best = max(containers, key=weight.get, default=None)
            if not best or weight[best] <= weight[block] - sum(
                map(weight.get, containers)
            ):
                break
            lead_blocks = (
                child for child in self._inner[block] if child.tag in _LEAD_TAGS
            )
            min_share = (
                _PART_SHARE if block.tag == "body" or best.is_article else _LEAD_SHARE
            )
            if sum(map(weight.get, lead_blocks)) >= min_share * weight[best]:
                break
            sections = {
                child
                for child in containers
                if (child.place == best.place and child.tag in _PART_TAGS)
                or (
                    child.mark <= best.mark
                    and weight[child] >= _PART_SHARE * weight[best]
                )
            }
            if len(sections) > 1:
                return sections
            block = best
        return {block}

    def marks_within(self, region: set[Block]) -> dict[Block, int]:
        """Map each block within ``region`` to the highest boilerplate mark on the path to it."""
        marks = dict.fromkeys(region, PLAIN)
        for block in self._blocks:
            if block.outer in marks:
                marks[block] = max(marks[block.outer], block.mark)
        return marks

    def _is_container(self, block: Block) -> bool:
        is_content_root = block.is_article or (
            block.in_content and not block.outer.in_content
        )
        is_composite = block in self._inner or self._n_lines[block] > 1
        return block.tag not in _TEXT_TAGS and (is_content_root or is_composite)
