"""Extract the visible text of an HTML page as blocks annotated with markup-based signals."""

import re
import zlib
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# HTML tags grouped by role, and class/id/role keywords that indicate boilerplate or main content.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
PROSE_TAGS = frozenset(
    "blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form label menu nav object select svg template".split()
)
BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright foot footer gdpr masthead menu modal
    nav navbar navigation newsletter notice pagination popup promo related replies reply share
    sharing side sidebar social sponsor sponsored subscribe toolbar topbar widget""".split()
)
CONTENT_NAMES = frozenset("article content entry main post story".split())
LAYOUT_NAMES = frozenset(
    """area articles bar block body bottom box buttons container inline item left links list page
    posts right section site slot text thread top unit wrap wrapper""".split()
)

# Boilerplate levels, from none (PLAIN) to definite (FURNITURE). SUSPECT means a label mixes a
# boilerplate keyword with unknown words. A WRAPPER is boilerplate unless it contains the main
# content: a form, or an element labelled with both boilerplate and content keywords.
PLAIN, SUSPECT, WRAPPER, FURNITURE = range(4)

# Multipliers for the odds that text belongs to the article: a penalty per boilerplate level, and a
# capped boost for elements labelled as content.
_ODDS = (1.0, 0.2, 0.2, 0.001)
_CONTENT_ODDS, _BEST_ODDS = 50.0, 4.0

_TOKEN_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
    |(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)[^>]*>|\Z)
    |(?P<closes>/?)(?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
    |[!?/][^>]*+(?:>|\Z))""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_WHITESPACE_PATTERN = re.compile(r"[\t-\r][\t-\r ]*| [\t-\r ]+")
_STATE_LABEL_PATTERN = re.compile("(?:has|with|no|tag|category)[-_]")
_PAGE_TAGS = ("html", "body", "main")
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li p td th tr".split())


@dataclass(eq=False, slots=True)
class Block:
    """A block-level element. ``place`` is a hash of the tags and classes on its DOM path.

    ``mark`` (the boilerplate level) and ``is_article`` describe the element itself; the other
    signals also depend on its ancestors.
    """

    tag: str = "body"
    number: int = 0
    outer: "Block | None" = None
    place: int = 0
    mark: int = PLAIN
    is_article: bool = False
    in_article: bool = False
    in_content: bool = False
    in_furniture: bool = False
    odds: float = 1.0


class Line(NamedTuple):
    """The text between two block boundaries, and whether it is mostly link text."""

    text: str
    block: Block
    is_links: bool

    @property
    def is_furniture(self) -> bool:
        """Whether the markup alone flags the line as boilerplate."""
        return self.block.in_furniture


class _Element(NamedTuple):
    """An open element. Inline elements propagate ``mark`` to the text and blocks they contain."""

    tag: str
    block: Block
    mark: int = PLAIN
    is_link: bool = False


class _Role(NamedTuple):
    mark: int
    is_header: bool
    is_article: bool
    is_content: bool
    step: bytes


def parse_page_lines(html: str) -> list[Line]:
    """Return the non-empty lines in document order, tolerating misnested or truncated HTML."""
    lines: list[Line] = []
    stack = [_Element("", Block())]
    open_tags = Counter()
    pending: list[tuple[str, _Element]] = []

    def flush_line() -> None:
        fragments = [fragment for fragment in pending if fragment[1].mark <= SUSPECT]
        raw_text = "".join(text for text, _ in fragments)
        if raw_text.strip():
            link_chars = sum(
                len(text) for text, element in fragments if element.is_link
            )
            text = _WHITESPACE_PATTERN.sub(" ", raw_text).strip(" ")
            lines.append(Line(text, fragments[0][1].block, 2 * link_chars > len(text)))
        pending.clear()

    def close_tag(tag: str) -> None:
        while open_tags[tag]:
            open_tags[closed_tag := stack.pop().tag] -= 1
            if closed_tag == tag:
                break

    position = 0
    for token_number, token in enumerate(_TOKEN_PATTERN.finditer(html), 1):
        if token.start() > position:
            pending.append((unescape(html[position : token.start()]), stack[-1]))
        position = token.end()
        if not token["tag"]:
            continue
        tag = token["tag"].lower()
        if tag in BLOCK_TAGS and pending:
            flush_line()
        if token["closes"]:
            close_tag(tag)
        elif tag not in VOID_TAGS and not (
            tag == "svg" and token["attributes"].endswith("/")
        ):
            block_tag = stack[-1].block.tag
            if (
                tag in BLOCK_TAGS
                and block_tag in _IMPLICITLY_CLOSED_TAGS
                and block_tag in (tag, "p")
            ):
                close_tag(block_tag)
            stack.append(
                _open_element(tag, token["attributes"], token_number, stack[-1])
            )
            open_tags[tag] += 1
    pending.append((unescape(html[position:]), stack[-1]))
    flush_line()
    return lines


def _open_element(
    tag: str, attributes: str, token_number: int, parent: _Element
) -> _Element:
    role = _classify_element(tag, "" if tag == "a" else attributes)
    parent_block = parent.block
    mark = max(
        role.mark,
        parent.mark,
        WRAPPER * (role.is_header and not parent_block.in_article),
    )
    is_link = parent.is_link or (tag == "a" and "href" in attributes.lower())
    if tag not in BLOCK_TAGS:
        return _Element(tag, parent_block, mark, is_link)
    odds = parent_block.odds
    if role.is_content and not parent_block.in_content:
        odds = min(odds * _CONTENT_ODDS, _BEST_ODDS)
    block = Block(
        tag,
        token_number,
        parent_block,
        zlib.crc32(role.step, parent_block.place),
        mark,
        role.is_article,
        in_article=parent_block.in_article or role.is_article,
        in_content=mark == PLAIN and (role.is_content or parent_block.in_content),
        in_furniture=mark != PLAIN or (parent_block.in_furniture and tag != "main"),
        odds=odds * _ODDS[mark],
    )
    return _Element(tag, block, PLAIN, is_link)


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str) -> _Role:
    attr_values = {
        name: "".join(groups)
        for name, *groups in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    # Ignore the id of a heading or paragraph: it is an anchor generated from the text.
    label_attrs = ("class", "role") if tag in PROSE_TAGS else ("class", "role", "id")
    labels = [
        re.findall("[a-z]+", label)
        for label in " ".join(attr_values.get(name, "") for name in label_attrs).split()
        if tag not in _PAGE_TAGS and not _STATE_LABEL_PATTERN.match(label)
    ]
    label_words = {word for label in labels for word in label}
    marks = [_classify_label(set(label)) for label in labels]
    if "hidden" in attr_values or "display:none" in attr_values.get(
        "style", ""
    ).replace(" ", ""):
        marks.append(FURNITURE)
    if tag in BOILERPLATE_TAGS:
        marks.append(WRAPPER if tag == "form" else FURNITURE)
    mark = max(marks, default=PLAIN)
    is_article = tag == "article" or attr_values.get("itemprop") == "articlebody"
    is_content = (
        is_article
        or tag == "main"
        or (mark == PLAIN and bool(label_words & CONTENT_NAMES))
    )
    path_segment = " ".join(["/", tag, *next(iter(labels), [])]).encode()
    return _Role(
        mark,
        tag == "header" or "header" in label_words,
        is_article,
        is_content,
        path_segment,
    )


def _classify_label(words: set[str]) -> int:
    if words.isdisjoint(BOILERPLATE_NAMES):
        return PLAIN
    if words - BOILERPLATE_NAMES - LAYOUT_NAMES - CONTENT_NAMES:
        return SUSPECT
    return WRAPPER if words & CONTENT_NAMES else FURNITURE
