"""Tokenize texts into templates: lowercase words with number, name and unit placeholders."""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np

from touchline.llm.arrays import (
    Words,
    combine_hashes,
    mix64,
    concat_ranges,
    run_start_mask,
    window_hashes,
)

LITERAL, NUMBER, NAME, UNIT = range(4)

# English number words, units of measure and currencies, and common sentence starters that must not
# be treated as names. Each entry in UNIT_WORDS also matches its plural with "s".
NUMBER_WORDS = (
    """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion dozen""".split()
)
UNIT_WORDS = """mm cm km meter metre centimeter centimetre kilometer kilometre inch inches foot feet
    ft yard mile mg kg gram kilogram ton tonne ounce oz pound lb ml liter litre gallon cup pint
    second sec minute min hour hr day week month year mph kph degree celsius fahrenheit percent
    dollar cent euro yen rupee usd eur gbp watt volt joule byte kb mb gb""".split()
SHORT_UNITS = "m g l s h".split()
COMMON_WORDS = """a an the i he she it we you they his her its their this that these those there if
    when while after before then so and but or in on at by for from of to with as each every how
    what which who why where is are was were do does did can will find calculate compute""".split()

_LETTER, _CAPITAL, _DIGIT, _JOINER, _MARK, _LINE_END = range(6)
_JOINERS = " \t\N{NO-BREAK SPACE}-'\N{RIGHT SINGLE QUOTATION MARK}"


@cache
def _classify_character(code: int) -> tuple[int, int]:
    """Return the character class and normalized code point for ``code``."""
    character = chr(code)
    category = unicodedata.category(character)
    if category in ("Lu", "Lt"):
        return _CAPITAL, ord(character.lower()[0])
    if category[0] in "LMN":
        return _DIGIT if category[0] == "N" else _LETTER, code
    if character in _JOINERS:
        return _JOINER, ord(" ")
    return _LINE_END if character in "\r\n" else _MARK, ord(" ")


@cache
def _build_word_kind_lookup() -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the known words and their kinds. Short units get ``-UNIT``."""
    word_kinds = (
        dict.fromkeys(
            (unit + suffix for unit in UNIT_WORDS for suffix in ("", "s")), UNIT
        )
        | dict.fromkeys(SHORT_UNITS, -UNIT)
        | dict.fromkeys(NUMBER_WORDS, NUMBER)
        | dict.fromkeys(COMMON_WORDS, LITERAL)
    )
    hashes = Words([word.encode() for word in word_kinds]).hashes
    order = np.argsort(hashes)
    return hashes[order], np.array(list(word_kinds.values()), np.int8)[order]


@dataclass(frozen=True)
class Tokens:
    """Tokens for a batch of texts, as parallel arrays of text index, kind, value and byte size.

    Values are hashes. A placeholder's value is odd if it spans multiple words.
    """

    texts: np.ndarray
    kinds: np.ndarray
    values: np.ndarray
    sizes: np.ndarray

    @cached_property
    def template(self) -> np.ndarray:
        """The token values, with each non-literal replaced by the placeholder hash for its kind."""
        placeholders = mix64(np.arange(UNIT + 1, dtype=np.uint64))[self.kinds]
        return np.where(self.kinds == LITERAL, self.values, placeholders)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and template hash of each sliding window of ``length`` tokens."""
        count = max(len(self.texts) - length + 1, 0)
        starts = np.flatnonzero(self.texts[:count] == self.texts[length - 1 :])
        return starts, window_hashes(self.template, starts, length)


def tokenize_variants(texts: Sequence[str]) -> Iterator[Tokens]:
    """Yield a literal tokenization, then one with placeholders. Their token values are disjoint.

    Words are runs of letters and digits, so case, punctuation, currency signs and spacing are
    ignored. A word is a number if it starts with a digit, and a name if it starts with a capital.
    Adjacent words of the same kind, such as ``1,250.50`` or ``Mary Ann``, merge into one
    placeholder, which ends at a line break or any punctuation except a hyphen, an apostrophe or a
    single mark between digits. Name detection is case-sensitive, so the literal tokenization is
    needed to match duplicates that differ in case.
    """
    code_points = np.frombuffer(
        " ".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
    )
    char_lookup = np.zeros((2, code_points.max() + 1), np.uint32)
    distinct_codes = np.flatnonzero(np.bincount(code_points))
    char_lookup[:, distinct_codes] = np.array(
        [_classify_character(code) for code in distinct_codes.tolist()]
    ).T
    char_classes = char_lookup[0].astype(np.uint8).take(code_points)
    word_starts = (
        np.flatnonzero((char_classes[:-1] > _DIGIT) & (char_classes[1:] <= _DIGIT)) + 1
    )
    words = Words(
        [char_lookup[1].take(code_points).tobytes().decode("utf-32-le").encode()]
    )
    hashes = words.hashes
    sizes = (words.ends - words.starts).astype(np.int32)
    text_ends = np.searchsorted(
        word_starts, np.cumsum([len(text) + 1 for text in texts])
    )
    text_indices = np.repeat(np.arange(len(texts)), np.diff(text_ends, prepend=0))
    yield Tokens(text_indices, np.zeros(len(hashes), np.int8), hashes, sizes)

    kinds = np.array([LITERAL, NAME, NUMBER], np.int8)[char_classes[word_starts]]
    known_hashes, known_kinds = _build_word_kind_lookup()
    matches = np.flatnonzero(
        np.isin(hashes.astype(np.uint16), known_hashes.astype(np.uint16))
    )
    matches = matches[np.isin(hashes[matches], known_hashes)]
    default_kinds, kinds[matches] = (
        kinds.copy(),
        known_kinds[np.searchsorted(known_hashes, hashes[matches])],
    )
    follows_number = np.roll(kinds == NUMBER, 1) & ~run_start_mask(text_indices)
    kinds = np.where(
        kinds == -UNIT, np.where(follows_number, np.int8(UNIT), default_kinds), kinds
    )

    is_token_start = (
        run_start_mask(text_indices, kinds)
        | (kinds == LITERAL)
        | _follows_slot_boundary(char_classes, word_starts)
    )
    token_starts = np.flatnonzero(is_token_start)
    word_counts = np.diff(token_starts, append=len(hashes))
    token_hashes = np.add.reduceat(
        combine_hashes(hashes, concat_ranges(0, word_counts).view(np.uint64)),
        token_starts,
    )
    yield Tokens(
        text_indices[token_starts],
        kinds[token_starts],
        token_hashes << 1 | (word_counts > 1),
        sizes[token_starts],
    )


def _follows_slot_boundary(
    char_classes: np.ndarray, word_starts: np.ndarray
) -> np.ndarray:
    """Return a mask of words separated from the previous word by a placeholder boundary."""
    delimiters = np.flatnonzero(char_classes >= _MARK)
    in_number = (char_classes[delimiters - 1] == _DIGIT) & (
        char_classes[delimiters + 1] == _DIGIT
    )
    mask = np.zeros(len(word_starts) + 1, bool)
    mask[
        np.searchsorted(
            word_starts,
            delimiters[~in_number | (char_classes[delimiters] == _LINE_END)],
        )
    ] = True
    return mask[:-1]
