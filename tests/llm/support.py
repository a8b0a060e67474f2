"""Synthetic text generators and edge-case rows that every operator must handle."""

import random
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

SYLLABLES = "ba ke lo mi nu ra se ti vo zé an er in on".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """row key block hash rank count start end size line place kept label shard slot digest
    document n_words n_lines point group word ids page host path payload record_id a.b""".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate about ``n_words`` synthetic words, split into sentences and lines."""
    sentences = []
    while n_words > 0:
        sentence = generate_words(rng, min(n_words, rng.randint(5, 15)))
        sentences.append(
            " ".join(sentence).capitalize() + rng.choice([". ", ". ", ".\n"])
        )
        n_words -= len(sentence)
    return "".join(sentences).strip()


def edge_case_rows(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, empty and huge texts, special characters, and duplicate rows and ids."""
    rng = random.Random(first_id)
    duplicate_text = generate_text(rng, 70)
    null_id_text = generate_text(rng, 70)
    texts = [
        None,
        "",
        " \t\r\n\n\x0b\x0c ",
        "one",
        "\U0001f600 café au lait \x00 İẞ 漢字\r\n",
        "ab" * 100_000,
        generate_text(rng, 30_000),
    ]
    return [
        *enumerate(texts, first_id),
        *[(first_id + 20, duplicate_text)] * 2,
        (first_id + 20, generate_text(rng, 70)),
        (None, null_id_text),
        (None, None),
        (-(2**62), generate_text(rng, 70)),
        (2**62, null_id_text),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def to_multiset(rows: Iterable) -> Counter:
    """Convert rows to a multiset of tuples."""
    return Counter(map(tuple, rows))
