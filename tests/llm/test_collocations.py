"""Test phrase counts and collocations against Python and SQL references, and the trie against a set."""

import random
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import assert_same_table
from tests.llm.support import edge_case_rows, to_multiset, with_conflicting_columns
from touchline.llm.collocations import (
    CollocationRules,
    mine_collocations,
    rank_collocations,
)
from touchline.llm.phrases import count_phrases
from touchline.llm.queries import PHRASE_COLLOCATIONS_SQL, phrase_collocations
from touchline.llm.trie import DEAD, ROOT, DoubleArrayTrie

SEQUENCES = st.lists(st.sampled_from([0, 1, 2, 15, 16, 17, 255, 4096]), max_size=4).map(
    tuple
)


def reference_phrase_counts(rows, max_words=5):
    counts = Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall("[^ \t]+", segment))
            for start in range(len(words)):
                sizes = range(min(max_words, len(words) - start) + 1)
                counts.update((lang, words[start : start + size]) for size in sizes)
    return counts


def reference_collocations(rows, rules):
    counts = reference_phrase_counts(rows, rules.max_words)
    scored = {}
    candidates = {
        key: freq
        for key, freq in counts.items()
        if len(key[1]) > 1 and freq >= rules.min_count
    }
    subsumed = {
        (lang, words[i:j])
        for (lang, words), count in candidates.items()
        for j in range(len(words) + 1)
        for i in range(j == len(words), j)
        if 100 * count >= rules.absorbed_percent * counts[lang, words[i:j]]
    }
    for lang, words in candidates.keys() - subsumed:
        freq, total = counts[lang, words], counts[lang, ()]
        splits = [
            (k, counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        score, _, left, right = min(
            (1000 * freq * total // (x * y), k, x, y) for k, x, y in splits
        )
        scored.setdefault(lang, []).append(
            (" ".join(words), freq, left, right, total, score)
        )
    for lang_rows in scored.values():
        lang_rows.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
    top_by_lang = {
        lang: enumerate(lang_rows[: rules.top], 1) for lang, lang_rows in scored.items()
    }
    return to_multiset(
        (lang, rank, *row)
        for lang, lang_rows in top_by_lang.items()
        for rank, row in lang_rows
    )


def generate_repetitive_rows(seed):
    """Generate rows with all separators and edge-case languages. A small vocabulary makes long phrases frequent."""
    rng = random.Random(seed)
    words = [
        "a",
        "A",
        "b",
        "É",
        "é",
        "=656e",
        "x\0y",
        "\U0001f600",
        "￮",
        "salt and pepper",
    ]
    separators = [" "] * 40 + ["\t", "  ", "\xa0", *".,;:!?\n\v\f\r"]
    languages = ["en", "en", "EN", None, "und", "", "a b.\n"]

    def random_text():
        return "".join(
            rng.choice(words) + rng.choice(separators)
            for _ in range(rng.randrange(150))
        )

    rows = [(i, random_text(), rng.choice(languages)) for i in range(200)]
    return [*rows, *rows[:20], (200, "la " * 50, "fr"), (201, "too few words", "de")]


@given(st.lists(SEQUENCES, unique=True), st.lists(SEQUENCES))
def test_trie_accepts_exactly_the_inserted_sequences(inserted, probes):
    symbols = np.array(
        [symbol for sequence in inserted for symbol in sequence], np.int32
    )
    trie = DoubleArrayTrie(
        symbols, np.array([len(sequence) for sequence in inserted], int), 4097
    )
    sequence_by_state = dict(zip(trie.accepting.tolist(), inserted))
    for sequence in inserted + probes:
        state = np.array([ROOT])
        for symbol in sequence:
            state = trie.advance(state, np.array([symbol]))
        assert sequence_by_state.get(state[0]) == (
            sequence if sequence in inserted else None
        )
        is_prefix = not sequence or any(
            key[: len(sequence)] == sequence for key in inserted
        )
        assert (state[0] != DEAD) == is_prefix
    assert len(trie.base) <= 32 + 16 * len(inserted) + 4 * len(symbols)


@pytest.mark.parametrize("trie_bytes", [0, 2000, 2**24], ids=["none", "some", "all"])
def test_phrase_counts_are_exact_for_any_broadcast_size(documents, trie_bytes):
    rows = generate_repetitive_rows(1)
    counts_df = count_phrases(documents(rows), 4, 5, trie_bytes, block_bytes=6000)
    expected = [
        (lang, " ".join(w), n)
        for (lang, w), n in reference_phrase_counts(rows).items()
        if n >= 4
    ]
    assert to_multiset(counts_df.collect()) == to_multiset(expected)


@pytest.mark.parametrize(
    "rules", [CollocationRules(3, top=150), CollocationRules(1, 3, 60)]
)
def test_collocations_match_python_reference(documents, rules, as_if_large):
    rows = generate_repetitive_rows(2)
    collocations_df = mine_collocations(documents(rows), rules)
    assert to_multiset(collocations_df.collect()) == reference_collocations(rows, rules)


def test_sample_collocations_match_sql_reference(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.register(
            "documents", pq.read_table(f"{sample_dir}/documents.parquet")
        )
        expected = connection.sql(PHRASE_COLLOCATIONS_SQL).to_arrow_table()
    assert len(expected) > 10
    assert_same_table(phrase_collocations(spark, sample_dir).toArrow(), expected)


def test_scores_are_exact_beyond_64_bits(spark):
    freq, left, right = 10**13 + 1, 10**14, 10**15
    total = 10**4 * (10**13 - 1)
    rows = [
        ("en", "", total),
        ("en", "x", left),
        ("en", "y", right),
        ("en", "x y", freq),
    ]
    counts_df = spark.createDataFrame(rows, "lang string, phrase string, count long")
    ranked = rank_collocations(counts_df, CollocationRules()).collect()
    assert to_multiset(ranked) == to_multiset(
        [("en", 1, "x y", freq, left, right, total, 9999)]
    )


@pytest.mark.parametrize("texts", [edge_case_rows(), []], ids=["awkward", "empty"])
def test_handles_edge_cases_and_empty_input(documents, texts):
    rows = [(*row, lang) for row in texts for lang in (None, "und")]
    rules = CollocationRules(4)
    collocations_df = mine_collocations(
        with_conflicting_columns(documents(rows)), rules
    )
    assert to_multiset(collocations_df.collect()) == reference_collocations(rows, rules)
