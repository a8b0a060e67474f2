"""Tests for substring deduplication against a brute-force sliding-window comparison."""

import hashlib
import math
import random

import pytest

from tests.llm.support import (
    edge_case_rows,
    to_multiset,
    generate_words,
    with_conflicting_columns,
    split_words,
)
from touchline.llm.queries import repeated_passages
from touchline.llm.substrings import difference_cover, remove_repeated_passages


def reference_substring_dedup(rows, window_size):
    """Yield ``(doc_id, n_words, n_removed, cleaned_text)`` for each row."""
    tokenized = [
        (i, math.inf if i is None else i, tuple(split_words(text))) for i, text in rows
    ]
    first_occurrence = {}
    for _, sort_key, words in tokenized:
        for pos in range(len(words) - window_size + 1):
            ngram = words[pos : pos + window_size]
            first_occurrence[ngram] = min(
                sort_key, first_occurrence.get(ngram, sort_key)
            )
    for doc_id, sort_key, words in tokenized:
        starts = range(len(words) - window_size + 1)
        duplicate_starts = [
            pos
            for pos in starts
            if first_occurrence[words[pos : pos + window_size]] < sort_key
        ]
        removed_positions = {
            pos + offset for pos in duplicate_starts for offset in range(window_size)
        }
        cleaned_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), cleaned_text


def outcome(cleaned_df):
    rows = cleaned_df.collect()
    return to_multiset(
        (r.doc_id, r.n_words, r.n_removed, " ".join(split_words(r.text))) for r in rows
    )


@pytest.mark.parametrize("period", [1, 2, 3, 7, 20, 31, 32, 50, 101])
def test_difference_cover_generates_all_residues(period):
    cover = difference_cover(period)
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))
    assert len(cover) <= 2 * math.sqrt(period) + 2


def test_sample_matches_brute_force(spark, sample_dir, sample_texts):
    expected = [
        (*fields, hashlib.sha256(cleaned_text.encode()).hexdigest())
        for *fields, cleaned_text in reference_substring_dedup(sample_texts, 50)
    ]
    assert to_multiset(repeated_passages(spark, sample_dir).collect()) == to_multiset(
        expected
    )


def test_detects_window_length_passage_at_every_offset_pair(documents):
    rng, rows = random.Random(1), []
    for first_offset in range(31):
        for second_offset in range(31):
            passage = generate_words(rng, 50)
            for offset, length in (
                (first_offset, 50),
                (second_offset, 50),
                (second_offset, 49),
            ):
                padding = [f"{len(rows)}:{pos}" for pos in range(offset)]
                rows.append((len(rows), " ".join(padding + passage[:length])))
    removed_counts = (
        remove_repeated_passages(documents(rows))
        .select("doc_id", "n_removed")
        .collect()
    )
    assert dict(removed_counts) == {
        doc_id: 50 * (doc_id % 3 == 1) for doc_id, _ in rows
    }


@pytest.mark.parametrize("window, period", [(12, 7), (9, 9)])
def test_deduplicates_across_blocks_with_two_word_vocabulary(
    documents, as_if_large, window, period
):
    rng = random.Random(window)
    rows = [(i, " ".join(rng.choices("ab", k=rng.randrange(60)))) for i in range(120)]
    cleaned_df = remove_repeated_passages(
        documents(rows), window, period, block_bytes=1000
    )
    assert outcome(cleaned_df) == to_multiset(reference_substring_dedup(rows, window))


def test_preserves_whitespace_outside_removed_spans(documents):
    rows = [(1, "a b c"), (2, " x\ta  b\nc y\n\nz a b c"), (3, None)]
    cleaned_rows = (
        remove_repeated_passages(documents(rows), 3, 2).orderBy("doc_id").collect()
    )
    assert [row.text for row in cleaned_rows] == ["a b c", " x\ty\n\nz ", None]
    assert cleaned_rows[1].removed == [(1, 4), (6, 9)]


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["awkward", "empty"])
def test_handles_edge_cases(documents, rows):
    cleaned_df = remove_repeated_passages(with_conflicting_columns(documents(rows)))
    assert outcome(cleaned_df) == to_multiset(reference_substring_dedup(rows, 50))
