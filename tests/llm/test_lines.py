"""Tests for line deduplication against a brute-force pairwise comparison."""

import math
import random
from collections import defaultdict
from os.path import commonprefix

import pytest

from tests.llm.support import (
    edge_case_rows,
    to_multiset,
    generate_words,
    with_conflicting_columns,
    split_words,
)
from touchline.folders import folder_size
from touchline.llm.lines import remove_duplicate_lines, strip_duplicate_lines
from touchline.llm.queries import deduplicated_lines
from touchline.scratch import scratch_scope

RESULT_COLUMNS = "doc_id", "n_lines", "n_removed_lines", "text"


def is_one_edit_apart(shorter, longer):
    if len(shorter) > 1 and shorter[0] != longer[0] and shorter[-1] != longer[-1]:
        return False
    prefix_len = len(commonprefix([shorter, longer]))
    return (
        shorter[prefix_len + (len(shorter) == len(longer)) :]
        == longer[prefix_len + 1 :]
    )


def brute_force_line_dedup(rows):
    seen_by_length, results = defaultdict(set), {}
    for row in sorted(
        set(rows), key=lambda row: math.inf if row[0] is None else row[0]
    ):
        lines, retained_lines = (row[1] or "").split("\n"), []
        for line in lines:
            candidates = (
                seen
                for delta in (-1, 0, 1)
                for seen in seen_by_length[len(line) + delta]
            )
            pairs = (sorted([line, candidate], key=len) for candidate in candidates)
            if not split_words(line) or not any(
                is_one_edit_apart(*pair) for pair in pairs
            ):
                retained_lines.append(line)
            if split_words(line):
                seen_by_length[len(line)].add(line)
        counts = sum(bool(split_words(line)) for line in lines), len(lines) - len(
            retained_lines
        )
        results[row] = row[0], *counts, row[1] and "\n".join(retained_lines)
    return to_multiset(results[row] for row in rows)


def test_sample_matches_brute_force(spark, sample_dir, sample_texts):
    assert to_multiset(
        deduplicated_lines(spark, sample_dir).collect()
    ) == brute_force_line_dedup(sample_texts)


def test_matches_brute_force_across_edit_types_positions_and_lengths(
    documents, as_if_large
):
    rng, lines = random.Random(1), []
    for length in [*range(1, 27), 47, 48, 49, 6143, 6144, 14336]:
        for pos in range(length + 1) if length < 50 else (0, 2047, 2048, length - 1):
            for removed, added in ((0, 1), (1, 0), (1, 1), (2, 2), (0, 2)):
                line = "".join(rng.choices("abcé\U0001f600", k=length))
                edited = (
                    line[:pos]
                    + "".join(rng.choices("abx", k=added))
                    + line[pos + removed :]
                )
                lines += line, edited
    rng.shuffle(lines)
    rows = [(i, "\n".join(lines[i::200])) for i in range(200)]
    cleaned_df = remove_duplicate_lines(documents(rows))
    assert to_multiset(
        cleaned_df.select(*RESULT_COLUMNS).collect()
    ) == brute_force_line_dedup(rows)


def test_short_lines_use_same_edit_distance_threshold(documents):
    rows = [
        (1, "Share this post!\na\nxy"),
        (2, "Share this post\nShare this posts!\nb\nxyz\nuv"),
    ]
    assert (
        remove_duplicate_lines(documents(rows)).where("doc_id = 2").first().text == "uv"
    )


def test_deduplicates_very_long_lines_within_one_edit(documents):
    line = " ".join(map(str, range(600_000)))
    rows = [
        (1, line),
        (2, line.replace(" 50000 ", " 5000 ")),
        (3, line.replace(" 777 ", " 7 ")),
    ]
    removed_counts_df = remove_duplicate_lines(documents(rows)).select(
        "doc_id", "n_removed_lines"
    )
    assert dict(removed_counts_df.collect()) == {1: 0, 2: 1, 3: 0}


def test_strip_preserves_schema_and_drops_emptied_documents(spark):
    line = "a line that is long enough"
    rows = [
        (1, line, 0),
        (2, f"{line}\n{line}!", 0),
        (3, f"{line}\n", 0),
        (4, None, 0),
        (5, "", 0),
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    stripped_df = strip_duplicate_lines(df, max_edits=0)
    assert stripped_df.dtypes == df.dtypes
    expected = [(1, line, 26), (2, f"{line}!", 27), (4, None, None), (5, "", 0)]
    assert to_multiset(stripped_df.collect()) == to_multiset(expected)


def test_strip_drops_near_duplicate_remnants_but_keeps_quoting_documents(documents):
    rng = random.Random(2)
    original, unique_lines = (
        [" ".join(generate_words(rng, 50)) for _ in range(10)] for _ in range(2)
    )
    near_duplicate = [original[0], *(f"{line} and so on" for line in original[1:])]
    texts = [original, near_duplicate, original[:7] + unique_lines[:3]]
    stripped_df = strip_duplicate_lines(documents(enumerate(map("\n".join, texts))))
    lines_by_id = {row.doc_id: row.text.split("\n") for row in stripped_df.collect()}
    assert lines_by_id == {0: original, 2: unique_lines[:3]}


def test_remnant_detection_frees_scratch_space_before_rebuilding_texts(
    spark, documents
):
    # Synthetic test data.
    rng = random.Random(3)
    originals = [" ".join(generate_words(rng, 2000)) for _ in range(40)]
    texts = originals + [
        f"{text}\n{' '.join(generate_words(rng, 20))}" for text in originals
    ]
    with scratch_scope() as scratch:
        stripped_df = strip_duplicate_lines(documents(enumerate(texts)))
        scratch_bytes = sum(
            folder_size(spark, folder.path) for folder in scratch.folders
        )
        assert to_multiset(
            stripped_df.select("doc_id", "text").collect()
        ) == to_multiset(enumerate(originals))
    assert scratch_bytes < sum(map(len, texts)) / 10


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["awkward", "empty"])
def test_handles_edge_cases(documents, rows):
    df = with_conflicting_columns(documents(rows))
    cleaned_df = remove_duplicate_lines(df)
    assert cleaned_df.columns == [*df.columns, "n_removed_lines"]
    assert to_multiset(
        cleaned_df.select(*RESULT_COLUMNS).collect()
    ) == brute_force_line_dedup(rows)
