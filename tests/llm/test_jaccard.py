"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    edge_case_rows,
    to_multiset,
    generate_words,
    with_conflicting_columns,
    split_words,
)
from touchline.llm import tiles
from touchline.llm.jaccard import drop_near_duplicates, near_duplicate_groups
from touchline.llm.queries import near_duplicates
from touchline.llm.signatures import Similarity


def shingles(text, length):
    words = tuple(word.encode().lower() for word in split_words(text))
    return {
        words[i : i + length] for i in range(max(len(words) - length + 1, bool(words)))
    }


def links(a, b, percent):
    overlap = len(a & b)
    return overlap and 100 * overlap >= percent * (len(a) + len(b) - overlap)


def brute_force_groups(rows, similarity=Similarity()):
    shingle_sets = [
        (i, set(map(hash, shingles(text, similarity.shingle_words))))
        for i, text in rows
    ]
    group_ids = {i: i for i, _ in rows}
    for (a, set_a), (b, set_b) in combinations(shingle_sets, 2):
        if (
            None not in (a, b)
            and group_ids[a] != group_ids[b]
            and links(set_a, set_b, similarity.percent)
        ):
            low, high = sorted((group_ids[a], group_ids[b]))
            group_ids = {
                i: low if label == high else label for i, label in group_ids.items()
            }
    return to_multiset(
        (i, len(shingle_set), group_ids[i]) for i, shingle_set in shingle_sets
    )


def generate_near_duplicates(seed, num_clusters, cluster_size):
    """Generate clusters of lightly edited texts, with many pairs near the similarity threshold."""
    rng, texts = random.Random(seed), []
    for _ in range(num_clusters):
        cluster = [generate_words(rng, rng.choice([3, 9, 20, 36, 70, 140]))]
        for _ in range(cluster_size):
            words = list(rng.choice(cluster[:4]))
            for _ in range(rng.randrange(2 + len(words) // 25)):
                pos = rng.randrange(len(words) + 1)
                words[pos : pos + rng.randrange(4)] = generate_words(
                    rng, rng.randrange(4)
                )
            cluster.append(words)
        texts += (" ".join(words) for words in cluster[1:])
    rng.shuffle(texts)
    return list(enumerate(texts))


def generate_templated_texts(count):
    """Fill each slot of a template with one of four words, so all pairs are borderline matches."""
    rng = random.Random(1)
    template = generate_words(rng, 150)
    variants = (
        (
            f"{word}{rng.randrange(4)}" if i % 15 == 7 else word
            for i, word in enumerate(template)
        )
        for _ in range(count)
    )
    return list(enumerate(map(" ".join, variants)))


def describe(texts, similarity):
    block = SimpleNamespace(
        texts=[t.encode() for t in texts], doc_ids=pa.array(range(len(texts)))
    )
    counts = Counter(similarity.all_shingles(block).tolist())
    return similarity.describe(block, lambda keys: np.array([counts[k] for k in keys]))


@pytest.mark.parametrize("percent", [40, 75, 90, 100])
@pytest.mark.parametrize("class_limits", [(), (1, 1), (2, 12), (64, 4096)])
def test_similar_sets_share_signature_within_size_bounds(percent, class_limits):
    similarity = Similarity(2, percent, class_limits)
    texts = [text for _, text in generate_near_duplicates(percent, 10, 25)]
    signature_table = describe(texts, similarity)
    entries = [
        (shingles(text, 2), dict(zip(row["signatures"] or (), row["reaches"] or ())))
        for text, row in zip(texts, signature_table.to_pylist())
    ]
    similar_pairs = [
        (a, b) for a, b in combinations(entries, 2) if links(a[0], b[0], percent)
    ]
    assert similar_pairs
    for (a, a_bounds), (b, b_bounds) in similar_pairs:
        shared_signatures = a_bounds.keys() & b_bounds.keys()
        assert any(
            a_bounds[key] >= len(b) and b_bounds[key] >= len(a)
            for key in shared_signatures
        )


def test_sample_matches_brute_force(spark, sample_dir, sample_texts):
    assert to_multiset(
        near_duplicates(spark, sample_dir).collect()
    ) == brute_force_groups(sample_texts)


def test_groups_borderline_duplicates_with_combination_signatures(documents):
    rows = generate_near_duplicates(1, 14, 40)
    similarity = Similarity(class_limits=(3, 15))
    groups_df = near_duplicate_groups(documents(rows), similarity, block_bytes=20_000)
    assert to_multiset(groups_df.collect()) == brute_force_groups(rows)


def test_groups_templated_texts_across_tiles(documents, monkeypatch):
    monkeypatch.setattr(tiles, "SETS_PER_STRIP", 40)
    rows = generate_templated_texts(400)
    similarity = Similarity(percent=80)
    groups = to_multiset(near_duplicate_groups(documents(rows), similarity).collect())
    assert groups == brute_force_groups(rows, similarity)
    assert 20 < len({component for _, _, component in groups}) < 300


def test_tile_compares_each_pair_at_most_once(monkeypatch):
    similarity = Similarity(percent=80)
    pair_counts = Counter()
    original_linked = tiles.Tile.linked

    def spy_linked(tile, probe, candidates):
        pair_counts.update(
            frozenset((probe, candidate)) for candidate in candidates.tolist()
        )
        return original_linked(tile, probe, candidates)

    monkeypatch.setattr(tiles.Tile, "linked", spy_linked)
    signature_rows = describe(
        [text for _, text in generate_templated_texts(200)], similarity
    ).to_pylist()
    rows = [
        dict(row, label=row["doc_id"], strip=0, within=True, tried=[0])
        for row in signature_rows
    ]
    assert (
        0 < len(tiles.Tile(pa.Table.from_pylist(rows), similarity).links()) < len(rows)
    )
    assert set(pair_counts.values()) == {1} and not any(
        0 in pair for pair in pair_counts
    )


def test_keeps_lowest_id_per_group_with_inclusive_threshold(documents):
    rows = [(5, "a b c d"), (4, "A b c"), (3, "b c d"), (2, "a b"), (1, "É"), (0, "é")]
    df = with_conflicting_columns(documents(rows))
    deduplicated_df = drop_near_duplicates(df, Similarity(shingle_words=1))
    assert deduplicated_df.columns == df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 1, 2, 3]


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["awkward", "empty"])
def test_handles_edge_cases(documents, rows):
    rows = rows + [(i and i + 100, text) for i, text in rows]
    groups_df = near_duplicate_groups(with_conflicting_columns(documents(rows)))
    assert to_multiset(groups_df.collect()) == brute_force_groups(rows)
