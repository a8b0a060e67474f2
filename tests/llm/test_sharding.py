"""Tests for exact shard sizes, and for shuffle reproducibility and uniformity."""

import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from tests.llm.support import edge_case_rows, to_multiset, with_conflicting_columns
from touchline.llm.queries import shuffled_shards
from touchline.llm.sharding import (
    CommunicationMatrix,
    shuffle_into_shards,
    write_shards,
)


def assert_contiguous_and_balanced(rows, num_shards):
    total = len(rows)
    sizes = [
        total // num_shards + (shard < total % num_shards)
        for shard in range(num_shards)
    ]
    expected = [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


@pytest.mark.parametrize("scale", [1, 10**9])
def test_separately_sampled_rows_match_row_and_column_totals(scale):
    sources = scale * np.array([7, 0, 20, 1, 12])
    targets = scale * np.array([10, 10, 0, 5, 9, 6])
    matrix = np.stack(
        [CommunicationMatrix(sources, targets, 3).row(i) for i in range(5)]
    )
    assert (matrix >= 0).all()
    assert (matrix.sum(axis=1) == sources).all() and (
        matrix.sum(axis=0) == targets
    ).all()


def test_matrix_cell_has_hypergeometric_mean_and_variance():
    sources = np.array([10, 30, 20])
    targets = np.array([25, 20, 15])
    samples = [
        CommunicationMatrix(sources, targets, seed).row(1)[2] for seed in range(1500)
    ]
    assert np.mean(samples) == pytest.approx(30 * 15 / 60, abs=0.15)
    assert np.var(samples) == pytest.approx(
        30 * (15 / 60) * (45 / 60) * 30 / 59, rel=0.12
    )


def test_small_input_assignments_are_uniform_over_all_permutations():
    def sample_assignment(seed):
        matrix = CommunicationMatrix(np.array([2, 0, 3]), np.array([2, 1, 2]), seed)
        return tuple(
            np.concatenate([matrix.permuted_targets(source) for source in range(3)])
        )

    all_assignments = set(permutations([0, 0, 1, 2, 2]))
    counts = Counter(map(sample_assignment, range(3000)))
    assert counts.keys() == all_assignments
    assert 10 < sum((count - 100) ** 2 / 100 for count in counts.values()) < 58


def test_sample_shards_are_balanced_and_preserve_content(
    spark, sample_dir, sample_texts
):
    sharded_rows = shuffled_shards(spark, sample_dir).collect()
    assert_contiguous_and_balanced(sharded_rows, 24)
    expected = [
        (i, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for i, text in sample_texts
    ]
    assert to_multiset(row[:3] for row in sharded_rows) == to_multiset(expected)


def test_order_depends_only_on_seed(spark):
    def get_shuffled_ids(num_partitions, seed):
        df = spark.range(6000, numPartitions=num_partitions)
        sharded_df = shuffle_into_shards(df, 5, seed, key=("id",), sources=12)
        return [
            row.id
            for row in sorted(sharded_df.collect(), key=lambda r: (r.shard, r.slot))
        ]

    baseline = get_shuffled_ids(1, seed=1)
    assert baseline == get_shuffled_ids(7, seed=1) != get_shuffled_ids(1, seed=2)
    bin_counts = Counter(
        (before // 600, after // 600) for after, before in enumerate(baseline)
    )
    chi_square = sum(
        (bin_counts[a, b] - 60) ** 2 / 60 for a in range(10) for b in range(10)
    )
    assert 45 < chi_square < 130


def test_default_order_is_independent_of_shuffle_partitions(spark, configure):
    def collect_sharded_rows(num_partitions):
        configure({"spark.sql.shuffle.partitions": num_partitions})
        return sorted(shuffle_into_shards(spark.range(200), 4, key=("id",)).collect())

    assert collect_sharded_rows(2) == collect_sharded_rows(5)


def test_shards_round_trip_through_parquet(spark, tmp_path):
    write_shards(
        shuffle_into_shards(spark.range(50), 4, key=("id",)), f"{tmp_path}/shards"
    )
    assert_contiguous_and_balanced(
        spark.read.parquet(f"{tmp_path}/shards").collect(), 4
    )


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["awkward", "empty"])
def test_handles_edge_cases(documents, rows):
    df = with_conflicting_columns(documents(rows))
    sharded_df = shuffle_into_shards(df, 24)
    assert sharded_df.columns == df.columns
    sharded_rows = sharded_df.collect()
    assert_contiguous_and_balanced(sharded_rows, 24)
    assert to_multiset(row[:2] for row in sharded_rows) == to_multiset(rows)
