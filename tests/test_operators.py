"""Test the generic operators against pure Python reference implementations."""

import random
import statistics
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tests.helpers import assert_same_rows, final_plan, create_dataframe, collect_tuples
from touchline.functions.moments import moments, sample_stddev, variance_sort_key
from touchline.operators.as_of import aggregate_as_of
from touchline.operators.components import connected_components
from touchline.operators.linear_system import solve
from touchline.operators.ordered import (
    prepare_ordered_rows,
    nearest_non_null,
    recent_values,
    total,
)
from touchline.operators.ranking import (
    top_n_rows,
    rows_at_extreme,
    with_position,
    with_rank,
)
from touchline.operators.skew import skew_join, split_hot_keys


def generate_skewed_rows(num_rows, seed=0):
    """Generate ``(key, time, value)`` rows with two hot keys, a null key and mostly null values."""
    rng = random.Random(seed)
    keys = rng.choices([1, 2, None, *range(3, 13)], [12, 6, 1, *[0.3] * 10], k=num_rows)
    values = [rng.choice([None, None, rng.randrange(9)]) for _ in keys]
    return list(zip(keys, range(num_rows), values))


def test_split_hot_keys_preserves_all_rows(spark):
    rows = generate_skewed_rows(20_000)
    regular_df, hot_df = split_hot_keys(
        create_dataframe(spark, "key long, time long, value long", rows), ["key"]
    )
    assert_same_rows(hot_df, [row for row in rows if row[0] in (1, 2)])
    assert_same_rows(regular_df, [row for row in rows if row[0] not in (1, 2)])
    assert split_hot_keys(regular_df, ["time"])[1] is None


def test_skew_join_splits_hot_key_between_aggregations(spark, as_if_skewed):
    join_key = when(col("id") % 2 == 0, 0).otherwise(col("id")).alias("key")
    skewed_df = spark.range(4000).select(join_key, xxhash64("id").alias("value"))
    lookup_df = (
        spark.range(4000).groupBy(col("id").alias("key")).agg(F.count("*").alias("one"))
    )

    def aggregate_by_key(df):
        return df.groupBy("key").agg(F.sum("one"), F.max("value"))

    plain_join_df = skewed_df.join(lookup_df, "key")
    skew_join_df = skew_join(skewed_df, lookup_df, ["key"], "inner")
    assert_same_rows(aggregate_by_key(skew_join_df), aggregate_by_key(plain_join_df))
    assert "skew=true" not in final_plan(aggregate_by_key(plain_join_df))
    assert "skew=true" in final_plan(aggregate_by_key(skew_join_df))


@pytest.mark.parametrize(
    "count", [14, 600], ids=["blocks of one or two rows", "larger blocks"]
)
def test_running_aggregates_span_block_boundaries(spark, as_if_large, count):
    rows = generate_skewed_rows(count)
    value_col = col("value")
    ordered = prepare_ordered_rows(
        create_dataframe(spark, "key long, time long, value long", rows),
        ["key"],
        ["time"],
    )
    aggregated = (
        ordered.before(
            so_far=total(value_col),
            last=nearest_non_null(value_col),
            three=recent_values(value_col, 3),
        )
        .where(col("time") % 7 < 3)
        .after(upcoming=nearest_non_null(value_col))
    )

    expected = []
    for key, time, value in (row for row in rows if row[1] % 7 < 3):
        preceding = [v for k, t, v in reversed(rows) if k == key and t < time]
        non_null = [v for v in preceding if v is not None]
        following = (
            v
            for k, t, v in rows
            if k == key and t > time and t % 7 < 3 and v is not None
        )
        aggregates = (
            sum(non_null),
            next(iter(non_null), None),
            preceding[:3],
            next(following, None),
        )
        expected.append((key, time, value, *aggregates))
    assert_same_rows(aggregated.rows, expected)


def test_hot_key_with_duplicate_rows_is_spread_across_partitions(
    spark, as_if_large, configure
):
    configure({"spark.sql.shuffle.partitions": 32})
    duplicates_df = spark.range(10_000).select(
        lit(1).alias("key"), lit(0).alias("time")
    )
    running_counts_df = (
        prepare_ordered_rows(duplicates_df, ["key"], ["time"])
        .before(earlier=total(lit(1)))
        .rows
    )
    rows = collect_tuples(running_counts_df.select("earlier", spark_partition_id()))

    assert sorted(preceding_count for preceding_count, _ in rows) == list(range(10_000))
    partition_ids = [partition_id for _, partition_id in rows]
    assert max(map(partition_ids.count, set(partition_ids))) < 2_000


def test_running_aggregate_rejects_existing_column_name(spark):
    with pytest.raises(ValueError, match="already have columns named id"):
        prepare_ordered_rows(spark.range(1), ["id"], []).before(id=total(col("id")))


@pytest.mark.parametrize(
    ("inclusive", "seen"), [(True, [None, 7, 7]), (False, [None, None, 7])]
)
def test_aggregate_as_of_selects_latest_event_with_highest_tiebreak(
    spark, inclusive, seen
):
    probes_df = create_dataframe(
        spark, "key long, time long", [(1, 4), (1, 5), (1, 6), (2, 9)]
    )
    events_df = create_dataframe(
        spark, "key long, time long, value long", [(1, 5, 7), (1, 5, 3), (1, 8, 1)]
    )
    aggregates = {"seen": nearest_non_null(col("value"))}
    actual_df = aggregate_as_of(
        probes_df,
        events_df,
        "key",
        "time",
        aggregates,
        inclusive=inclusive,
        tiebreak=["value"],
    )
    assert_same_rows(actual_df, [*zip([1, 1, 1], [4, 5, 6], seen), (2, 9, None)])


def test_ranks_and_positions(spark, as_if_large):
    rng = random.Random(1)
    rows = [(i, i % 3 // 2, rng.randrange(4), rng.randrange(4)) for i in range(300)]
    df = create_dataframe(spark, "id long, group long, first long, second long", rows)

    expected_ranks = [
        (*r, 1 + sum(o[1] == r[1] and o[2:] > r[2:] for o in rows)) for r in rows
    ]
    assert_same_rows(
        with_rank(df, ["group"], ["first", "second"], "rank"), expected_ranks
    )
    sorted_rows = sorted(rows, key=lambda row: (-row[2], row[0]))
    expected_positions = [
        (*row, position) for position, row in enumerate(sorted_rows, start=1)
    ]
    assert_same_rows(with_position(df, desc("first"), asc("id")), expected_positions)
    assert_same_rows(top_n_rows(df, ["id"], 2), [(*rows[0], 1), (*rows[1], 2)])


def test_connected_components_of_chain_star_and_isolated_pairs(spark):
    chain = [(node, node + 1) for node in range(300)]
    star = [(-1, -leaf) for leaf in range(2, 200)] * 2
    edges = [*chain, *star, (2**62, 2**62 + 1), (2**62 + 1, 2**62), (999, 999)]
    nodes_by_component = defaultdict(list)
    for node, component in collect_tuples(
        connected_components(create_dataframe(spark, "a long, b long", edges))
    ):
        nodes_by_component[component].append(node)

    expected = [list(range(-199, 0)), list(range(301)), [2**62, 2**62 + 1]]
    assert sorted(map(sorted, nodes_by_component.values())) == expected
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_solver_converges_or_raises_at_iteration_limit(spark):
    rows = [(1, 3, 1), (2, 5, 9), (3, 2, 4)]
    equations_df = create_dataframe(spark, "id long, diagonal long, target long", rows)
    edges_df = create_dataframe(
        spark, "id long, other long, weight long", [(1, 2, 1), (2, 1, 1)]
    )
    assert_same_rows(
        solve(equations_df, edges_df, 1e-12), [(1, 1.0), (2, 2.0), (3, 2.0)]
    )
    with pytest.raises(ArithmeticError):
        solve(equations_df, edges_df, 1e-12, max_iterations=1)


def test_sample_stddev_avoids_catastrophic_cancellation(spark):
    groups = {
        1: [10**12, 10**12 + 1, 10**12 + 2],
        2: [7] * 3,
        3: [5],
        4: [1, 99, 40, 40],
    }
    df = create_dataframe(
        spark, "key long, value long", [(k, v) for k in groups for v in groups[k]]
    )
    stddev_df = df.groupBy("key").agg(sample_stddev(moments(col("value"))))
    assert_same_rows(
        stddev_df, [(1, 1.0), (2, 0.0), (3, None), (4, statistics.stdev(groups[4]))]
    )


def test_variances_tie_only_when_exactly_equal(spark):
    # (count, sum, sum of squares) for up to 10^12 values. The first three have a variance of exactly
    # 1/3; the last variance differs but rounds to the same double.
    summaries = [(3, 1, 1), (3 * 10**11 + 1, 0, 10**11), (10**12, 0, 333333333333)]
    summaries.append((10**12, 1, 333333333333))
    variances = [
        Fraction(n * sum_squares - s * s, n * (n - 1))
        for n, s, sum_squares in summaries
    ]
    assert len(set(variances)) == 2 and len(set(map(float, variances))) == 1

    decimal_cols = [
        col(name).cast("decimal(38, 0)").alias(name) for name in ("total", "squares")
    ]
    df = create_dataframe(spark, "n long, total long, squares long", summaries)
    keyed_df = df.withColumn("key", variance_sort_key(struct("n", *decimal_cols)))
    assert_same_rows(rows_at_extreme(keyed_df, "key", F.max).drop("key"), summaries[:3])
    assert_same_rows(rows_at_extreme(keyed_df, "key", F.min).drop("key"), summaries[3:])
