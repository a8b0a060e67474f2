"""Test null profiling, key checks and selection of the most complete period."""

import math

import pytest

from tests.helpers import assert_same_rows, create_dataframe, collect_tuples
from touchline.functions.gaps import drop_incomplete_rows
from touchline.operators import profile


def test_nan_counts_as_missing_and_special_column_names_are_supported(spark):
    rows = [(1.0, "a"), (math.nan, "b"), (None, ""), (2.0, None)]
    df = create_dataframe(spark, "`x.y` double, `it's ``odd``` string", rows)

    expected_null_counts = [("x.y", "double", 4, 2), ("it's `odd`", "string", 4, 1)]
    assert_same_rows(profile.count_nulls_by_column(df), expected_null_counts)
    assert_same_rows(
        profile.rank_columns_by_nulls(df), [("it's `odd`", 1, 1), ("x.y", 2, 2)]
    )
    assert_same_rows(drop_incomplete_rows(df), rows[:1])
    assert_same_rows(drop_incomplete_rows(df, subset=["x.y"]), [rows[0], rows[3]])


@pytest.mark.parametrize(
    ("keys", "expected"),
    [([], (0, 0, True)), ([1, None], (2, 2, True)), ([1, None, None], (3, 2, False))],
)
def test_key_uniqueness_treats_null_as_a_value(spark, keys, expected):
    df = create_dataframe(spark, "key long", zip(keys))
    assert collect_tuples(profile.check_key_uniqueness(df, ["key"])) == [expected]


@pytest.mark.parametrize(
    ("left", "right", "expected"),
    [
        ([], [], (0, 0, True)),
        ([1, 1, None], [None, 1], (0, 0, True)),
        ([1, 2], [3], (2, 1, False)),
    ],
)
def test_compare_key_sets_counts_unmatched_keys(spark, left, right, expected):
    left, right = (
        create_dataframe(spark, "key long", zip(keys)) for keys in (left, right)
    )
    assert collect_tuples(profile.compare_key_sets(left, right, ["key"])) == [expected]


@pytest.mark.parametrize(
    ("years", "expected"),
    [(1, [(2005, 2005, 0)]), (2, [(2002, 2003, 7)]), (3, [(2001, 2003, 10)]), (4, [])],
)
def test_most_complete_period_is_contiguous_and_prefers_latest_on_ties(
    spark, years, expected
):
    nulls_by_year = {2001: 3, 2002: 4, 2003: 3, 2005: 0}
    df = create_dataframe(spark, "year long, null_count long", nulls_by_year.items())
    assert collect_tuples(profile.cleanest_period(df, years)) == expected
