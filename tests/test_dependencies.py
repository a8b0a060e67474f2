"""Test functional dependency discovery against a brute-force search, and key constraint validation."""

import random
from functools import cache
from itertools import combinations

import pytest

from tests.helpers import assert_same_rows, create_dataframe, run_sql, collect_tuples
from touchline.jobs.relational_model import (
    PRIMARY_KEYS,
    FOREIGN_KEYS,
    validate_key_constraints,
)
from touchline.operators.dependencies import find_minimal_dependencies
from touchline.queries.curation import CURATED_TABLES_SQL
from touchline.queries.publishing import check_third_normal_form


def brute_force_dependencies(column_names, rows):
    """Return ``(determinant, dependent, is_key, breaks_3nf)`` for each minimal functional dependency."""

    @cache
    def count_distinct(*columns):
        indices = [column_names.index(name) for name in columns]
        return len({tuple(row[index] for index in indices) for row in rows})

    def determines(columns, name):
        return count_distinct(*columns) == count_distinct(*sorted([*columns, name]))

    def find_minimal_sets(predicate):
        subsets = (
            c
            for size in range(len(column_names) + 1)
            for c in combinations(sorted(column_names), size)
        )
        valid = [columns for columns in subsets if predicate(columns)]
        return [
            candidate
            for candidate in valid
            if not any(set(other) < set(candidate) for other in valid)
        ]

    if count_distinct(*column_names) < 2:
        return []
    keys = find_minimal_sets(
        lambda columns: count_distinct(*columns) == count_distinct(*column_names)
    )
    return [
        (
            columns,
            name,
            columns in keys,
            columns not in keys and all(name not in k for k in keys),
        )
        for name in column_names
        for columns in find_minimal_sets(
            lambda c: name not in c and determines(c, name)
        )
    ]


def test_dependencies_found_in_sample_are_verified_on_all_rows(spark):
    rng = random.Random(1)
    triples = [
        (rng.randrange(6), rng.randrange(6), rng.choice([None, "x"])) for _ in range(80)
    ]
    rows = [(a, b, (a + b) % 6, a // 2, text, 0) for a, b, text in triples] + [
        (0, 0, 0, 0, "y", 1)
    ]
    table = create_dataframe(
        spark, "a long, b long, c long, d long, mask string, f long", rows
    )
    actual = [
        tuple(vars(dependency).values())
        for dependency in find_minimal_dependencies(table, first_rows=10)
    ]
    assert sorted(actual) == sorted(brute_force_dependencies(table.columns, rows))


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_3nf_check_on_curated_tables_matches_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = []
    for name in ("teams", "leagues", "matches", "rosters", "players", "ratings"):
        table = run_sql(data_dir, CURATED_TABLES_SQL[name])
        for columns, *rest in brute_force_dependencies(
            table.column_names, collect_tuples(table)
        ):
            expected.append((name, ",".join(columns), *rest))
    assert_same_rows(check_third_normal_form(spark, data_dir), expected)


def test_validation_reports_each_violated_constraint(spark):
    def make_table(name, *ids):
        columns = dict.fromkeys([*PRIMARY_KEYS[name], *FOREIGN_KEYS.get(name, ())])
        schema = ", ".join(f"{column} long" for column in columns)
        return create_dataframe(
            spark, schema, [[row_id] * len(columns) for row_id in ids]
        )

    tables = {name: make_table(name, 1) for name in PRIMARY_KEYS} | {
        "players": make_table("players", 1, 1, 2)
    }
    expected_error = "^players has a repeated key; players.team_id is not in teams$"
    with pytest.raises(ValueError, match=expected_error):
        validate_key_constraints(tables)
