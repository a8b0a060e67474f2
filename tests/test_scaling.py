"""Test that physical plans scale to large and skewed tables and still return correct results."""

import re

import pytest

from tests.helpers import assert_same_rows, final_plan, run_sql
from tests.made_up import match, write_tables
from touchline.queries.catalogue import QUERIES, get_equivalent_sql
from touchline.scratch import scratch_scope

# Queries that sort rows within a key, or assign row numbers or ranks.
ORDERING = [
    "league_standings",
    "lineup_changes",
    "lineup_strength",
    "mean_season_goals",
    "player_spells",
    "player_wins",
    "rating_periods",
    "team_form",
    "teammate_pairs",
]


@pytest.mark.parametrize("name", ORDERING)
def test_results_are_unchanged_with_many_partitions_and_shuffle_joins(
    spark, as_if_large, awkward_dir, name
):
    actual_df = QUERIES[name](spark, awkward_dir)
    assert_same_rows(actual_df, run_sql(awkward_dir, get_equivalent_sql(name)))
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|EvalPython", final_plan(actual_df)
    )


@pytest.mark.parametrize(
    "name", ["total_wins", "team_season_goals", "top_winning_teams"]
)
def test_home_and_away_share_one_scan_with_predicate_pushdown(
    spark, configure, awkward_dir, name
):
    configure({"spark.sql.maxMetadataStringLength": 10_000})
    plan = final_plan(QUERIES[name](spark, awkward_dir))
    [scan] = re.findall("FileScan.*", plan)
    assert (
        "EqualTo(league_id,21518)" in scan
        and "In(season" in scan
        and "IsNotNull(goal)" in scan
    )


@pytest.mark.parametrize("name", ["home_advantage_totals", "match_rule_violations"])
def test_unused_goal_xml_column_is_pruned(spark, configure, awkward_dir, name):
    configure({"spark.sql.maxMetadataStringLength": 10_000})
    read_schemas = re.findall(
        "ReadSchema: (.*)", final_plan(QUERIES[name](spark, awkward_dir))
    )
    assert read_schemas and not any("goal:string" in schema for schema in read_schemas)


def test_ever_present_players_uses_one_shuffle(spark, awkward_dir):
    assert (
        final_plan(QUERIES["ever_present_players"](spark, awkward_dir)).count(
            "Exchange"
        )
        == 1
    )


def test_lineup_fetch_prunes_to_one_partition(spark, awkward_dir):
    plan = final_plan(QUERIES["split_lineups_by_team"](spark, awkward_dir))
    assert re.search(r"PartitionFilters: \[[^]]*\(bucket#\d+L = \d+\)", plan)


def test_potential_history_uses_skew_join_for_hot_key(spark, as_if_skewed, awkward_dir):
    assert "skew=true" in final_plan(QUERIES["potential_history"](spark, awkward_dir))


@pytest.mark.parametrize("name", ["lineup_strength", "player_spells"])
def test_per_starter_rows_are_not_materialized_without_hot_keys(spark, tmp_path, name):
    matches = [match(i, i + 1, i + 2) for i in range(100)]
    with scratch_scope() as scope:
        QUERIES[name](spark, write_tables(tmp_path, {"raw_matches": matches}))
    assert sum(folder.count for folder in scope.folders) == 2 * len(matches)
