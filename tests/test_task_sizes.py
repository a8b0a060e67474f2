"""Tests that task sizes stay bounded even when the session has few shuffle partitions."""

import pytest

from tests.helpers import assert_same_rows, run_sql, track_shuffle_read_rows
from tests.made_up import match, write_tables
from touchline.operators import tasks
from touchline.operators.dependencies import find_minimal_dependencies
from touchline.queries.catalogue import QUERIES, get_equivalent_sql

MATCHES = [
    match(match_id, 2 * match_id + 1, 2 * match_id + 2) for match_id in range(200)
]


@pytest.fixture
def task_rows(spark, configure, monkeypatch):
    """Provide a helper that verifies a query at a task size and returns shuffle rows per task."""

    def run_query(name: str, data_dir: str, rows_per_task: int) -> list[int]:
        configure({"spark.sql.shuffle.partitions": 2})
        monkeypatch.setattr(tasks, "ROWS_PER_TASK", rows_per_task)
        with track_shuffle_read_rows(spark) as row_counts:
            result = QUERIES[name](spark, data_dir).collect()
        assert_same_rows(result, run_sql(data_dir, get_equivalent_sql(name)))
        return row_counts

    return run_query


def test_lineups_are_partitioned_based_on_pair_count(task_rows, tmp_path):
    matches = [
        match(match_id, 1 + match_id % 50, 51 + match_id % 50)
        for match_id in range(500)
    ]
    data_dir = write_tables(tmp_path, {"raw_matches": matches}, parts=1)
    assert max(task_rows("teammate_pairs", data_dir, 2000)) <= 150


def test_roles_are_counted_in_bounded_tasks(task_rows, tmp_path):
    data_dir = write_tables(tmp_path, {"raw_matches": MATCHES})
    # Only deduplication, with one row per lineup, uses the session's shuffle partition count.
    dedup_rows, *other_counts = sorted(
        task_rows("roster_roles", data_dir, 200), reverse=True
    )
    assert dedup_rows == 2 * len(MATCHES) and max(other_counts) <= 300


def test_latest_starts_sort_scales_task_count(task_rows, awkward_dir):
    assert (
        sum(
            row_count > 0 for row_count in task_rows("current_teams", awkward_dir, 1000)
        )
        >= 20
    )


def test_dependencies_are_checked_in_bounded_tasks(spark, monkeypatch):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 100)
    with track_shuffle_read_rows(spark) as row_counts:
        result = find_minimal_dependencies(
            spark.range(2000).selectExpr("id", "id div 2 AS half")
        )
    assert [(dep.determinant, dep.dependent) for dep in result] == [(("id",), "half")]
    assert max(row_counts) <= 1000


def test_yearly_means_are_aggregated_in_bounded_tasks(task_rows, tmp_path):
    scores = {"potential": 60, "sprint_speed": 70, "shot_power": None}
    ratings = [
        {"player_api_id": player_id, "date": f"{year}-01-01 00:00:00", **scores}
        for player_id in range(1000)
        for year in (2011, 2012, 2012)
    ]
    data_dir = write_tables(tmp_path, {"raw_player_attributes": ratings})
    assert max(task_rows("yearly_player_development", data_dir, 200)) <= 400
