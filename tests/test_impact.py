"""Test player impact estimates against a closed-form ridge regression and a hand-computed case."""

import numpy as np
import pytest

from tests.helpers import (
    assert_same_rows,
    create_dataframe,
    read_rows,
    track_shuffle_read_rows,
)
from tests.made_up import match
from touchline.models import impact
from touchline.queries import models


def reference_impacts(rows, penalty):
    complete_rows = (
        row for row in rows if all(v is not None and v == v for v in row.values())
    )
    matches = list({row["match_api_id"]: row for row in complete_rows}.values())
    lineups = [
        [
            {int(row[f"{side}_player_{slot}"]) for slot in range(1, 12)}
            for side in ("home", "away")
        ]
        for row in matches
    ]
    players = sorted({player for home, away in lineups for player in home | away})
    design = np.array(
        [[1, *((p in home) - (p in away) for p in players)] for home, away in lineups]
    )
    margins = [row["home_team_goal"] - row["away_team_goal"] for row in matches]
    normal_matrix = design.T.astype(float) @ design + np.diag(
        [0, *[penalty] * len(players)]
    )
    home_advantage, *impacts = np.linalg.solve(
        normal_matrix, design.T @ margins
    ).tolist()
    start_counts = (
        sum(player in home | away for home, away in lineups) for player in players
    )
    return [(*row, home_advantage) for row in zip(players, start_counts, impacts)]


def test_impacts_match_closed_form_solution(spark, awkward_dir):
    expected = reference_impacts(read_rows(awkward_dir, "raw_matches"), 100)
    assert_same_rows(
        models.estimate_player_impact(spark, awkward_dir), expected, tolerance=1e-4
    )


def test_player_on_both_teams_has_zero_impact_and_matches_are_deduplicated(spark):
    def match_with_shared_player(*args):
        return match(*args, home_player_1=7.0, away_player_1=7.0)

    rows = [match_with_shared_player(1, 1, 2, (3, 0))] * 2 + [
        match_with_shared_player(2, 2, 1, (0, 1))
    ]
    actual = impact.player_impact(
        create_dataframe(spark, "raw_matches", rows), penalty=40
    ).collect()
    # Margins of 3 and -1 imply a home advantage of 1 and a team effect of 2, which regularization halves.
    assert sorted(row.impact for row in actual) == pytest.approx(
        [-0.05] * 10 + [0] + [0.05] * 10
    )
    assert all(
        (row.matches, row.home_advantage) == (2, pytest.approx(1)) for row in actual
    )


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert models.estimate_player_impact(spark, empty_dir).collect() == []


def test_solver_shuffles_fewer_rows_than_player_starts(spark):
    rows = [match(n, 1 + n % 3, 4 + n % 2, (n % 3, n % 4)) for n in range(1000)]
    with track_shuffle_read_rows(spark) as rows_per_task:
        actual = impact.player_impact(
            create_dataframe(spark, "raw_matches", rows), penalty=100
        ).collect()
    assert_same_rows(actual, reference_impacts(rows, 100), tolerance=1e-4)
    assert sum(rows_per_task) < 22 * len(rows)
