"""Test the league queries against hand-computed results for a ten-match dataset."""

from dataclasses import replace
from datetime import date, datetime

import pytest

from tests.helpers import assert_same_rows, create_dataframe, collect_tuples
from tests.made_up import LEAGUE_ID, match
from touchline.plans import players, teams
from touchline.plans.curated import curated_tables
from touchline.schemas import CURATED_SCHEMAS
from touchline.study import DEFAULT_STUDY_CONFIG

# (season start year, home team ID, away team ID, score)
MATCHES = [
    (2011, 1, 2, (2, 0)),
    (2011, 2, 1, (1, 3)),
    (2012, 2, 1, (2, 1)),
    (2012, 1, 2, (0, 1)),
    (2013, 1, 3, (4, 0)),
    (2013, 3, 1, (1, 1)),
    (2014, 3, 2, (2, 1)),
    (2015, 3, 1, (1, 0)),
    (2015, 3, 2, (3, 2)),
]
SEASONS_WITH_TEAM = {
    (10, 1): [2011, 2012, 2013, 2014],
    (11, 2): [2011, 2012, 2014],
    (11, 3): [2014],
    (12, 4): [2011, 2012, 2014],
    (13, 3): [2011, 2012, 2014],
    (14, 1): [2011, 2012, 2014],
    (15, 2): [2012, 2013, 2014, 2015],
}
RATINGS = [
    (10, 60, 50, datetime(2010, 6, 1)),
    (10, 70, 50, datetime(2012, 6, 1)),
    (10, 80, 50, datetime(2015, 12, 31, 12)),
    (11, 75, 60, datetime(2012, 6, 1)),
    (11, 75, 60, datetime(2013, 6, 1)),
    (12, 65, 70, datetime(2012, 6, 1)),
    (12, 65, 70, datetime(2014, 6, 1)),
    (13, 50, 40, datetime(2012, 6, 1)),
    (15, 40, 55, datetime(2012, 6, 1)),
    (15, 90, 55, datetime(2014, 6, 1)),
]


def season_label(year):
    return f"{year}/{year + 1}"


@pytest.fixture(scope="module")
def tables(spark):
    matches = [
        match(n, *result, season=season_label(year))
        for n, (year, *result) in enumerate(MATCHES)
    ]
    team_names = ["Alpha", "Beta", "Gamma", "Delta", "Epsilon"]
    player_rows = [
        (player_id, f"P{player_id}", 180.5, 160) for player_id in range(10, 16)
    ]
    raw = {
        "raw_matches": create_dataframe(
            spark, "raw_matches", [*matches, match(9, 4, 5, (5, 0), league_id=1)]
        ),
        "raw_teams": create_dataframe(
            spark, "raw_teams", [(n, n, t, t) for n, t in enumerate(team_names, 1)]
        ),
        "raw_players": create_dataframe(spark, "raw_players", player_rows),
    }
    curated = curated_tables(raw, LEAGUE_ID)
    rosters = [
        (*pair, season_label(year))
        for pair, years in SEASONS_WITH_TEAM.items()
        for year in years
    ]
    return {
        **{
            name: curated[name]
            for name in ("matches", "league_matches", "league_teams", "players")
        },
        "rosters": create_dataframe(spark, CURATED_SCHEMAS["rosters"], rosters),
        "ratings": create_dataframe(spark, CURATED_SCHEMAS["ratings"], RATINGS),
    }


EXPECTED_ORDERED_RESULTS = {
    teams.home_wins: [(3, 3), (1, 1), (2, 1)],
    teams.away_wins: [(1, 1), (2, 1)],
    teams.total_wins: [(1, 2), (2, 2)],
    players.potential_variation: [(10, 10.0), (11, 0.0), (12, 0.0)],
}

EXPECTED_RESULTS = {
    teams.top_winning_teams: [(1, 2), (2, 2)],
    teams.winner_sets_equal: [(1, 0, False)],
    teams.get_top_team_players: [
        (1, 10, "P10"),
        (1, 14, "P14"),
        (2, 11, "P11"),
        (2, 15, "P15"),
    ],
    teams.mean_season_goals: [
        (1, "Alpha", 11 / 3, 1),
        (2, "Beta", 2.0, 2),
        (3, "Gamma", 1.0, 3),
    ],
    teams.aggregate_team_goals: [(1, 11), (2, 5), (3, 3)],
    teams.join_goals_and_attributes: [(1, 2101.5, 11), (2, 3573.0, 5), (3, 1902.0, 3)],
    players.ever_present_players: [(10,), (11,), (12,), (13,), (14,)],
    players.most_variable_players: [(10, "P10", 10.0)],
    players.least_variable_players: [(11, "P11", 0.0), (12, "P12", 0.0)],
}


@pytest.mark.parametrize("question", EXPECTED_ORDERED_RESULTS)
def test_query_returns_expected_rows_in_order(tables, question):
    assert (
        collect_tuples(question(tables, DEFAULT_STUDY_CONFIG))
        == EXPECTED_ORDERED_RESULTS[question]
    )


@pytest.mark.parametrize("question", EXPECTED_RESULTS)
def test_query_returns_expected_rows(tables, question):
    assert_same_rows(question(tables, DEFAULT_STUDY_CONFIG), EXPECTED_RESULTS[question])


def test_home_only_winners_are_included_when_both_sides_not_required(tables):
    config = replace(DEFAULT_STUDY_CONFIG, require_both_sides=False)
    assert_same_rows(teams.top_winning_teams(tables, config), [(3, 3)])
    assert_same_rows(
        teams.get_leaders_by_league(tables, config),
        [
            (LEAGUE_ID, "wins", 3, 3.0),
            (LEAGUE_ID, "mean_goals", 1, 11 / 3),
            (1, "wins", 4, 1.0),
            (1, "mean_goals", 4, 5.0),
        ],
    )


def test_potential_history_returns_one_null_row_for_unrated_player(tables):
    history = collect_tuples(players.potential_history(tables, DEFAULT_STUDY_CONFIG))
    assert len(history) == 9
    assert [row for row in history if row[0] == 14] == [(14, None, None)]


def test_potential_range_includes_entire_last_day(tables):
    ranges_df = players.potential_range(
        tables, DEFAULT_STUDY_CONFIG, date(2011, 1, 1), date(2016, 1, 1)
    )
    assert_same_rows(ranges_df, [(10, 10)])


def test_most_variable_players_is_empty_when_player_record_is_missing(tables):
    filtered_tables = {**tables, "players": tables["players"].where("player_id <> 10")}
    assert (
        players.most_variable_players(filtered_tables, DEFAULT_STUDY_CONFIG).count()
        == 0
    )
