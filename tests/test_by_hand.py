"""Test queries on a few synthetic matches against hand-computed results."""

from datetime import datetime

import pytest

from tests.helpers import assert_same_rows
from tests.made_up import LEAGUE_ID, match, write_tables
from touchline.queries.catalogue import QUERIES


def match_on_day(day: int, *args, **overrides) -> dict:
    """Build a match with id ``day``, played on that day of September 2011."""
    return match(day, *args, **{"date": str(september_date(day)), **overrides})


def september_date(day: int) -> datetime:
    return datetime(2011, 9, day)


def player(player_id: int) -> dict:
    return {
        "player_api_id": player_id,
        "player_name": f"P{player_id}",
        "height": 1.0,
        "weight": 1,
    }


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, matches, **tables):
        return QUERIES[name](
            spark, write_tables(tmp_path, {"raw_matches": matches, **tables})
        )

    return run_query


def test_form_uses_five_match_window_and_streak_uses_full_history(run):
    scores = [(0, 2), (1, 1), *[(1, 0)] * 6, (0, 9)]
    matches = [match_on_day(day, 1, 2, score) for day, score in enumerate(scores, 1)]
    form = run("team_form", [*matches, matches[3], match_on_day(10, date=None)]).where(
        "team_id = 1"
    )
    assert_same_rows(
        form.drop("team_id"),
        [
            *[(1, 0, 0, 0, 0), (2, 1, 0, -2, 0), (3, 2, 1, -2, 0), (4, 3, 4, -1, 1)],
            *[(5, 4, 7, 0, 2), (6, 5, 10, 1, 3), (7, 5, 13, 4, 4), (8, 5, 15, 5, 5)],
            (9, 5, 15, 5, 6),
        ],
    )


def test_returning_to_a_team_starts_a_new_spell(run):
    matches = [
        match_on_day(day, team, 9, home_player_1=7.0)
        for day, team in enumerate([1, 1, 2, 1], 1)
    ]
    spells = run(
        "player_spells",
        [*matches, matches[0], match_on_day(5, 3, home_player_1=7.0, goal=None)],
    )
    assert_same_rows(
        spells.where("player_id = 7").drop("player_id"),
        [
            (1, 1, None, september_date(1), september_date(2), 2),
            (2, 2, 1, september_date(3), september_date(3), 1),
            (3, 1, 2, september_date(4), september_date(4), 1),
        ],
    )


def test_turnover_requires_consecutive_seasons(run):
    matches = [
        match_on_day(1, season="2010/2011"),
        match_on_day(2, season="2010/2011", home_player_1=7.0),
        match_on_day(3, season="2011/2012", home_player_1=8.0, home_player_2=9.0),
        match_on_day(4, season="2012/13"),
        match_on_day(5, season="2013/2014"),
    ]
    assert_same_rows(
        run("squad_turnover", matches).where("team_id = 1").drop("team_id"),
        [
            ("2010/2011", 12, None, None, None),
            ("2011/2012", 11, 9, 2, 3),
            ("2013/2014", 11, None, None, None),
        ],
    )


def test_teammate_pairs_are_ranked_by_matches_then_wins_then_ids(run):
    def make_match_with_starters(day, score, *starters):
        lineup = [*starters, *range(1000 * day, 1000 * day + 11 - len(starters))]
        return match_on_day(
            day, 1, 2, score, **{f"home_player_{n}": p for n, p in enumerate(lineup, 1)}
        )

    loss = make_match_with_starters(1, (0, 1), 1, 2, 8, 9)
    win = make_match_with_starters(2, (1, 0), 9, 8, 3)
    pairs = (
        run("teammate_pairs", [loss, loss, win]).where("team_id = 1").drop("team_id")
    )
    assert_same_rows(pairs, [(1, 8, 9, 2, 1), (2, 3, 8, 1, 1), (3, 3, 9, 1, 1)])


def test_teams_tied_on_points_goal_difference_and_goals_share_a_position(run):
    matches = [
        match_on_day(1, 1, 2, (3, 2)),
        match_on_day(2, 3, 4, (1, 0), goal=None),
        match_on_day(3, 5, 6, (1, 1)),
    ]
    teams = [{"team_api_id": 1, "team_long_name": "One", "team_short_name": "O"}]
    standings = run(
        "league_standings",
        [*matches, matches[0], match_on_day(4, 7, 7)],
        raw_teams=teams,
    )
    assert_same_rows(
        standings.drop("league_id", "season"),
        [
            (1, "One", 1, 1, 0, 0, 3, 2, 3, 1),
            (3, None, 1, 1, 0, 0, 1, 0, 3, 2),
            (5, None, 1, 0, 1, 0, 1, 1, 1, 3),
            (6, None, 1, 0, 1, 0, 1, 1, 1, 3),
            (2, None, 1, 0, 0, 1, 2, 3, 0, 5),
            (4, None, 1, 0, 0, 1, 0, 1, 0, 6),
        ],
    )


def test_top_three_scorers_include_ties(run):
    scorers = (
        [(1, "n")] * 4
        + [(2, "p")] * 3
        + [(3, "n"), (4, "n")] * 2
        + [(5, "n"), (5, "o")]
    )
    template = "<value><player1>{}</player1><goal_type>{}</goal_type></value>"
    values = (template.format(*scorer) for scorer in scorers)
    matches = [match_on_day(1, goal=f"<goal>{''.join(values)}</goal>")] * 2
    top_scorers = run("top_scorers", matches, raw_players=[player(1)]).drop(
        "league_id", "season"
    )
    assert_same_rows(
        top_scorers,
        [(1, "P1", 4, 1), (2, None, 3, 2), (3, None, 2, 3), (4, None, 2, 3)],
    )


def test_each_validation_rule_flags_violating_matches(run):
    matches = [
        *[match_on_day(1, home_player_1=float("nan"), home_player_2=float("nan"))] * 2,
        match_on_day(2, away_team_api_id=1),
        match_on_day(3, away_player_5=101.0),
        match_on_day(4, season="2011/2013"),
        match_on_day(5, date="2012-07-01 00:00:00"),
        match_on_day(6, date="2012-06-30 23:00:00"),
        match_on_day(7, 3, 4),
        match_on_day(8, 5, 3, date="2011-09-07 20:00:00"),
    ]
    rules = ["same_team", "repeated_starter", "season_label", "date_outside_season"]
    expected = [*enumerate(rules, 2), (7, "double_booked"), (8, "double_booked")]
    assert_same_rows(run("match_rule_violations", matches), expected)


def test_orphan_references_count_every_occurrence(run):
    duplicate_match = match_on_day(
        1, home_player_1=7.0, home_player_2=7.0, home_player_3=None
    )
    orphans = run(
        "orphan_references",
        [duplicate_match, duplicate_match, match_on_day(2, league_id=5)],
        raw_players=[
            player(offset + slot) for offset in (100, 200) for slot in range(1, 12)
        ],
        raw_teams=[{"team_api_id": 1}],
        raw_leagues=[{"country_id": LEAGUE_ID, "name": "First"}],
        raw_player_attributes=[
            {"player_api_id": 8},
            {"player_api_id": 101},
            {"potential": 1},
        ],
    )
    assert_same_rows(
        orphans,
        [
            *[("match_league", 5, 1), ("match_team", 2, 3), ("match_player", 7, 4)],
            *[("rating_player", 8, 1), ("league_country", LEAGUE_ID, 1)],
        ],
    )


def test_moves_between_seasons_violate_only_dependencies_without_season(run):
    matches = [
        match_on_day(1),
        match_on_day(2, 1, 3, season="2012/2013", league_id=5, away_player_1=201.0),
    ]
    assert_same_rows(
        run("model_dependency_check", matches),
        [
            ("team->league", 3, 1, 2, False),
            ("team,season->league", 4, 0, 1, True),
            ("player->team", 32, 1, 2, False),
            ("player,season->team", 44, 0, 1, True),
        ],
    )


def test_current_team_comes_from_latest_start(run):
    latest_match = match_on_day(1, 3, date=str(september_date(20)), home_player_1=7.0)
    matches = [latest_match, match_on_day(2, home_player_1=7.0)]
    teams = run("current_teams", matches, raw_players=[player(7), player(8)])
    assert_same_rows(teams, [(7, "P7", 3, september_date(20)), (8, "P8", None, None)])


def test_role_is_most_frequent_slot_with_lowest_slot_as_tiebreaker(run):
    matches = [
        match_on_day(1, home_player_9=7.0, home_player_5=8.0),
        match_on_day(2, home_player_9=7.0, home_player_3=8.0),
        *[match_on_day(3, home_player_2=7.0)] * 3,
    ]
    roles = (
        run("roster_roles", matches).where("player_id < 9").drop("team_id", "season")
    )
    assert_same_rows(roles, [(7, 9, 2), (8, 3, 1)])


def test_preview_sorts_nulls_last_without_dropping_rows(run):
    ratings = [(None, 1), (2, None), (2, 50), (1, 9)]
    snapshots = [
        {"player_api_id": p, "date": "2011", "potential": score} for p, score in ratings
    ]
    preview = run("preview_rows", [], raw_player_attributes=snapshots)
    actual = preview.select("position", "player_api_id", "potential")
    assert_same_rows(actual, [(1, 1, 9), (2, 2, 50), (3, 2, None), (4, None, 1)])


def test_calendar_sorts_nulls_last(run):
    matches = [
        match_on_day(1, league_id=None),
        match_on_day(2, season=None),
        match_on_day(3, date="2012-02-30 00:00:00"),
    ]
    calendar = run(
        "match_calendar",
        [
            *matches,
            match_on_day(5),
            match_on_day(4),
            match_on_day(4),
            match_on_day(6, league_id=1),
        ],
    )
    assert_same_rows(
        calendar.select("position", "match_id"), enumerate([6, 4, 5, 3, 2, 1], 1)
    )


def test_dropped_rows_cascade_through_foreign_keys(run):
    teams = [
        {
            "team_api_id": n,
            "team_fifa_api_id": n,
            "team_long_name": "T",
            "team_short_name": "T",
        }
        for n in (1, 2, 3)
    ]
    leagues = (LEAGUE_ID, "B"), (LEAGUE_ID, "A"), (5, "Stateless")
    counts = run(
        "build_relational_model",
        [
            match_on_day(1, 1, 2),
            match_on_day(1, 1, 2),
            match_on_day(2, 1, 3),
            match_on_day(3, 3, 4, league_id=5),
        ],
        raw_countries=[{"id": LEAGUE_ID, "name": "Aland"}],
        raw_leagues=[
            {"country_id": country, "name": name} for country, name in leagues
        ],
        raw_teams=teams,
        raw_players=[player(101), player(301)],
    )
    assert_same_rows(
        counts,
        [
            *[("countries", 1, 0, 0), ("leagues", 1, 1, 1), ("teams", 2, 1, 1)],
            *[("players", 2, 0, 0), ("matches", 1, 0, 2), ("rosters", 1, 0, 43)],
        ],
    )


def test_curated_profile_counts_duplicates_and_is_case_and_whitespace_sensitive(run):
    matches = [
        match_on_day(1),
        match_on_day(1),
        match_on_day(2, 2, 3, (1, 1), league_id=7),
        match_on_day(3, goal=None),
    ]
    names = ["Ana", "Ana", "ana", "Ana "]
    players = [
        player(player_id) | {"player_name": name}
        for player_id, name in enumerate(names)
    ]
    profile = run("profile_curated_tables", matches, raw_players=players).collect()
    actual = {tuple(row[:2]): tuple(row[2:]) for row in profile}
    expected = {
        ("matches", "match_id"): ("bigint", 3, 3, 2),
        ("matches", "played_at"): ("timestamp_ntz", 3, 3, 2),
        ("matches", "result"): ("string", 3, 3, 2),
        ("league_matches", "match_id"): ("bigint", 2, 2, 1),
        ("rosters", "team_id"): ("bigint", 33, 33, 3),
        ("rosters", "player_id"): ("bigint", 33, 33, 33),
        ("players", "player_name"): ("string", 4, 4, 3),
        ("players", "height"): ("double", 4, 4, 1),
        ("teams", "team_id"): ("bigint", 0, 0, 0),
    }
    assert {key: actual.get(key) for key in expected} == expected
