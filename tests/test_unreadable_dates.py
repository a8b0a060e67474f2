"""Tests that jobs either fail on an unparseable date or skip the affected row."""

import pytest

from tests.helpers import assert_same_rows
from tests.made_up import match, write_tables
from touchline.queries.catalogue import QUERIES

# Synthetic value: well formed, but not a valid calendar date.
BAD_DATE = "2012-02-30 00:00:00"


@pytest.fixture(scope="module")
def sound_tables():
    seasons = [f"{year}/{year + 1}" for year in range(2011, 2016)]
    rating = {"player_api_id": 101, "date": "2011-01-01 00:00:00"}
    return {
        "raw_matches": [
            match(match_id, season=season) for match_id, season in enumerate(seasons)
        ],
        "raw_player_attributes": [
            {**rating, "potential": 1, "sprint_speed": 2, "shot_power": 3}
        ],
    }


@pytest.fixture(scope="module")
def sound_dir(sound_tables, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("sound"), sound_tables)


@pytest.fixture(scope="module")
def faulty_dir(sound_tables, tmp_path_factory):
    matches, [rating] = sound_tables.values()
    invalid_tables = {
        "raw_matches": [*matches, match(9, date=BAD_DATE)],
        "raw_player_attributes": [
            rating,
            {**rating, "player_api_id": 5, "date": BAD_DATE},
        ],
    }
    return write_tables(tmp_path_factory.mktemp("faulty"), invalid_tables)


@pytest.mark.parametrize(
    "name",
    [
        "build_appearances",
        "build_matches",
        "build_ratings",
        "cleanest_period",
        "date_coverage",
        "league_report",
        "merge_match_changes",
        "nulls_by_year",
        "potential_history",
        "potential_range",
    ],
)
def test_fails_on_invalid_date(spark, faulty_dir, name):
    with pytest.raises(Exception, match=f"Unreadable date: {BAD_DATE}"):
        QUERIES[name](spark, faulty_dir).collect()


@pytest.mark.parametrize(
    "name",
    [
        "approx_rating_quantiles",
        "elo_ratings",
        "lineup_changes",
        "rating_periods",
        "stream_curated_matches",
        "stream_gap_monitor",
        "yearly_player_development",
    ],
)
def test_skips_rows_with_invalid_date(spark, sound_dir, faulty_dir, name):
    assert_same_rows(QUERIES[name](spark, faulty_dir), QUERIES[name](spark, sound_dir))
