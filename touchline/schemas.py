"""Schemas for the provider's raw tables and the curated tables."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_INTEGER = LongType()
_REAL = DoubleType()
_TEXT = StringType()
_TIME = TimestampNTZType()

HOME_SLOTS = tuple(f"home_player_{slot}" for slot in range(1, 12))
AWAY_SLOTS = tuple(f"away_player_{slot}" for slot in range(1, 12))
LINEUP_SLOTS = HOME_SLOTS + AWAY_SLOTS
RATING_SCORES = ("potential", "sprint_speed", "shot_power")


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _get_match_column_types(slot_type: DataType) -> dict[str, DataType]:
    return {
        "match_api_id": _INTEGER,
        "league_id": _INTEGER,
        "season": _TEXT,
        "date": _TEXT,
        "home_team_api_id": _INTEGER,
        "away_team_api_id": _INTEGER,
        "home_team_goal": _INTEGER,
        "away_team_goal": _INTEGER,
        **dict.fromkeys(LINEUP_SLOTS, slot_type),
        "goal": _TEXT,
    }


RAW_SCHEMAS = {
    "raw_countries": _schema(id=_INTEGER, name=_TEXT),
    "raw_leagues": _schema(country_id=_INTEGER, name=_TEXT),
    "raw_teams": _schema(
        team_api_id=_INTEGER,
        team_fifa_api_id=_INTEGER,
        team_long_name=_TEXT,
        team_short_name=_TEXT,
    ),
    "raw_players": _schema(
        player_api_id=_INTEGER, player_name=_TEXT, height=_REAL, weight=_INTEGER
    ),
    "raw_player_attributes": _schema(
        player_api_id=_INTEGER, date=_TEXT, **dict.fromkeys(RATING_SCORES, _INTEGER)
    ),
    # The provider exports lineup IDs as floating-point numbers, with NaN for an empty slot.
    "raw_matches": _schema(**_get_match_column_types(_REAL)),
}

DELIVERED_MATCHES_SCHEMA = _schema(**_get_match_column_types(_INTEGER))
DELIVERED_RATINGS_SCHEMA = _schema(
    player_api_id=_INTEGER, date=_TIME, **dict.fromkeys(RATING_SCORES, _INTEGER)
)

MATCH_CHANGES_SCHEMA = _schema(
    change_id=_INTEGER,
    issued_at=_TIME,
    received_at=_TIME,
    change_type=_TEXT,
    **_get_match_column_types(_REAL),
)

_TEAMS_SCHEMA = _schema(team_id=_INTEGER, league_id=_INTEGER, team_name=_TEXT)
_MATCHES_SCHEMA = _schema(
    match_id=_INTEGER,
    played_at=_TIME,
    season=_TEXT,
    home_team_id=_INTEGER,
    away_team_id=_INTEGER,
    result=_TEXT,
    league_id=_INTEGER,
    home_goals=_INTEGER,
    away_goals=_INTEGER,
)

CURATED_SCHEMAS = {
    "leagues": _schema(league_id=_INTEGER, league_name=_TEXT),
    "teams": _TEAMS_SCHEMA,
    "matches": _MATCHES_SCHEMA,
    "rosters": _schema(player_id=_INTEGER, team_id=_INTEGER, season=_TEXT),
    "players": _schema(
        player_id=_INTEGER, player_name=_TEXT, height=_REAL, weight=_INTEGER
    ),
    "ratings": _schema(
        player_id=_INTEGER, potential=_INTEGER, sprint_speed=_INTEGER, rated_at=_TIME
    ),
    "league_matches": _MATCHES_SCHEMA,
    "league_teams": _TEAMS_SCHEMA,
}
