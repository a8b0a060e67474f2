"""Builders for the curated tables.

Every builder drops raw rows with a missing value in any column, including columns it does not
select. To allow missing values in a column, such as the goal XML, drop that column from the input.
"""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, isnotnull, posexplode

from touchline.functions.football import result_label
from touchline.functions.gaps import drop_incomplete_rows
from touchline.functions.parsing import parse_timestamp_strict, try_parse_timestamp
from touchline.operators.tasks import repartition_by_row_count
from touchline.plans.matches import (
    complete_sides,
    match_facts,
    count_lineup_slots,
    explode_sides,
)
from touchline.schemas import CURATED_SCHEMAS, RAW_SCHEMAS
from touchline.scratch import materialize
from touchline.sources.tables import LazyTables, Tables

TimeReader = Callable[[Column], Column]


def build_leagues(raw_leagues: DataFrame) -> DataFrame:
    """Build the leagues table, keyed by country id. Leagues in the same country share an id."""
    return drop_incomplete_rows(raw_leagues).select(
        col("country_id").alias("league_id"), col("name").alias("league_name")
    )


def build_players(raw_players: DataFrame) -> DataFrame:
    """Build the players table with each player's static attributes."""
    players = drop_incomplete_rows(raw_players).withColumnRenamed(
        "player_api_id", "player_id"
    )
    return players.select(CURATED_SCHEMAS["players"].names)


def build_ratings(
    raw_attributes: DataFrame, parse_timestamp: TimeReader = parse_timestamp_strict
) -> DataFrame:
    """Build timestamped potential and sprint speed snapshots, keeping duplicates and conflicts."""
    return drop_incomplete_rows(raw_attributes).select(
        col("player_api_id").alias("player_id"),
        "potential",
        "sprint_speed",
        parse_timestamp(col("date")).alias("rated_at"),
    )


def dated_ratings(raw_attributes: DataFrame) -> DataFrame:
    """Like ``build_ratings``, but drop snapshots with an unparseable date instead of failing."""
    return build_ratings(raw_attributes, try_parse_timestamp).where(
        isnotnull("rated_at")
    )


def clean_matches(raw_matches: DataFrame) -> DataFrame:
    """Drop incomplete matches, then the XML column. Materialize this if several builders use it."""
    non_xml_columns = [
        name for name in RAW_SCHEMAS["raw_matches"].names if name != "goal"
    ]
    return drop_incomplete_rows(raw_matches).select(non_xml_columns)


def with_curated_match_columns(
    raw_matches: DataFrame, parse_timestamp: TimeReader = parse_timestamp_strict
) -> DataFrame:
    """Add the curated match columns to the raw matches without dropping any rows."""
    return match_facts(raw_matches).withColumns(
        {
            "played_at": parse_timestamp(col("date")),
            "result": result_label(col("home_goals"), col("away_goals")),
        }
    )


def build_matches(
    raw_matches: DataFrame, parse_timestamp: TimeReader = parse_timestamp_strict
) -> DataFrame:
    """Build the matches table with the home team's result. Duplicate rows are kept."""
    return with_curated_match_columns(
        drop_incomplete_rows(raw_matches), parse_timestamp
    ).select(CURATED_SCHEMAS["matches"].names)


def team_names(raw_teams: DataFrame) -> DataFrame:
    """Select ``team_id, team_name`` from every input row, including incomplete ones."""
    return raw_teams.select(
        col("team_api_id").alias("team_id"), col("team_long_name").alias("team_name")
    )


def build_teams(matches: DataFrame, raw_teams: DataFrame) -> DataFrame:
    """Pair each team in ``raw_teams`` with every league it plays in, per the curated ``matches``."""
    memberships = explode_sides(matches).select("team_id", "league_id").distinct()
    return memberships.join(team_names(drop_incomplete_rows(raw_teams)), "team_id")


def build_rosters(raw_matches: DataFrame) -> DataFrame:
    """Build the rosters table of distinct starters per team and season."""
    starters = complete_sides(raw_matches).withColumn("player_id", explode("starters"))
    return starters.select(CURATED_SCHEMAS["rosters"].names).distinct()


def build_appearances(raw_matches: DataFrame) -> DataFrame:
    """Build timestamped player appearances, with one row per match, side and lineup slot."""
    played_at = parse_timestamp_strict(col("date")).alias("played_at")
    lineups = (
        complete_sides(raw_matches)
        .select("match_id", "is_home", "team_id", played_at, "season", "starters")
        .distinct()
    )
    return (
        repartition_by_row_count(lineups, count_lineup_slots(raw_matches), "match_id")
        .select("*", posexplode("starters").alias("index", "player_id"))
        .withColumn("slot", (col("index") + 1).cast("long"))
        .select(
            "match_id", "is_home", "slot", "player_id", "team_id", "played_at", "season"
        )
    )


def curated_tables(
    raw_tables: Tables, league_id: int, materialized_names: Collection[str] = ()
) -> Tables:
    """Return the six curated tables and two single-league extracts as lazy plans.

    Each use of a plan rescans every column of its raw table, so the tables listed in
    ``materialized_names`` are materialized once, on first access.
    """
    builders = {
        "leagues": lambda: build_leagues(raw_tables["raw_leagues"]),
        "teams": lambda: build_teams(tables["matches"], raw_tables["raw_teams"]),
        "matches": lambda: build_matches(raw_tables["raw_matches"]),
        "rosters": lambda: build_rosters(raw_tables["raw_matches"]),
        "players": lambda: build_players(raw_tables["raw_players"]),
        "ratings": lambda: build_ratings(raw_tables["raw_player_attributes"]),
        "league_matches": lambda: tables["matches"].where(
            col("league_id") == league_id
        ),
        "league_teams": lambda: build_teams(
            tables["league_matches"], raw_tables["raw_teams"]
        ),
    }

    def build_table(name: str) -> DataFrame:
        return (
            materialize(builders[name]())
            if name in materialized_names
            else builders[name]()
        )

    tables = LazyTables(builders, build_table)
    return tables
