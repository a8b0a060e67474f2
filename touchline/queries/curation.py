"""Exports of individual curated tables. Each query overwrites its output and reads it back."""

from pyspark.sql import DataFrame, SparkSession

from touchline.folders import new_scratch_path
from touchline.jobs.curate import export_table
from touchline.plans import curated as builders
from touchline.plans import ratings
from touchline.queries.inputs import (
    build_curated_tables,
    read_raw_attributes,
    raw_matches,
)
from touchline.queries.sql_views import with_shared_views
from touchline.sources.tables import write_table
from touchline.study import DEFAULT_STUDY_CONFIG


def _export_curated_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    output_dir: str | None,
    league_id: int = DEFAULT_STUDY_CONFIG.league_id,
) -> DataFrame:
    tables = build_curated_tables(spark, data_dir, league_id)
    return export_table(tables, name, output_dir or new_scratch_path(spark, name))


def build_leagues(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write leagues to CSV, using the country ID as the league ID."""
    return _export_curated_table(spark, data_dir, "leagues", output_dir)


BUILD_LEAGUES_SQL = """
    SELECT country_id AS league_id, name AS league_name
    FROM raw_leagues WHERE COLUMNS(*) IS NOT NULL
"""


def build_teams(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write teams to CSV, with their names and every league they played in."""
    return _export_curated_table(spark, data_dir, "teams", output_dir)


BUILD_TEAMS_SQL = with_shared_views("FROM teams")


def build_matches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write complete match records to CSV, with the result from the home team's perspective."""
    return _export_curated_table(spark, data_dir, "matches", output_dir)


BUILD_MATCHES_SQL = with_shared_views("FROM matches")


def build_rosters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each team's starters per season to CSV, sorted by team and season."""
    return _export_curated_table(spark, data_dir, "rosters", output_dir)


BUILD_ROSTERS_SQL = with_shared_views("FROM rosters")


def build_players(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write players to CSV, with their name, height and weight."""
    return _export_curated_table(spark, data_dir, "players", output_dir)


BUILD_PLAYERS_SQL = with_shared_views("FROM players")


def build_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write complete snapshots of potential and sprint speed to CSV."""
    return _export_curated_table(spark, data_dir, "ratings", output_dir)


BUILD_RATINGS_SQL = with_shared_views("FROM ratings")


def league_matches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    league_id: int = DEFAULT_STUDY_CONFIG.league_id,
) -> DataFrame:
    """Write one league's curated matches to CSV."""
    return _export_curated_table(
        spark, data_dir, "league_matches", output_dir, league_id
    )


LEAGUE_MATCHES_SQL = with_shared_views("FROM matches WHERE league_id = 21518")


def league_teams(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    league_id: int = DEFAULT_STUDY_CONFIG.league_id,
) -> DataFrame:
    """Write one league's curated teams to CSV."""
    return _export_curated_table(spark, data_dir, "league_teams", output_dir, league_id)


LEAGUE_TEAMS_SQL = with_shared_views("FROM teams WHERE league_id = 21518")


CURATED_TABLES_SQL = {
    "leagues": BUILD_LEAGUES_SQL,
    "teams": BUILD_TEAMS_SQL,
    "matches": BUILD_MATCHES_SQL,
    "rosters": BUILD_ROSTERS_SQL,
    "players": BUILD_PLAYERS_SQL,
    "ratings": BUILD_RATINGS_SQL,
    "league_matches": LEAGUE_MATCHES_SQL,
    "league_teams": LEAGUE_TEAMS_SQL,
}


def build_appearances(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write player appearances by match and lineup slot to Parquet."""
    appearances = builders.build_appearances(raw_matches(spark, data_dir))
    return write_table(
        appearances, output_dir or new_scratch_path(spark, "appearances"), "appearances"
    )


BUILD_APPEARANCES_SQL = with_shared_views("""
    SELECT DISTINCT match_id, is_home, unnest(range(1, 12)) AS slot, unnest(starters) AS player_id,
        team_id, played_at, season
    FROM clean_sides
""")


def rating_periods(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the rating history to Parquet as an SCD Type 2 table for point-in-time lookups."""
    periods = ratings.rating_periods(
        builders.dated_ratings(read_raw_attributes(spark, data_dir))
    )
    return write_table(
        periods, output_dir or new_scratch_path(spark, "history"), "rating_periods"
    )


RATING_PERIODS_SQL = with_shared_views("""
    WITH best AS (
        FROM ratings
        QUALIFY row_number() OVER (
            PARTITION BY player_id, rated_at ORDER BY potential DESC, sprint_speed DESC) = 1
    ), changed AS (
        FROM best
        QUALIFY [potential, sprint_speed] IS DISTINCT FROM
            lag([potential, sprint_speed]) OVER (PARTITION BY player_id ORDER BY rated_at)
    )
    SELECT player_id, rated_at AS valid_from,
        lead(rated_at) OVER (PARTITION BY player_id ORDER BY rated_at) AS valid_to,
        potential, sprint_speed
    FROM changed
""")
