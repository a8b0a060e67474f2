"""Queries over match starting lineups."""

from pyspark.sql import DataFrame, SparkSession

from touchline.folders import new_scratch_path
from touchline.jobs.lineup_store import fetch_lineups, store_lineups
from touchline.plans import lineups
from touchline.plans.curated import dated_ratings
from touchline.plans.matches import dated_sides, side_lineups
from touchline.queries.inputs import read_raw_attributes, raw_matches
from touchline.queries.sql_views import with_shared_views
from touchline.scratch import materialize
from touchline.sources.tables import write_table

LAST_SEASON = "2015/2016"

_HOME_ELEVEN = "COLUMNS('home_player_')::BIGINT"


def home_lineups(
    spark: SparkSession,
    data_dir: str,
    season: str | None = None,
    team_id: int | None = None,
) -> DataFrame:
    """Return the home lineup, date and both team IDs for each complete match record."""
    return lineups.home_lineups(raw_matches(spark, data_dir), season, team_id)


HOME_LINEUPS_SQL = with_shared_views(
    f"SELECT {_HOME_ELEVEN}, date, home_team_api_id, away_team_api_id FROM clean_matches"
)


def get_season_home_teams(
    spark: SparkSession, data_dir: str, season: str = LAST_SEASON
) -> DataFrame:
    """Return the teams with a complete home match record in ``season``, numbered in ID order."""
    return lineups.season_home_teams(raw_matches(spark, data_dir), season)


SEASON_HOME_TEAMS_SQL = with_shared_views("""
    SELECT team_id, row_number() OVER (ORDER BY team_id) AS position
    FROM clean_sides WHERE is_home AND season = '2015/2016' GROUP BY team_id
""")


def split_lineups_by_team(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: str = LAST_SEASON,
    team_id: int = 6391,
) -> DataFrame:
    """Write one season's home lineups by team, then read back the rows for ``team_id``."""
    output_path = output_dir or new_scratch_path(spark, "lineups")
    store_lineups(raw_matches(spark, data_dir), season, output_path)
    return fetch_lineups(spark, output_path, team_id)


SPLIT_LINEUPS_BY_TEAM_SQL = with_shared_views(f"""
    SELECT {_HOME_ELEVEN}, home_team_api_id
    FROM clean_matches WHERE season = '2015/2016' AND home_team_api_id = 6391
""")


def lineup_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the starters each team changed since its previous match in the same season."""
    return lineups.lineup_changes(raw_matches(spark, data_dir))


LINEUP_CHANGES_SQL = with_shared_views("""
    SELECT team_id, season, match_id,
        CASE WHEN previous IS NOT NULL THEN
            list_unique([id FOR id IN starters IF NOT list_contains(previous, id)])::BIGINT
        END AS players_changed
    FROM (
        SELECT *, lag(starters) OVER (
            PARTITION BY team_id, season ORDER BY played_at, match_id) AS previous
        FROM (SELECT DISTINCT * FROM clean_sides WHERE team_id <> opponent_id)
    )
""")


def lineup_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each side's goals and its starters' mean ratings as of the match date."""
    match_sides = dated_sides(raw_matches(spark, data_dir))
    starting_lineups = materialize(
        side_lineups(match_sides, "team_id", "goals", "played_at")
    )
    return lineups.lineup_strength(
        starting_lineups, dated_ratings(read_raw_attributes(spark, data_dir))
    )


LINEUP_STRENGTH_SQL = with_shared_views("""
    WITH best AS (
        SELECT player_id, rated_at, max([potential, sprint_speed]) AS scores
        FROM ratings GROUP BY ALL
    )
    SELECT match_id, is_home, team_id, goals, count(scores) AS rated_starters,
        avg(scores[1]) AS mean_potential, avg(scores[2]) AS mean_sprint_speed
    FROM starts ASOF LEFT JOIN best ON best.player_id = starts.player_id AND rated_at <= played_at
    GROUP BY ALL
""")


def teammate_pairs(spark: SparkSession, data_dir: str, per_team: int = 3) -> DataFrame:
    """Return each team's most frequent pairs of starters with their win counts."""
    return lineups.teammate_pairs(raw_matches(spark, data_dir), per_team)


TEAMMATE_PAIRS_SQL = with_shared_views("""
    WITH pairs AS (
        SELECT team_id, a.player_id AS player_a, b.player_id AS player_b, count(*) AS matches,
            count(*) FILTER (a.goals > a.conceded) AS wins
        FROM starts AS a JOIN starts AS b USING (match_id, team_id)
        WHERE a.player_id < b.player_id AND team_id <> a.opponent_id GROUP BY ALL
    )
    SELECT team_id, row_number() OVER (
            PARTITION BY team_id ORDER BY matches DESC, wins DESC, player_a, player_b) AS position,
        player_a, player_b, matches, wins
    FROM pairs QUALIFY position <= 3
""")


def estimate_distinct_players(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct starter count per league and season from persisted sketches."""
    sketches = lineups.starter_sketches(raw_matches(spark, data_dir))
    output_path = output_dir or new_scratch_path(spark, "sketches")
    return lineups.estimate_distinct_starters(
        write_table(sketches, output_path, "starter_sketches")
    )
