"""Data previews and intermediate tables used in the league analysis."""

from pyspark.sql import DataFrame, SparkSession

from touchline.functions.gaps import drop_incomplete_rows
from touchline.operators.ranking import top_n_rows
from touchline.plans import teams
from touchline.plans.matches import explode_sides
from touchline.queries.inputs import (
    build_curated_tables,
    read_raw_attributes,
    raw_matches,
)
from touchline.queries.sql_views import GOAL_SEASONS, with_shared_views
from touchline.study import DEFAULT_STUDY_CONFIG, StudyConfig


def preview_complete_matches(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the first ``count`` complete match records by ID, including their goal XML."""
    preview_cols = (
        "match_api_id",
        "date",
        "home_team_api_id",
        "away_team_api_id",
        "goal",
    )
    matches = drop_incomplete_rows(raw_matches(spark, data_dir)).select(*preview_cols)
    return top_n_rows(matches, ["match_api_id"], count).select(
        "position", *preview_cols
    )


PREVIEW_COMPLETE_MATCHES_SQL = with_shared_views("""
    SELECT row_number() OVER (ORDER BY match_api_id) AS position, match_api_id, date,
        home_team_api_id, away_team_api_id, goal
    FROM clean_matches QUALIFY position <= 5
""")


def get_first_complete_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all columns of the complete match with the lowest ID as a sample record."""
    return (
        drop_incomplete_rows(raw_matches(spark, data_dir))
        .orderBy("match_api_id")
        .limit(1)
    )


FIRST_COMPLETE_ROW_SQL = with_shared_views(
    "FROM clean_matches ORDER BY match_api_id LIMIT 1"
)


def preview_rows(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the first ``count`` rating snapshots sorted by player, date and scores, nulls last."""
    snapshots = read_raw_attributes(spark, data_dir)
    return top_n_rows(snapshots, snapshots.columns, count)


PREVIEW_ROWS_SQL = """
    SELECT *, row_number() OVER (
        ORDER BY player_api_id, date, potential, sprint_speed, shot_power) AS position
    FROM raw_player_attributes QUALIFY position <= 5
"""


def unpivot_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each curated match into a home row and an away row for aggregation by team."""
    side_cols = ("is_home", "team_id", "opponent_id", "goals", "conceded")
    match_sides = explode_sides(build_curated_tables(spark, data_dir)["matches"])
    return match_sides.select(
        "match_id", "league_id", "season", "played_at", *side_cols
    )


UNPIVOT_TEAMS_SQL = with_shared_views("SELECT * EXCLUDE (starters) FROM clean_sides")


def goals_by_side(
    spark: SparkSession, data_dir: str, study: StudyConfig = DEFAULT_STUDY_CONFIG
) -> DataFrame:
    """Sum home and away goals separately per team and season; a side with no matches is null."""
    return teams.aggregate_goals_by_side(
        build_curated_tables(spark, data_dir, study.league_id), study
    )


GOALS_BY_SIDE_SQL = with_shared_views(f"""
    WITH kept AS (FROM matches WHERE league_id = 21518 AND season IN {GOAL_SEASONS})
    FROM (
        SELECT home_team_id AS team_id, season, sum(home_goals)::BIGINT AS home_goals
        FROM kept GROUP BY ALL
    ) FULL JOIN (
        SELECT away_team_id AS team_id, season, sum(away_goals)::BIGINT AS away_goals
        FROM kept GROUP BY ALL
    ) USING (team_id, season)
""")
