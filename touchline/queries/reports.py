"""Reports over the curated tables."""

from pyspark.sql import DataFrame, SparkSession

from touchline.folders import new_scratch_path
from touchline.jobs import report
from touchline.jobs.curate import curate
from touchline.jobs.sql import run_statements, with_chosen_seasons
from touchline.queries import players, teams
from touchline.queries.inputs import build_curated_tables
from touchline.queries.sql_views import SQUAD_SEASONS, with_shared_views
from touchline.sources.tables import read_raw_parquet
from touchline.study import DEFAULT_STUDY_CONFIG, StudyConfig


def league_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: StudyConfig = DEFAULT_STUDY_CONFIG,
) -> DataFrame:
    """Write the curated tables, then run the four league analyses on the stored files."""
    output_path = output_dir or new_scratch_path(spark, "report")
    curate(
        read_raw_parquet(spark, data_dir),
        f"{output_path}/curated",
        study.league_id,
        report.INPUT_TABLES,
    )
    return report.league_report(
        spark, f"{output_path}/curated", f"{output_path}/report", study
    )


LEAGUE_REPORT_SQL = f"""
    SELECT 'top_winning_teams' AS answer, team_id AS entity_id, NULL::VARCHAR AS name,
        wins::DOUBLE AS value, NULL::BIGINT AS goals
    FROM ({teams.TOP_WINNING_TEAMS_SQL})
    UNION ALL SELECT 'most_variable_players', *, NULL FROM ({players.MOST_VARIABLE_PLAYERS_SQL})
    UNION ALL SELECT 'least_variable_players', *, NULL FROM ({players.LEAST_VARIABLE_PLAYERS_SQL})
    UNION ALL SELECT 'mean_season_goals', team_id, team_name, mean_goals, NULL
    FROM ({teams.MEAN_SEASON_GOALS_SQL})
    UNION ALL SELECT 'goals_vs_attributes', team_id, NULL, attribute_total, goals
    FROM ({teams.GOALS_VS_ATTRIBUTES_SQL})
"""

# Safe to broadcast: chosen_seasons has at most one row per requested season.
SEASON_SUMMARY_STATEMENTS = {
    "chosen_matches": """
        SELECT /*+ BROADCAST(s) */ * FROM matches SEMI JOIN chosen_seasons AS s USING (season)
    """,
    "chosen_rosters": """
        SELECT /*+ BROADCAST(s) */ * FROM rosters SEMI JOIN chosen_seasons AS s USING (season)
    """,
    "match_counts": """
        SELECT season, count(*) AS matches, sum(home_goals + away_goals) AS goals
        FROM chosen_matches GROUP BY season
    """,
    "playing_teams": """
        SELECT DISTINCT season, explode(array(home_team_id, away_team_id)) AS team_id
        FROM chosen_matches
    """,
    "team_counts": """
        SELECT season, count(*) AS teams
        FROM playing_teams SEMI JOIN teams USING (team_id) GROUP BY season
    """,
    "player_counts": """
        SELECT season, count(DISTINCT player_id) AS players FROM chosen_rosters GROUP BY season
    """,
    "summary": """
        SELECT season, zeroifnull(matches) AS matches, zeroifnull(goals) AS goals,
            zeroifnull(teams) AS teams, zeroifnull(players) AS players
        FROM chosen_seasons
        LEFT JOIN match_counts USING (season)
        LEFT JOIN team_counts USING (season)
        LEFT JOIN player_counts USING (season)
    """,
}


def summarize_seasons_with_sql(
    spark: SparkSession,
    data_dir: str,
    seasons: tuple[str, ...] = DEFAULT_STUDY_CONFIG.squad_seasons,
) -> DataFrame:
    """Count matches, goals, teams and players per selected season using chained SQL statements."""
    tables = with_chosen_seasons(
        spark, build_curated_tables(spark, data_dir, reused=["matches"]), seasons
    )
    return run_statements(spark, tables, SEASON_SUMMARY_STATEMENTS)["summary"]


SQL_SEASON_SUMMARY_SQL = with_shared_views(f"""
    SELECT label AS season,
        (SELECT count(*) FROM matches WHERE season = label) AS matches,
        (SELECT coalesce(sum(goals), 0)::BIGINT FROM clean_sides WHERE season = label) AS goals,
        (SELECT count(DISTINCT team_id) FROM clean_sides JOIN teams USING (team_id)
            WHERE season = label) AS teams,
        (SELECT count(DISTINCT player_id) FROM rosters WHERE season = label) AS players
    FROM (SELECT unnest(list_value{SQUAD_SEASONS}) AS label)
""")
