"""Team wins, goals and attribute totals for the configured league."""

from pyspark.sql import DataFrame, SparkSession

from touchline.plans import teams
from touchline.queries.inputs import build_curated_tables
from touchline.queries.players import ATTRIBUTE_TOTALS
from touchline.queries.sql_views import GOAL_SEASONS, SQUAD_SEASONS, with_shared_views
from touchline.study import DEFAULT_STUDY_CONFIG, StudyConfig

_STUDY_VIEWS = f"""
    winners AS (
        SELECT team_id, is_home, count(*) AS wins FROM clean_sides
        WHERE league_id = 21518 AND season IN {SQUAD_SEASONS} AND goals > conceded GROUP BY ALL
    ),
    wins AS (
        SELECT team_id, sum(wins)::BIGINT AS wins FROM winners GROUP BY ALL HAVING count(*) = 2
    ),
    top_teams AS (FROM wins QUALIFY rank() OVER (ORDER BY wins DESC) = 1),
    scoring AS (FROM clean_sides WHERE league_id = 21518 AND season IN {GOAL_SEASONS}),
    season_goals AS (
        SELECT team_id, season, sum(goals)::BIGINT AS goals
        FROM scoring GROUP BY ALL HAVING count(DISTINCT is_home) = 2
    ),
    period_goals AS (
        SELECT team_id, sum(goals)::BIGINT AS goals
        FROM scoring GROUP BY ALL HAVING count(DISTINCT is_home) = 2
    ),
    team_totals AS (
        SELECT team_id, sum(attribute_total::DECIMAL(28, 6))::DOUBLE AS attribute_total
        FROM rosters JOIN teams USING (team_id) JOIN ({ATTRIBUTE_TOTALS}) USING (player_id)
        WHERE league_id = 21518 AND season IN {SQUAD_SEASONS} GROUP BY ALL
    )
"""


def _with_study_views(sql: str) -> str:
    return with_shared_views(f"WITH {_STUDY_VIEWS} {sql}")


def home_wins(
    spark: SparkSession, data_dir: str, study: StudyConfig = DEFAULT_STUDY_CONFIG
) -> DataFrame:
    """Count home wins per team, sorted in descending order."""
    return teams.home_wins(
        build_curated_tables(spark, data_dir, study.league_id), study
    )


HOME_WINS_SQL = _with_study_views(
    "SELECT team_id, wins AS home_wins FROM winners WHERE is_home"
)


def away_wins(
    spark: SparkSession, data_dir: str, study: StudyConfig = DEFAULT_STUDY_CONFIG
) -> DataFrame:
    """Count away wins per team, sorted in descending order."""
    return teams.away_wins(
        build_curated_tables(spark, data_dir, study.league_id), study
    )


AWAY_WINS_SQL = _with_study_views(
    "SELECT team_id, wins AS away_wins FROM winners WHERE NOT is_home"
)


def total_wins(
    spark: SparkSession, data_dir: str, study: StudyConfig = DEFAULT_STUDY_CONFIG
) -> DataFrame:
    """Sum home and away wins for teams that have both, sorted in descending order."""
    return teams.total_wins(
        build_curated_tables(spark, data_dir, study.league_id), study
    )


TOTAL_WINS_SQL = _with_study_views("FROM wins")


def winner_sets_equal(
    spark: SparkSession, data_dir: str, study: StudyConfig = DEFAULT_STUDY_CONFIG
) -> DataFrame:
    """Check whether the set of teams with home wins equals the set with away wins."""
    return teams.winner_sets_equal(
        build_curated_tables(spark, data_dir, study.league_id), study
    )


WINNER_SETS_EQUAL_SQL = _with_study_views("""
    SELECT count(*) FILTER (is_home) AS only_left, count(*) FILTER (NOT is_home) AS only_right,
        count(*) = 0 AS is_equal
    FROM winners ANTI JOIN wins USING (team_id)
""")


def top_winning_teams(
    spark: SparkSession, data_dir: str, study: StudyConfig = DEFAULT_STUDY_CONFIG
) -> DataFrame:
    """Return the teams with the most wins, including ties."""
    return teams.top_winning_teams(
        build_curated_tables(spark, data_dir, study.league_id), study
    )


TOP_WINNING_TEAMS_SQL = _with_study_views("FROM top_teams")


def top_team_players(
    spark: SparkSession, data_dir: str, study: StudyConfig = DEFAULT_STUDY_CONFIG
) -> DataFrame:
    """Return the players on the teams with the most wins, including tied teams."""
    return teams.get_top_team_players(
        build_curated_tables(spark, data_dir, study.league_id), study
    )


TOP_TEAM_PLAYERS_SQL = _with_study_views(f"""
    SELECT DISTINCT team_id, player_id, player_name
    FROM top_teams JOIN rosters USING (team_id) JOIN players USING (player_id)
    WHERE season IN {SQUAD_SEASONS}
""")


def team_season_goals(
    spark: SparkSession, data_dir: str, study: StudyConfig = DEFAULT_STUDY_CONFIG
) -> DataFrame:
    """Sum each team's goals for every season in which it played both home and away."""
    return teams.team_season_goals(
        build_curated_tables(spark, data_dir, study.league_id), study
    )


TEAM_SEASON_GOALS_SQL = _with_study_views("FROM season_goals")


def team_goals(
    spark: SparkSession, data_dir: str, study: StudyConfig = DEFAULT_STUDY_CONFIG
) -> DataFrame:
    """Sum each team's goals over the study period."""
    return teams.aggregate_team_goals(
        build_curated_tables(spark, data_dir, study.league_id), study
    )


TEAM_GOALS_SQL = _with_study_views("FROM period_goals")


def mean_season_goals(
    spark: SparkSession, data_dir: str, study: StudyConfig = DEFAULT_STUDY_CONFIG
) -> DataFrame:
    """Rank teams with a known name by mean goals per season, descending, for a bar chart."""
    tables = build_curated_tables(
        spark, data_dir, study.league_id, reused=["league_matches"]
    )
    return teams.mean_season_goals(tables, study)


MEAN_SEASON_GOALS_SQL = _with_study_views("""
    SELECT team_id, team_name, avg(goals) AS mean_goals,
        row_number() OVER (ORDER BY avg(goals) DESC, team_id) AS position
    FROM season_goals JOIN teams USING (team_id) WHERE league_id = 21518 GROUP BY team_id, team_name
""")


def team_attribute_total(
    spark: SparkSession, data_dir: str, study: StudyConfig = DEFAULT_STUDY_CONFIG
) -> DataFrame:
    """Sum player attribute totals across each team's season rosters."""
    return teams.sum_team_attributes(
        build_curated_tables(spark, data_dir, study.league_id), study
    )


TEAM_ATTRIBUTE_TOTAL_SQL = _with_study_views("FROM team_totals")


def goals_vs_attributes(
    spark: SparkSession, data_dir: str, study: StudyConfig = DEFAULT_STUDY_CONFIG
) -> DataFrame:
    """Join each team's player attribute total with its goal total for a scatter plot."""
    tables = build_curated_tables(
        spark, data_dir, study.league_id, reused=["league_matches"]
    )
    return teams.join_goals_and_attributes(tables, study)


GOALS_VS_ATTRIBUTES_SQL = _with_study_views(
    "FROM team_totals JOIN period_goals USING (team_id)"
)


def leaders_by_league(
    spark: SparkSession, data_dir: str, study: StudyConfig = DEFAULT_STUDY_CONFIG
) -> DataFrame:
    """Return each league's top teams by wins and by mean goals per season."""
    return teams.get_leaders_by_league(build_curated_tables(spark, data_dir), study)


LEADERS_BY_LEAGUE_SQL = with_shared_views(f"""
    WITH season_goals AS (
        SELECT league_id, team_id, season, sum(goals) AS goals FROM clean_sides
        WHERE season IN {GOAL_SEASONS} GROUP BY ALL HAVING count(DISTINCT is_home) = 2
    ), figures AS (
        SELECT league_id, 'wins' AS measure, team_id, count(*)::DOUBLE AS value FROM clean_sides
        WHERE season IN {SQUAD_SEASONS} AND goals > conceded
        GROUP BY ALL HAVING count(DISTINCT is_home) = 2
        UNION ALL
        SELECT league_id, 'mean_goals', team_id, avg(goals) FROM season_goals GROUP BY ALL
    )
    FROM figures QUALIFY rank() OVER (PARTITION BY league_id, measure ORDER BY value DESC) = 1
""")
