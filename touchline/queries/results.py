"""Standings, home advantage and team form across all leagues."""

from pyspark.sql import DataFrame, SparkSession

from touchline.plans import results
from touchline.queries.inputs import raw_matches
from touchline.queries.sql_views import with_shared_views
from touchline.sources.tables import read_table


def league_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standings for each league and season."""
    teams = read_table(spark, data_dir, "raw_teams")
    return results.league_standings(raw_matches(spark, data_dir), teams)


LEAGUE_STANDINGS_SQL = with_shared_views("""
    SELECT *, rank() OVER (
        PARTITION BY league_id, season
        ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC) AS position
    FROM (
        SELECT league_id, season, team_id, team_long_name AS team_name, count(*) AS played,
            count(*) FILTER (goals > conceded) AS won, count(*) FILTER (goals = conceded) AS drawn,
            count(*) FILTER (goals < conceded) AS lost, sum(goals)::BIGINT AS goals_for,
            sum(conceded)::BIGINT AS goals_against, 3 * won + drawn AS points
        FROM scored_sides LEFT JOIN raw_teams ON team_api_id = team_id
        WHERE league_id IS NOT NULL AND season IS NOT NULL
        GROUP BY league_id, season, team_id, team_long_name
    )
""")


def home_advantage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up results and goals by league and season, with league subtotals and a grand total."""
    return results.home_advantage(raw_matches(spark, data_dir))


HOME_ADVANTAGE_TOTALS_SQL = with_shared_views("""
    SELECT CASE grouping(league_id, season) WHEN 0 THEN 'season' WHEN 1 THEN 'league' ELSE 'all' END
            AS level,
        league_id, season, count(*) AS matches, count(*) FILTER (goals > conceded) AS home_wins,
        count(*) FILTER (goals = conceded) AS draws,
        count(*) FILTER (goals < conceded) AS away_wins,
        avg(goals) AS mean_home_goals, avg(conceded) AS mean_away_goals
    FROM unique_sides WHERE is_home AND league_id || season || goals || conceded IS NOT NULL
    GROUP BY ROLLUP (league_id, season) HAVING count(*) > 0
""")


def team_form(spark: SparkSession, data_dir: str, window: int = 5) -> DataFrame:
    """Compute each team's rolling form and win streak before each match."""
    return results.team_form(raw_matches(spark, data_dir), window)


TEAM_FORM_SQL = with_shared_views("""
    SELECT team_id, match_id, count(*) OVER form AS form_matches,
        coalesce(sum([0, 1, 3][sign(margin) + 2]) OVER form, 0)::BIGINT AS form_points,
        coalesce(sum(margin) OVER form, 0)::BIGINT AS form_goal_difference,
        nth - 1 - coalesce(max(nth) FILTER (margin <= 0) OVER earlier, 0) AS win_streak
    FROM (
        SELECT team_id, match_id, goals - conceded AS margin,
            row_number() OVER (PARTITION BY team_id ORDER BY played_at, match_id) AS nth
        FROM scored_sides WHERE played_at IS NOT NULL
    )
    WINDOW form AS (PARTITION BY team_id ORDER BY nth ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
        earlier AS (
            PARTITION BY team_id ORDER BY nth ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
""")
