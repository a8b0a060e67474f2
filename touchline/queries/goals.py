"""Goal and scorer queries based on each match's goal XML."""

from pyspark.sql import DataFrame, SparkSession

from touchline.folders import new_scratch_path
from touchline.jobs.xml_tables import normalise_xml
from touchline.plans import goals
from touchline.queries.inputs import raw_matches
from touchline.queries.sql_views import with_shared_views
from touchline.sources.tables import read_table, write_table


def _build_child_text_sql(name: str) -> str:
    return f"nullif(trim(regexp_extract(element, '<{name}(?: ?/>|>([^<]*))', 1)), '')"


def _build_child_number_sql(name: str) -> str:
    return f"TRY_CAST(regexp_extract({_build_child_text_sql(name)}, '^[0-9]{{1,18}}$') AS BIGINT)"


# DuckDB has no XML parser. Regexes are sufficient for the provider's simple format, where
# malformed documents are always truncated ones.
_GOAL_VIEWS = rf"""
    documents AS (
        SELECT *, regexp_full_match(goal, '(?s)\s*(<goal ?/>|<goal>.*</goal>)\s*') AS is_whole,
            regexp_extract_all(goal, '(?s)<value ?/>|<value>.*?</value>') AS elements
        FROM unique_matches
    ),
    goal_rows AS (
        SELECT match_api_id AS match_id, goal_no, {_build_child_number_sql("team")} AS team_id,
            {_build_child_number_sql("player1")} AS player_id, {_build_child_number_sql("elapsed")} AS minute,
            {_build_child_text_sql("goal_type")} AS goal_type,
            TRY_CAST(regexp_extract({_build_child_text_sql("team")}, '^-?[0-9]+$') AS BIGINT) AS credited
        FROM (
            SELECT match_api_id, unnest(elements) AS element,
                generate_subscripts(elements, 1) AS goal_no
            FROM documents WHERE is_whole
        )
    )
"""


def _with_goal_views(sql: str) -> str:
    return with_shared_views(f"WITH {_GOAL_VIEWS} {sql}")


def extract_goal_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per goal to Parquet, with its team, scorer, minute and goal type."""
    events = goals.goal_events(raw_matches(spark, data_dir))
    return write_table(events, output_dir or new_scratch_path(spark, "goals"), "goals")


GOAL_EVENTS_SQL = _with_goal_views("SELECT * EXCLUDE (credited) FROM goal_rows")


def count_player_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count goals and own goals per player."""
    return goals.player_goals(goals.goal_events(raw_matches(spark, data_dir)))


PLAYER_GOALS_SQL = _with_goal_views("""
    SELECT player_id, count(*) AS goals, count(*) FILTER (goal_type = 'o') AS own_goals
    FROM goal_rows WHERE player_id IS NOT NULL GROUP BY ALL
""")


def top_scorers(spark: SparkSession, data_dir: str, ranks: int = 3) -> DataFrame:
    """Return the top scorers per league and season, including ties."""
    players = read_table(spark, data_dir, "raw_players")
    return goals.top_scorers(raw_matches(spark, data_dir), players, ranks)


TOP_SCORERS_SQL = _with_goal_views("""
    SELECT league_id, season, player_id, player_name, count(*) AS goals,
        rank() OVER (PARTITION BY league_id, season ORDER BY count(*) DESC) AS scorer_rank
    FROM goal_rows
    JOIN unique_matches ON match_api_id = match_id
    LEFT JOIN raw_players ON player_api_id = player_id
    WHERE league_id || season || player_id IS NOT NULL AND goal_type IS DISTINCT FROM 'o'
    GROUP BY league_id, season, player_id, player_name QUALIFY scorer_rank <= 3
""")


def find_goal_score_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches whose goal XML is malformed or inconsistent with the recorded score."""
    return goals.goal_score_mismatches(raw_matches(spark, data_dir))


GOAL_SCORE_MISMATCHES_SQL = _with_goal_views("""
    SELECT match_api_id AS match_id, if(is_whole, 'count_differs', 'malformed') AS problem,
        home_team_goal AS home_goals, away_team_goal AS away_goals,
        if(is_whole, count(*) FILTER (credited = home_team_api_id), NULL) AS xml_home_goals,
        if(is_whole, count(*) FILTER (credited = away_team_api_id), NULL) AS xml_away_goals,
        count(goal_no) - xml_home_goals - xml_away_goals AS xml_other_goals
    FROM documents LEFT JOIN goal_rows ON goal_rows.match_id = match_api_id
    WHERE home_team_api_id <> away_team_api_id
        AND home_team_goal + away_team_goal IS NOT NULL AND goal IS NOT NULL
    GROUP BY match_api_id, is_whole, home_team_goal, away_team_goal
    HAVING [xml_home_goals, xml_away_goals, xml_other_goals]
        IS DISTINCT FROM [home_team_goal, away_team_goal, 0]
""")


def count_goal_xml_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each element path in the goal XML."""
    return goals.goal_xml_paths(raw_matches(spark, data_dir))


def normalize_goal_xml(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalize the goal XML into typed, relational Parquet tables and return their catalogue."""
    xml_documents = goals.select_goal_xml(raw_matches(spark, data_dir))
    return normalise_xml(
        xml_documents,
        "match_id",
        "goal",
        output_dir or new_scratch_path(spark, "goal-xml"),
    )
