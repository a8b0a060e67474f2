"""Shared DuckDB views and fragments used to build each query's SQL equivalent."""

from touchline.schemas import AWAY_SLOTS, HOME_SLOTS, LINEUP_SLOTS


def _build_id_list_sql(slot_columns: tuple[str, ...]) -> str:
    return f"[TRY_CAST(slot AS BIGINT) FOR slot IN [{', '.join(slot_columns)}]]"


HOME_IDS = _build_id_list_sql(HOME_SLOTS)
AWAY_IDS = _build_id_list_sql(AWAY_SLOTS)
ALL_IDS = _build_id_list_sql(LINEUP_SLOTS)

IS_COMPLETE_MATCH = "COLUMNS(*) IS NOT NULL AND NOT isnan(COLUMNS('_player_'))"

# These mirror the two season lists in DEFAULT_STUDY_CONFIG.
SQUAD_SEASONS = "('2011/2012', '2012/2013', '2014/2015', '2015/2016')"
GOAL_SEASONS = "('2011/2012', '2012/2013', '2013/2014', '2014/2015')"

MATCH_COLUMNS = """
    match_api_id AS match_id, date::TIMESTAMP AS played_at, season,
    home_team_api_id AS home_team_id, away_team_api_id AS away_team_id,
    CASE sign(home_team_goal - away_team_goal)
        WHEN 1 THEN 'Ganado' WHEN -1 THEN 'Perdido' ELSE 'Empate' END AS result,
    league_id, home_team_goal AS home_goals, away_team_goal AS away_goals
"""

POTENTIAL_STDDEV = """
    sqrt((count(*) * sum(potential * potential) - sum(potential) * sum(potential))
        / nullif(count(*) * (count(*) - 1), 0))
"""

RATING_NULL_COUNT = """
    (player_api_id IS NULL)::INT + (date IS NULL)::INT + (potential IS NULL)::INT
    + (sprint_speed IS NULL)::INT + (shot_power IS NULL)::INT
"""


def build_sides_sql(matches_view: str) -> str:
    """Build SQL that unpivots each raw match in ``matches_view`` into a home and an away row."""
    return " UNION ALL ".join(
        f"""
        SELECT match_api_id AS match_id, league_id, season,
            TRY_CAST(date AS TIMESTAMP) AS played_at,
            {side == "home"} AS is_home, {side}_team_api_id AS team_id,
            {opponent}_team_api_id AS opponent_id, {side}_team_goal AS goals,
            {opponent}_team_goal AS conceded, {starter_ids} AS starters
        FROM {matches_view}"""
        for side, opponent, starter_ids in (
            ("home", "away", HOME_IDS),
            ("away", "home", AWAY_IDS),
        )
    )


_VIEWS = f"""
    clean_matches AS (FROM raw_matches WHERE {IS_COMPLETE_MATCH}),
    clean_sides AS ({build_sides_sql("clean_matches")}),
    unique_matches AS (SELECT DISTINCT * FROM raw_matches),
    unique_sides AS ({build_sides_sql("unique_matches")}),
    scored_sides AS (
        FROM unique_sides WHERE team_id <> opponent_id AND goals + conceded IS NOT NULL
    ),
    starts AS (
        SELECT DISTINCT * EXCLUDE (starters), unnest(starters) AS player_id FROM clean_sides
    ),
    matches AS (SELECT {MATCH_COLUMNS} FROM clean_matches),
    rosters AS (SELECT DISTINCT player_id, team_id, season FROM starts),
    teams AS (
        SELECT DISTINCT team_id, league_id, team_long_name AS team_name
        FROM clean_sides JOIN (FROM raw_teams WHERE COLUMNS(*) IS NOT NULL) ON team_id = team_api_id
    ),
    players AS (
        SELECT player_api_id AS player_id, player_name, height, weight
        FROM raw_players WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(height)
    ),
    ratings AS (
        SELECT player_api_id AS player_id, potential, sprint_speed, date::TIMESTAMP AS rated_at
        FROM raw_player_attributes WHERE COLUMNS(*) IS NOT NULL
    ),
    corrected_matches AS (
        WITH newest AS (
            FROM match_changes WHERE change_type IN ('upsert', 'delete')
            QUALIFY row_number() OVER (PARTITION BY match_api_id ORDER BY change_id DESC) = 1
        )
        SELECT * FROM unique_matches ANTI JOIN newest USING (match_api_id)
        UNION ALL BY NAME
        SELECT * EXCLUDE (change_id, issued_at, received_at, change_type)
        FROM newest WHERE change_type = 'upsert'
    )
"""


def with_shared_views(sql: str) -> str:
    """Prepend the shared views as CTEs so that ``sql`` runs directly against the raw tables."""
    return f"WITH {_VIEWS} SELECT * FROM ({sql})"
