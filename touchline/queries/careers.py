"""Player career and squad queries derived from match lineups."""

from pyspark.sql import DataFrame, SparkSession

from touchline.plans import careers
from touchline.plans.curated import build_appearances
from touchline.plans.matches import count_lineup_slots
from touchline.queries.curation import BUILD_APPEARANCES_SQL
from touchline.queries.inputs import build_curated_tables, raw_matches
from touchline.queries.sql_views import with_shared_views


def player_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank players within each league by wins in the matches they started."""
    return careers.player_wins(raw_matches(spark, data_dir))


PLAYER_WINS_SQL = with_shared_views("""
    SELECT league_id, player_id, count(*) AS starts, count(*) FILTER (goals > conceded) AS wins,
        rank() OVER (PARTITION BY league_id ORDER BY wins DESC) AS league_rank
    FROM starts GROUP BY league_id, player_id
""")


def player_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's transfer history as team spells with start and end dates."""
    return careers.player_spells(raw_matches(spark, data_dir))


PLAYER_SPELLS_SQL = with_shared_views("""
    WITH numbered AS (
        SELECT *,
            row_number() OVER (PARTITION BY player_id ORDER BY played_at, match_id, team_id) AS nth,
            row_number() OVER (PARTITION BY player_id, team_id ORDER BY played_at, match_id) AS own
        FROM (SELECT DISTINCT player_id, match_id, team_id, played_at FROM starts)
    )
    SELECT player_id, row_number() OVER career AS spell_no, team_id,
        lag(team_id) OVER career AS from_team_id, min(played_at) AS first_at,
        max(played_at) AS last_at, count(*) AS starts
    FROM numbered GROUP BY player_id, team_id, nth - own
    WINDOW career AS (PARTITION BY player_id ORDER BY min(nth))
""")


def current_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per registered player with the team they last started for, if any."""
    return careers.current_teams(
        raw_matches(spark, data_dir), build_curated_tables(spark, data_dir)["players"]
    )


CURRENT_TEAMS_SQL = with_shared_views("""
    SELECT player_id, player_name, team_id, played_at AS last_start_at
    FROM players LEFT JOIN starts USING (player_id)
    QUALIFY row_number() OVER (
        PARTITION BY player_id ORDER BY played_at DESC, match_id DESC, team_id DESC) = 1
""")


def roster_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's most frequent lineup slot per team and season."""
    matches = raw_matches(spark, data_dir)
    return careers.roster_roles(build_appearances(matches), count_lineup_slots(matches))


ROSTER_ROLES_SQL = f"""
    SELECT player_id, team_id, season, slot, count(*) AS starts_in_slot
    FROM ({BUILD_APPEARANCES_SQL}) GROUP BY player_id, team_id, season, slot
    QUALIFY row_number() OVER (
        PARTITION BY player_id, team_id, season ORDER BY starts_in_slot DESC, slot) = 1
"""


def squad_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each team's retained players, arrivals and departures between consecutive seasons."""
    return careers.squad_turnover(build_curated_tables(spark, data_dir)["rosters"])


SQUAD_TURNOVER_SQL = with_shared_views("""
    WITH squads AS (
        SELECT team_id, season, list(player_id) AS ids FROM rosters
        WHERE regexp_full_match(season, '[0-9]{4}/[0-9]{4}')
            AND TRY_CAST(season[6:] AS INT) = TRY_CAST(season[:4] AS INT) + 1
        GROUP BY ALL
    )
    SELECT this.team_id, this.season, len(this.ids) AS squad_size,
        if(earlier.ids IS NULL, NULL, len(list_intersect(this.ids, earlier.ids))) AS retained,
        squad_size - retained AS arrived, len(earlier.ids) - retained AS departed
    FROM squads AS this LEFT JOIN squads AS earlier
        ON earlier.team_id = this.team_id AND earlier.season[6:] = this.season[:4]
""")


def find_team_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of teams, linking two teams if a player started for both."""
    return careers.team_markets(build_curated_tables(spark, data_dir)["rosters"])


TEAM_NETWORK_COMPONENTS_SQL = with_shared_views("""
    WITH RECURSIVE links AS (
        SELECT DISTINCT a.team_id AS a, b.team_id AS b
        FROM rosters AS a JOIN rosters AS b USING (player_id)
    ), reach(team_id, other) AS (
        SELECT a, a FROM links UNION SELECT team_id, b FROM reach JOIN links ON a = other
    )
    SELECT team_id, min(other) AS component_id, count(*) AS component_size FROM reach GROUP BY ALL
""")
