"""Data quality checks for keys, referential integrity and match validation rules."""

from pyspark.sql import DataFrame, SparkSession

from touchline.folders import new_scratch_path
from touchline.plans import quality
from touchline.queries.inputs import build_curated_tables, raw_matches
from touchline.queries.sql_views import ALL_IDS, with_shared_views
from touchline.sources.tables import read_raw_parquet, write_table


def check_key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each candidate key in the raw tables is unique."""
    return quality.candidate_key_check(read_raw_parquet(spark, data_dir))


KEY_IS_UNIQUE_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{key}' AS key_columns, count(*) AS row_count,
        count(DISTINCT row({key})) AS distinct_count, row_count = distinct_count AS is_unique
    FROM {table}""" for table, keys in quality.CANDIDATE_KEYS.items() for key in keys)


def compare_key_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare join keys between curated tables and count the unmatched keys on each side."""
    return quality.join_key_check(
        build_curated_tables(spark, data_dir, reused=["matches"])
    )


KEY_SETS_EQUAL_SQL = with_shared_views(
    " UNION ALL ".join(
        f"""
        SELECT '{name}' AS tables, count(*) FILTER (b.{key} IS NULL) AS only_left,
            count(*) FILTER (a.{key} IS NULL) AS only_right, only_left + only_right = 0 AS is_equal
        FROM (SELECT DISTINCT {key} FROM {left}) AS a
        FULL JOIN (SELECT DISTINCT {key} FROM {right}) AS b USING ({key})"""
        for name, left, right, key in (
            ("players,ratings", "players", "ratings", "player_id"),
            ("players,rosters", "players", "rosters", "player_id"),
            ("teams,matches", "teams", "clean_sides", "team_id"),
        )
    )
)


def audit_dropped_matches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine matches with missing values and count them by league, season and reason."""
    matches = raw_matches(spark, data_dir)
    output_path = output_dir or new_scratch_path(spark, "cleaning")
    dropped = write_table(
        quality.dropped_matches(matches), output_path, "incomplete_matches"
    )
    return quality.cleaning_loss(matches, dropped)


CLEANING_LOSS_SQL = f"""
    SELECT league_id, season, count(*) AS row_count,
        count(*) FILTER (fate = 'core') AS lost_core,
        count(*) FILTER (fate = 'lineup') AS lost_lineup,
        count(*) FILTER (fate = 'xml') AS lost_goal_xml,
        count(*) FILTER (fate = 'kept') AS kept
    FROM (
        SELECT league_id, season, CASE
            WHEN league_id || season || date || home_team_api_id || away_team_api_id
                || home_team_goal || away_team_goal IS NULL THEN 'core'
            WHEN list_count({ALL_IDS}) < 22 THEN 'lineup'
            WHEN goal IS NULL THEN 'xml'
            ELSE 'kept' END AS fate
        FROM raw_matches
    ) GROUP BY ALL
"""


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in matches, ratings and leagues that have no row in the parent table."""
    return quality.orphan_references(read_raw_parquet(spark, data_dir))


ORPHAN_REFERENCES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{relationship}' AS link, used AS missing_id, count(*) AS uses FROM (SELECT {child_sql}) AS t(used)
    WHERE used IS NOT NULL AND NOT EXISTS (FROM {parent_sql} = used) GROUP BY used"""
    for relationship, child_sql, parent_sql in (
        ("match_league", "league_id FROM raw_matches", "raw_leagues WHERE country_id"),
        (
            "match_team",
            "unnest([home_team_api_id, away_team_api_id]) FROM raw_matches",
            "raw_teams WHERE team_api_id",
        ),
        (
            "match_player",
            f"unnest({ALL_IDS}) FROM raw_matches",
            "raw_players WHERE player_api_id",
        ),
        (
            "rating_player",
            "player_api_id FROM raw_player_attributes",
            "raw_players WHERE player_api_id",
        ),
        ("league_country", "country_id FROM raw_leagues", "raw_countries WHERE id"),
    )
)


def match_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find match rule violations that null filtering misses, such as a team playing itself."""
    return quality.match_rule_violations(raw_matches(spark, data_dir))


MATCH_RULE_VIOLATIONS_SQL = with_shared_views(f"""
    WITH labelled AS (
        SELECT *, regexp_full_match(season, '[0-9]{{4}}/[0-9]{{4}}')
            AND TRY_CAST(season[6:] AS INT) = TRY_CAST(season[:4] AS INT) + 1 AS is_regular
        FROM unique_matches
    )
    SELECT match_id, 'same_team' AS rule FROM unique_sides WHERE team_id = opponent_id
    UNION
    SELECT match_api_id, 'repeated_starter' FROM unique_matches
    WHERE list_unique({ALL_IDS}) < list_count({ALL_IDS})
    UNION
    SELECT match_api_id, 'season_label' FROM labelled WHERE NOT is_regular
    UNION
    SELECT match_api_id, 'date_outside_season' FROM labelled
    WHERE is_regular AND date[:10] NOT BETWEEN season[:4] || '-07-01' AND season[6:] || '-06-30'
    UNION
    SELECT match_id, 'double_booked' FROM unique_sides AS own WHERE EXISTS (
        FROM unique_sides AS other
        WHERE other.team_id = own.team_id AND other.played_at::DATE = own.played_at::DATE
            AND other.match_id <> own.match_id)
""")


def model_dependency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each team maps to one league and each player to one team, overall and by season."""
    return quality.model_dependency_check(raw_matches(spark, data_dir))


MODEL_DEPENDENCY_CHECK_SQL = with_shared_views(
    " UNION ALL ".join(
        f"""
        SELECT '{name}' AS dependency, count(*) AS subjects, count(*) FILTER (n > 1) AS violations,
            coalesce(max(n), 0) AS max_values, violations = 0 AS holds
        FROM (SELECT count(DISTINCT {dependent}) AS n FROM starts GROUP BY {determinant})"""
        for name, determinant, dependent in (
            ("team->league", "team_id", "league_id"),
            ("team,season->league", "team_id, season", "league_id"),
            ("player->team", "player_id", "team_id"),
            ("player,season->team", "player_id, season", "team_id"),
        )
    )
)
