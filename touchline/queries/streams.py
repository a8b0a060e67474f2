"""Streaming queries over the raw tables.

Each query processes the available files and returns its output table. Rerunning with the same
``output_dir`` processes only new files. Set ``interval`` to keep the query running instead. Set
``keep_commits`` to delete table versions written more than that many micro-batches ago.
"""

from pyspark.sql import DataFrame, SparkSession

from touchline.folders import new_scratch_path
from touchline.queries.inputs import raw_matches
from touchline.queries.sql_views import (
    POTENTIAL_STDDEV,
    RATING_NULL_COUNT,
    with_shared_views,
    build_sides_sql,
)
from touchline.schemas import MATCH_CHANGES_SCHEMA, RAW_SCHEMAS
from touchline.sources.tables import get_parquet_path
from touchline.streaming.matches import keep_curated_matches, keep_rosters
from touchline.streaming.ratings import keep_latest_ratings, stream_weekly_null_counts
from touchline.streaming.runner import read_parquet_stream
from touchline.streaming.team_totals import keep_team_totals

_FEEDS = {**RAW_SCHEMAS, "match_changes": MATCH_CHANGES_SCHEMA}


def _read_input_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet_stream(spark, get_parquet_path(data_dir, name), _FEEDS[name])


def stream_curated_matches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Clean, label and deduplicate incoming matches and write them to the curated table."""
    matches = _read_input_stream(spark, data_dir, "raw_matches")
    return keep_curated_matches(
        matches, output_dir or new_scratch_path(spark, "stream"), interval
    )


STREAM_CURATED_MATCHES_SQL = with_shared_views("SELECT DISTINCT * FROM matches")


def stream_rosters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    keep_commits: int | None = None,
) -> DataFrame:
    """Maintain season rosters with each player's start count and first and last match times."""
    matches = _read_input_stream(spark, data_dir, "raw_matches")
    output_path = output_dir or new_scratch_path(spark, "stream")
    return keep_rosters(matches, output_path, interval, keep_commits)


STREAM_ROSTERS_SQL = with_shared_views("""
    SELECT player_id, team_id, season, count(DISTINCT match_id) AS starts,
        min(played_at) AS first_at, max(played_at) AS last_at
    FROM starts GROUP BY ALL
""")


def stream_team_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    keep_commits: int | None = None,
) -> DataFrame:
    """Maintain win and goal totals per team and season, handling out-of-order corrections."""
    matches = raw_matches(spark, data_dir)
    changes = _read_input_stream(spark, data_dir, "match_changes")
    output_path = output_dir or new_scratch_path(spark, "stream")
    return keep_team_totals(matches, changes, output_path, interval, keep_commits)


STREAM_TEAM_TOTALS_SQL = with_shared_views(f"""
    SELECT league_id, season, team_id, count(*) AS played,
        count(*) FILTER (goals > conceded) AS wins, sum(goals)::BIGINT AS goals
    FROM ({build_sides_sql("corrected_matches")})
    WHERE team_id <> opponent_id AND league_id || season || goals || conceded IS NOT NULL
    GROUP BY ALL
""")


def stream_latest_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    keep_commits: int | None = None,
) -> DataFrame:
    """Maintain each player's latest rating and running standard deviation of potential."""
    snapshots = _read_input_stream(spark, data_dir, "raw_player_attributes")
    output_path = output_dir or new_scratch_path(spark, "stream")
    return keep_latest_ratings(snapshots, output_path, interval, keep_commits)


STREAM_LATEST_RATINGS_SQL = with_shared_views(f"""
    SELECT player_id, unnest(max(struct_pack(rated_at, potential, sprint_speed))),
        count(*) AS snapshots, {POTENTIAL_STDDEV} AS variation
    FROM ratings GROUP BY player_id
""")


def stream_gap_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    keep_commits: int | None = None,
) -> DataFrame:
    """Track weekly null counts in the ratings stream."""
    snapshots = _read_input_stream(spark, data_dir, "raw_player_attributes")
    output_path = output_dir or new_scratch_path(spark, "stream")
    return stream_weekly_null_counts(snapshots, output_path, interval, keep_commits)


STREAM_GAP_MONITOR_SQL = f"""
    SELECT date_trunc('week', date::TIMESTAMP)::TIMESTAMP AS week_start, count(*) AS row_count,
        count(*) FILTER ({RATING_NULL_COUNT} > 0) AS incomplete_rows,
        sum({RATING_NULL_COUNT})::BIGINT AS null_count
    FROM raw_player_attributes WHERE date IS NOT NULL GROUP BY ALL
"""
