"""Player rating queries: history, variation, totals and distribution."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from touchline.plans import players, ratings
from touchline.queries.inputs import build_curated_tables, read_raw_attributes
from touchline.queries.sql_views import (
    GOAL_SEASONS,
    POTENTIAL_STDDEV,
    with_shared_views,
)
from touchline.study import DEFAULT_STUDY_CONFIG, StudyConfig

ATTRIBUTE_TOTALS = """
    SELECT player_id, height + weight + sum(potential + sprint_speed) AS attribute_total
    FROM players JOIN ratings USING (player_id) GROUP BY player_id, height, weight
"""

_COHORT = """
    SELECT player_id FROM rosters WHERE season = '2011/2012'
    INTERSECT SELECT player_id FROM rosters WHERE season = '2012/2013'
    INTERSECT SELECT player_id FROM rosters WHERE season = '2014/2015'
"""

_VARIATION = f"""
    SELECT player_id, {POTENTIAL_STDDEV} AS variation
    FROM ratings SEMI JOIN ({_COHORT}) USING (player_id) GROUP BY player_id HAVING count(*) > 1
"""


def _build_top_variation_sql(direction: str) -> str:
    return with_shared_views(f"""
        SELECT player_id, player_name, variation
        FROM (FROM ({_VARIATION}) QUALIFY rank() OVER (ORDER BY variation {direction}) = 1)
        JOIN players USING (player_id)
    """)


def ever_present_players(
    spark: SparkSession, data_dir: str, study: StudyConfig = DEFAULT_STUDY_CONFIG
) -> DataFrame:
    """Return the study cohort: players who were on a roster in every configured season."""
    return players.ever_present_players(build_curated_tables(spark, data_dir), study)


EVER_PRESENT_PLAYERS_SQL = with_shared_views(_COHORT)


def potential_history(
    spark: SparkSession, data_dir: str, study: StudyConfig = DEFAULT_STUDY_CONFIG
) -> DataFrame:
    """Return the cohort's potential rating history, including players with no ratings."""
    return players.potential_history(build_curated_tables(spark, data_dir), study)


POTENTIAL_HISTORY_SQL = with_shared_views(
    f"SELECT player_id, potential, rated_at FROM ({_COHORT}) LEFT JOIN ratings USING (player_id)"
)


def compute_potential_variation(
    spark: SparkSession, data_dir: str, study: StudyConfig = DEFAULT_STUDY_CONFIG
) -> DataFrame:
    """Compute the standard deviation of each cohort player's potential, in descending order."""
    return players.potential_variation(build_curated_tables(spark, data_dir), study)


POTENTIAL_VARIATION_SQL = with_shared_views(_VARIATION)


def most_variable_players(
    spark: SparkSession, data_dir: str, study: StudyConfig = DEFAULT_STUDY_CONFIG
) -> DataFrame:
    """Return the cohort players with the highest variation in potential, including ties."""
    return players.most_variable_players(build_curated_tables(spark, data_dir), study)


MOST_VARIABLE_PLAYERS_SQL = _build_top_variation_sql("DESC")


def least_variable_players(
    spark: SparkSession, data_dir: str, study: StudyConfig = DEFAULT_STUDY_CONFIG
) -> DataFrame:
    """Return the cohort players with the lowest variation in potential, including ties."""
    return players.least_variable_players(build_curated_tables(spark, data_dir), study)


LEAST_VARIABLE_PLAYERS_SQL = _build_top_variation_sql("ASC")


def potential_range(
    spark: SparkSession,
    data_dir: str,
    study: StudyConfig = DEFAULT_STUDY_CONFIG,
    start: date = date(2011, 1, 1),
    end: date = date(2016, 1, 1),
) -> DataFrame:
    """Compute max minus min potential over a period for players present in all ``goal_seasons``."""
    return players.potential_range(
        build_curated_tables(spark, data_dir), study, start, end
    )


POTENTIAL_RANGE_SQL = with_shared_views(f"""
    WITH present AS (
        SELECT player_id FROM (SELECT DISTINCT player_id, season FROM rosters)
        GROUP BY ALL HAVING count(*) FILTER (season IN {GOAL_SEASONS}) = 4
    )
    SELECT player_id, max(potential) - min(potential) AS potential_range
    FROM ratings JOIN present USING (player_id)
    WHERE year(rated_at) BETWEEN 2011 AND 2015 GROUP BY ALL
""")


def sum_player_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's height, weight and all their dated ratings, added into one figure."""
    return players.player_attribute_total(build_curated_tables(spark, data_dir))


PLAYER_ATTRIBUTE_TOTAL_SQL = with_shared_views(ATTRIBUTE_TOTALS)


def yearly_player_development(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's yearly mean potential and shot power, with year-over-year changes."""
    return ratings.yearly_development(read_raw_attributes(spark, data_dir))


YEARLY_PLAYER_DEVELOPMENT_SQL = """
    WITH years AS (
        SELECT player_api_id AS player_id, year(date::TIMESTAMP) AS year, count(*) AS snapshots,
            avg(potential) AS mean_potential, avg(shot_power) AS mean_shot_power
        FROM (SELECT DISTINCT * FROM raw_player_attributes WHERE player_api_id IS NOT NULL)
        GROUP BY ALL
    )
    SELECT this.*, this.mean_potential - earlier.mean_potential AS potential_change,
        this.mean_shot_power - earlier.mean_shot_power AS shot_power_change
    FROM years AS this LEFT JOIN years AS earlier
        ON earlier.player_id = this.player_id AND earlier.year = this.year - 1
"""


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate 10th, 50th and 90th percentiles of each rating score per year."""
    return ratings.yearly_quantiles(read_raw_attributes(spark, data_dir))
