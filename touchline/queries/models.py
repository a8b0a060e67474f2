"""Team rating and machine learning queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from touchline.models import clusters, elo, impact, strength
from touchline.models.imputation import impute_potential
from touchline.models.prediction import predict_results
from touchline.models.trend import with_trend_line
from touchline.queries import teams
from touchline.queries.inputs import (
    build_curated_tables,
    read_raw_attributes,
    raw_matches,
)
from touchline.study import DEFAULT_STUDY_CONFIG, StudyConfig


def elo_ratings(
    spark: SparkSession, data_dir: str, k_factor: float = 20.0
) -> DataFrame:
    """Compute team Elo ratings in each league, weighting wins over stronger opponents higher."""
    return elo.elo_ratings(raw_matches(spark, data_dir), k_factor)


def compute_opponent_adjusted_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each team's record for opponent strength, using a common scale across leagues."""
    return strength.opponent_adjusted_strength(raw_matches(spark, data_dir))


def estimate_player_impact(
    spark: SparkSession, data_dir: str, penalty: float = 100.0
) -> DataFrame:
    """Estimate each starter's goal margin effect, controlling for teammates, opponents and venue."""
    return impact.player_impact(raw_matches(spark, data_dir), penalty)


def fit_goals_vs_attributes(
    spark: SparkSession, data_dir: str, study: StudyConfig = DEFAULT_STUDY_CONFIG
) -> DataFrame:
    """Regress goals on attribute totals and return each team's actual and fitted goals."""
    team_totals = teams.goals_vs_attributes(spark, data_dir, study)
    return with_trend_line(team_totals, x="attribute_total", y="goals")


GOALS_ATTRIBUTE_FIT_SQL = f"""
    SELECT team_id, attribute_total, goals, intercept + slope * attribute_total AS fitted_goals,
        slope, intercept, correlation
    FROM (
        SELECT *, nullif(regr_slope(goals, attribute_total) OVER (), 'NaN') AS slope,
            nullif(regr_intercept(goals, attribute_total) OVER (), 'NaN') AS intercept,
            nullif(corr(goals, attribute_total) OVER (), 'NaN') AS correlation
        FROM ({teams.GOALS_VS_ATTRIBUTES_SQL})
    )
"""


def predict_match_results(
    spark: SparkSession, data_dir: str, train_before: date = date(2015, 7, 1)
) -> DataFrame:
    """Predict match outcome probabilities for the last season from ratings and earlier results."""
    matches = raw_matches(spark, data_dir)
    attributes = read_raw_attributes(spark, data_dir)
    return predict_results(matches, attributes, train_before)


def impute_missing_ratings(
    spark: SparkSession, data_dir: str, train_before: date = date(2014, 1, 1)
) -> DataFrame:
    """Impute missing potential ratings instead of dropping their rows."""
    return impute_potential(read_raw_attributes(spark, data_dir), train_before)


def player_clusters(spark: SparkSession, data_dir: str, types: int = 4) -> DataFrame:
    """Cluster players by physical attributes and ratings."""
    players = build_curated_tables(spark, data_dir)["players"]
    return clusters.player_clusters(
        players, read_raw_attributes(spark, data_dir), types
    )
