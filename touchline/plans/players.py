"""Player analyses: the cohort who started in every season, and the variation in player ratings.

Each function takes the curated tables, materialized or lazy. Players are drawn from all leagues.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, desc, isnotnull, lit

from touchline.functions.moments import moments, sample_stddev, variance_sort_key
from touchline.operators.ranking import rows_at_extreme
from touchline.operators.skew import skew_join
from touchline.operators.unions import union_all
from touchline.plans.matches import filter_by_seasons
from touchline.scratch import materialize
from touchline.sources.tables import Tables
from touchline.study import StudyConfig


def players_in_all_seasons(rosters: DataFrame, seasons: Sequence[str]) -> DataFrame:
    """Return the players who appear on a roster in every one of ``seasons``."""
    # Per-season flags avoid a distinct count, so Spark needs only one shuffle.
    in_every_season = lit(True)
    for season in seasons:
        in_every_season &= bool_or(col("season") == season)
    player_flags = (
        filter_by_seasons(rosters, seasons)
        .groupBy("player_id")
        .agg(in_every_season.alias("always"))
    )
    return player_flags.where("always").select("player_id")


def ever_present_players(tables: Tables, study: StudyConfig) -> DataFrame:
    """Return the cohort: players who started in every season common to both study season lists."""
    return players_in_all_seasons(tables["rosters"], study.shared_seasons)


def potential_history(tables: Tables, study: StudyConfig) -> DataFrame:
    """Return the cohort's potential ratings, plus one null-filled row per unrated cohort player.

    Spark cannot split a skewed key on the nullable side of an outer join, so rated and unrated
    players are computed separately.
    """
    cohort = materialize(ever_present_players(tables, study))
    ratings = tables["ratings"].select("player_id", "potential", "rated_at")
    # The filter forces every date to be parsed, so a bad one fails the job even outside the cohort.
    rated_players = ratings.where(isnotnull("rated_at")).select("player_id").distinct()
    unrated_players = cohort.join(rated_players, "player_id", "left_anti")
    return union_all(
        unrated_players, skew_join(ratings, cohort, ["player_id"], "left_semi")
    )


def rating_summaries(tables: Tables) -> DataFrame:
    """Aggregate each player's moments of potential (``summary``) and rating total (``scores``).

    A job that needs both can materialize the result and add it to ``tables`` under the same name.
    """
    if "rating_summaries" in tables:
        return tables["rating_summaries"]
    total_score = F.sum("potential") + F.sum("sprint_speed")
    ratings_by_player = tables["ratings"].groupBy("player_id")
    return ratings_by_player.agg(
        moments(col("potential")).alias("summary"), total_score.alias("scores")
    )


def cohort_variation(tables: Tables, study: StudyConfig) -> DataFrame:
    """Return ``player_id, variation, exact_order`` for cohort players with at least two ratings."""
    summary = col("summary")
    return (
        rating_summaries(tables)
        .where(summary["n"] > 1)
        .join(ever_present_players(tables, study), "player_id")
        .select(
            "player_id",
            sample_stddev(summary).alias("variation"),
            variance_sort_key(summary).alias("exact_order"),
        )
    )


def potential_variation(tables: Tables, study: StudyConfig) -> DataFrame:
    """Return the sample standard deviation of each cohort player's potential, largest first."""
    variation = cohort_variation(tables, study).select("player_id", "variation")
    return variation.orderBy(desc("variation"), "player_id")


def players_at_extreme(
    variation: DataFrame, players: DataFrame, agg_func: Callable[[str], Column]
) -> DataFrame:
    """Return all players tied at the min or max (``agg_func``) of a materialized ``cohort_variation``.

    Names are joined afterwards, so the result is empty if none of those players is in ``players``.
    """
    tied_players = rows_at_extreme(variation, "exact_order", agg_func).join(
        players, "player_id"
    )
    return tied_players.select("player_id", "player_name", "variation")


def most_variable_players(tables: Tables, study: StudyConfig) -> DataFrame:
    """Return the cohort players with the highest variance in potential."""
    variation = materialize(cohort_variation(tables, study))
    return players_at_extreme(variation, tables["players"], F.max)


def least_variable_players(tables: Tables, study: StudyConfig) -> DataFrame:
    """Return the cohort players with the lowest variance in potential."""
    variation = materialize(cohort_variation(tables, study))
    return players_at_extreme(variation, tables["players"], F.min)


def potential_range(
    tables: Tables, study: StudyConfig, start_date: date, end_date: date
) -> DataFrame:
    """Compute each player's max minus min potential over ``[start_date, end_date)``.

    Covers the players who started in every one of the study's goal seasons.
    """
    rating_date = col("rated_at").cast("date")
    return (
        tables["ratings"]
        .where((rating_date >= lit(start_date)) & (rating_date < lit(end_date)))
        .groupBy("player_id")
        .agg((F.max("potential") - F.min("potential")).alias("potential_range"))
        .join(
            players_in_all_seasons(tables["rosters"], study.goal_seasons), "player_id"
        )
    )


def player_attribute_total(tables: Tables) -> DataFrame:
    """Sum potential and sprint speed over each player's snapshots, then add height and weight."""
    attribute_total = col("height") + col("weight") + col("scores")
    return (
        tables["players"]
        .join(rating_summaries(tables), "player_id")
        .select("player_id", attribute_total.alias("attribute_total"))
    )
