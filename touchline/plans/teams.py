"""Team-level aggregations for the configured league: wins, goals and rosters.

Each function takes the curated tables (materialized or lazy) and the study configuration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    desc,
    greatest,
    least,
    lit,
    when,
)

from touchline.functions.football import AWAY_WIN, HOME_WIN
from touchline.operators.profile import compare_keys_by_side
from touchline.operators.ranking import rows_at_extreme, with_position
from touchline.operators.skew import skew_join
from touchline.plans.matches import filter_by_seasons, explode_sides
from touchline.plans.players import player_attribute_total
from touchline.scratch import materialize
from touchline.sources.tables import Tables
from touchline.study import StudyConfig


def _count_wins_by_side(
    tables: Tables, study: StudyConfig, side: str, result: str
) -> DataFrame:
    return (
        filter_by_seasons(tables["league_matches"], study.squad_seasons)
        .where(col("result") == result)
        .groupBy(col(f"{side}_team_id").alias("team_id"))
        .agg(count("*").alias(f"{side}_wins"))
        .orderBy(desc(f"{side}_wins"), "team_id")
    )


def home_wins(tables: Tables, study: StudyConfig) -> DataFrame:
    """Count home wins per team in descending order, omitting teams with none."""
    return _count_wins_by_side(tables, study, "home", HOME_WIN)


def away_wins(tables: Tables, study: StudyConfig) -> DataFrame:
    """Count away wins per team in descending order, omitting teams with none."""
    return _count_wins_by_side(tables, study, "away", AWAY_WIN)


def _winning_sides(tables: Tables, study: StudyConfig) -> DataFrame:
    return explode_sides(
        filter_by_seasons(tables["league_matches"], study.squad_seasons)
    ).where("won")


def _sum_home_and_away(
    match_sides: DataFrame, group_cols: list[str], metric_col: str, study: StudyConfig
) -> DataFrame:
    """Sum ``metric_col`` per group across home and away rows.

    If ``study.require_both_sides`` is set, keep only groups with both home and away rows.
    """
    has_both_sides = bool_or("is_home") & ~bool_and("is_home")
    totals = match_sides.groupBy(*group_cols).agg(
        F.sum(metric_col).alias(metric_col), has_both_sides.alias("on_both_sides")
    )
    filtered_totals = (
        totals.where("on_both_sides") if study.require_both_sides else totals
    )
    return filtered_totals.drop("on_both_sides")


def _count_total_wins(tables: Tables, study: StudyConfig) -> DataFrame:
    wins = _winning_sides(tables, study).withColumn("wins", lit(1))
    return _sum_home_and_away(wins, ["team_id"], "wins", study)


def total_wins(tables: Tables, study: StudyConfig) -> DataFrame:
    """Count combined home and away wins per team, in descending order."""
    return _count_total_wins(tables, study).orderBy(desc("wins"), "team_id")


def winner_sets_equal(tables: Tables, study: StudyConfig) -> DataFrame:
    """Count the teams that won only at home (left) or only away (right).

    ``total_wins`` excludes these teams when ``study.require_both_sides`` is set.
    """
    return compare_keys_by_side(
        _winning_sides(tables, study), ["team_id"], col("is_home")
    )


def top_winning_teams(tables: Tables, study: StudyConfig) -> DataFrame:
    """Return the teams with the most wins, including ties."""
    return rows_at_extreme(_count_total_wins(tables, study), "wins")


def _get_team_rosters(
    selected_teams: DataFrame, tables: Tables, study: StudyConfig
) -> DataFrame:
    rosters = filter_by_seasons(tables["rosters"], study.squad_seasons)
    # Materialize the team IDs so Spark knows their size. If they are small enough to broadcast,
    # other teams' roster rows are filtered out before any shuffle.
    return skew_join(
        rosters, materialize(selected_teams.select("team_id")), ["team_id"], "left_semi"
    )


def get_top_team_players(tables: Tables, study: StudyConfig) -> DataFrame:
    """Return the registered players who started, in any league, for the teams with the most wins."""
    return (
        _get_team_rosters(top_winning_teams(tables, study), tables, study)
        .select("team_id", "player_id")
        .distinct()
        .join(tables["players"], "player_id")
        .select("team_id", "player_id", "player_name")
    )


def _get_goal_season_sides(tables: Tables, study: StudyConfig) -> DataFrame:
    return explode_sides(
        filter_by_seasons(tables["league_matches"], study.goal_seasons)
    )


def aggregate_goals_by_side(tables: Tables, study: StudyConfig) -> DataFrame:
    """Sum home and away goals separately per team and season; a side with no matches is null."""
    is_home, goals = col("is_home"), col("goals")
    return (
        _get_goal_season_sides(tables, study)
        .groupBy("team_id", "season")
        .agg(
            F.sum(when(is_home, goals)).alias("home_goals"),
            F.sum(when(~is_home, goals)).alias("away_goals"),
        )
    )


def team_season_goals(tables: Tables, study: StudyConfig) -> DataFrame:
    """Sum goals per team and season."""
    return _sum_home_and_away(
        _get_goal_season_sides(tables, study), ["team_id", "season"], "goals", study
    )


def aggregate_team_goals(tables: Tables, study: StudyConfig) -> DataFrame:
    """Sum goals per team across ``study.goal_seasons``.

    ``require_both_sides`` applies to the whole period rather than to each season, so the total
    may exceed the sum of ``team_season_goals``.
    """
    return _sum_home_and_away(
        _get_goal_season_sides(tables, study), ["team_id"], "goals", study
    )


def mean_season_goals(tables: Tables, study: StudyConfig) -> DataFrame:
    """Compute mean goals per season for each team in ``league_teams``, ranked in descending order."""
    mean_goals = (
        team_season_goals(tables, study)
        .groupBy("team_id")
        .agg(avg("goals").alias("mean_goals"))
    )
    teams_with_mean_goals = (
        tables["league_teams"]
        .select("team_id", "team_name")
        .join(mean_goals, "team_id")
    )
    return with_position(teams_with_mean_goals, desc("mean_goals"), asc("team_id"))


def sum_team_attributes(tables: Tables, study: StudyConfig) -> DataFrame:
    """Sum player attribute totals per team, counting each player once per season."""
    # Sum as decimals so the result is deterministic regardless of row order.
    decimal_sum = F.sum(col("attribute_total").cast("decimal(28, 10)"))
    rosters = _get_team_rosters(tables["league_teams"], tables, study)
    return (
        skew_join(rosters, player_attribute_total(tables), ["player_id"], "inner")
        .groupBy("team_id")
        .agg(decimal_sum.cast("double").alias("attribute_total"))
    )


def join_goals_and_attributes(tables: Tables, study: StudyConfig) -> DataFrame:
    """Join each team's attribute total over ``squad_seasons`` to its goals over ``goal_seasons``."""
    return sum_team_attributes(tables, study).join(
        aggregate_team_goals(tables, study), "team_id"
    )


def get_leaders_by_league(tables: Tables, study: StudyConfig) -> DataFrame:
    """Return each league's top teams by total wins and by mean goals per season."""
    season = col("season")
    is_home = col("is_home")
    won = col("won")
    allow_single_side = lit(not study.require_both_sides)
    is_eligible_win = won & season.isin(*study.squad_seasons)
    is_eligible_goal_season = season.isin(*study.goal_seasons) & (
        allow_single_side | (bool_or(is_home) & ~bool_and(is_home))
    )
    season_totals = (
        explode_sides(
            filter_by_seasons(
                tables["matches"], [*study.squad_seasons, *study.goal_seasons]
            )
        )
        .groupBy("league_id", "team_id", "season")
        .agg(
            count_if(is_eligible_win & is_home).alias("home_wins"),
            count_if(is_eligible_win & ~is_home).alias("away_wins"),
            when(is_eligible_goal_season, F.sum("goals")).alias("goals"),
        )
    )
    total_home_wins = F.sum("home_wins")
    total_away_wins = F.sum("away_wins")
    has_required_wins = (least if study.require_both_sides else greatest)(
        total_home_wins, total_away_wins
    ) > 0
    team_metrics = materialize(
        season_totals.groupBy("league_id", "team_id")
        .agg(
            when(has_required_wins, total_home_wins + total_away_wins)
            .cast("double")
            .alias("wins"),
            avg("goals").alias("mean_goals"),
        )
        .unpivot(["league_id", "team_id"], ["wins", "mean_goals"], "measure", "value")
    )
    max_metrics = team_metrics.groupBy("league_id", "measure").agg(
        F.max("value").alias("value")
    )
    leaders = skew_join(team_metrics, max_metrics, max_metrics.columns, "left_semi")
    return leaders.select("league_id", "measure", "team_id", "value")
