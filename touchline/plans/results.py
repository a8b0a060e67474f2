"""Standings, form and home advantage from deduplicated matches with a result, even if incomplete."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    grouping,
    lit,
    size,
    transform,
    when,
    zeroifnull,
)

from touchline.functions.football import points
from touchline.functions.gaps import drop_incomplete_rows
from touchline.operators.ordered import (
    prepare_ordered_rows,
    nearest_non_null,
    recent_values,
    total,
)
from touchline.operators.ranking import with_position, with_rank
from touchline.plans.curated import team_names
from touchline.plans.matches import match_facts, scored_matches, explode_sides


def league_standings(raw_matches: DataFrame, raw_teams: DataFrame) -> DataFrame:
    """Rank teams in each league and season by points, then goal difference, then goals scored."""
    margin = col("goals") - col("conceded")
    metrics = {
        "played": count("*"),
        "won": count_if(margin > 0),
        "drawn": count_if(margin == 0),
        "lost": count_if(margin < 0),
        "goals_for": F.sum("goals"),
        "goals_against": F.sum("conceded"),
        "points": F.sum(points(margin)),
    }
    team_stats = (
        explode_sides(scored_matches(raw_matches, "league_id", "season"))
        .groupBy("league_id", "season", "team_id")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .withColumn("difference", col("goals_for") - col("goals_against"))
    )
    rank_columns = ["points", "difference", "goals_for"]
    return (
        with_rank(team_stats, ["league_id", "season"], rank_columns, "position")
        .join(team_names(raw_teams), "team_id", "left")
        .select("league_id", "season", "team_id", "team_name", *metrics, "position")
    )


def home_advantage(raw_matches: DataFrame) -> DataFrame:
    """Roll up outcomes and mean goals by league and season, with league and grand totals."""
    matches = match_facts(raw_matches).select(
        "match_id", "league_id", "season", "home_goals", "away_goals"
    )
    margin = col("home_goals") - col("away_goals")
    rollup_level = (
        when(grouping("league_id") == 1, "all")
        .when(grouping("season") == 1, "league")
        .otherwise("season")
    )
    metrics = {
        "matches": count("*"),
        "home_wins": count_if(margin > 0),
        "draws": count_if(margin == 0),
        "away_wins": count_if(margin < 0),
        "mean_home_goals": avg("home_goals"),
        "mean_away_goals": avg("away_goals"),
    }
    return (
        drop_incomplete_rows(matches)
        .distinct()
        .rollup("league_id", "season")
        .agg(
            rollup_level.alias("level"),
            *(metric.alias(name) for name, metric in metrics.items())
        )
        .select("level", "league_id", "season", *metrics)
    )


def match_calendar(raw_matches: DataFrame) -> DataFrame:
    """Deduplicate all matches, even incomplete ones, and assign a global ``position``, nulls last."""
    columns = (
        "match_id",
        "league_id",
        "season",
        "played_at",
        "home_team_id",
        "away_team_id",
    )
    sort_order = map(asc_nulls_last, ("league_id", "season", "played_at", "match_id"))
    matches = match_facts(raw_matches).select(*columns).distinct()
    return with_position(matches, *sort_order).select("position", *columns)


def team_form(raw_matches: DataFrame, window_size: int = 5) -> DataFrame:
    """Compute each team's pre-match win streak and form over its last ``window_size`` results."""
    margin = col("margin")
    results = explode_sides(scored_matches(raw_matches, "played_at")).select(
        "team_id",
        "played_at",
        "match_id",
        (col("goals") - col("conceded")).alias("margin"),
    )
    # The win streak is the running win count minus its value at the team's last draw or loss.
    form = (
        prepare_ordered_rows(results, ["team_id"], ["played_at", "match_id"])
        .before(
            margins=recent_values(margin, window_size),
            wins=total((margin > 0).cast("long")),
        )
        .before(wins_before_run=nearest_non_null(when(margin <= 0, col("wins"))))
    )
    return form.rows.select(
        "team_id",
        "match_id",
        size("margins").cast("long").alias("form_matches"),
        _array_sum(transform("margins", points)).alias("form_points"),
        _array_sum(col("margins")).alias("form_goal_difference"),
        (col("wins") - zeroifnull("wins_before_run")).alias("win_streak"),
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)
