"""Lineup analyses: starters, changes between matches, teammate pairs and lineup strength."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    asc,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    posexplode,
    size,
    sort_array,
    when,
)

from touchline.functions.football import starter_ids
from touchline.functions.gaps import drop_incomplete_rows
from touchline.operators.as_of import aggregate_as_of
from touchline.operators.ordered import prepare_ordered_rows, nearest_non_null
from touchline.operators.ranking import top_n_per_group, with_position
from touchline.operators.skew import split_hot_keys
from touchline.operators.tasks import repartition_by_row_count
from touchline.operators.unions import union_all
from touchline.plans.matches import (
    has_distinct_teams,
    complete_sides,
    dated_sides,
    explode_starters,
)
from touchline.schemas import HOME_SLOTS, LINEUP_SLOTS
from touchline.scratch import ScratchTable

# 2^14 registers give a standard error below 1% and use at most 16 KiB per sketch.
SKETCH_PRECISION = 14


def home_lineups(
    raw_matches: DataFrame, season: str | None = None, team_id: int | None = None
) -> DataFrame:
    """Select home lineup, date and teams of complete matches, optionally by season or home team."""
    matches = drop_incomplete_rows(raw_matches)
    if season is not None:
        matches = matches.where(col("season") == season)
    if team_id is not None:
        matches = matches.where(col("home_team_api_id") == team_id)
    slot_exprs = [f"CAST({slot} AS BIGINT) AS {slot}" for slot in HOME_SLOTS]
    return matches.selectExpr(
        *slot_exprs, "date", "home_team_api_id", "away_team_api_id"
    )


def season_home_teams(raw_matches: DataFrame, season: str) -> DataFrame:
    """Return the teams with a complete home match in ``season``, numbered in team id order."""
    home_teams = home_lineups(raw_matches, season).select(
        col("home_team_api_id").alias("team_id")
    )
    return with_position(home_teams.distinct(), asc("team_id"))


def lineup_changes(raw_matches: DataFrame) -> DataFrame:
    """Count new starters since the team's previous match, or null for its first of the season."""
    lineups = (
        dated_sides(raw_matches)
        .where(has_distinct_teams())
        .select("team_id", "season", "played_at", "match_id", "starters")
        .distinct()
    )
    previous_starters = col("previous")
    players_changed = when(
        previous_starters.isNotNull(), size(array_except("starters", previous_starters))
    )
    return (
        prepare_ordered_rows(lineups, ["team_id", "season"], ["played_at", "match_id"])
        .before(previous=nearest_non_null(col("starters")))
        .rows.withColumn("players_changed", players_changed.cast("long"))
        .select("team_id", "season", "match_id", "players_changed")
    )


def lineup_strength(
    lineups: DataFrame, ratings: DataFrame, include_kick_off: bool = True
) -> DataFrame:
    """Compute the mean starter ratings as of kick-off for each row of ``side_lineups``.

    Each starter gets their latest curated snapshot, regardless of age, with timestamp ties broken
    by highest rating. ``include_kick_off`` controls whether a snapshot exactly at kick-off counts.
    """
    side_columns = ["match_id", "is_home", "team_id", "goals"]
    starter_ratings = aggregate_as_of(
        explode_starters(lineups.select(*side_columns, "played_at", "starters")),
        ratings.withColumnRenamed("rated_at", "played_at"),
        "player_id",
        "played_at",
        {
            "held_potential": nearest_non_null(col("potential")),
            "held_speed": nearest_non_null(col("sprint_speed")),
        },
        inclusive=include_kick_off,
        tiebreak=["potential", "sprint_speed"],
    )
    return starter_ratings.groupBy(*side_columns).agg(
        count("held_potential").alias("rated_starters"),
        avg("held_potential").alias("mean_potential"),
        avg("held_speed").alias("mean_sprint_speed"),
    )


def teammate_pairs(raw_matches: DataFrame, pairs_per_team: int = 3) -> DataFrame:
    """Return each team's most frequent starter pairs, with their match and win counts.

    Pairs are generated within a lineup, so each side yields at most 55 regardless of squad size.
    Non-skewed teams are partitioned by team first, so their pairs are never shuffled. Hot teams,
    which have a large share of the matches, are partitioned by match to spread the load. In both
    cases the partition count is based on the number of pairs, not the much smaller lineup input.
    """
    sorted_starters = sort_array(array_distinct("starters")).alias("eleven")
    match_sides = complete_sides(raw_matches).where(has_distinct_teams())
    lineups = ScratchTable(
        match_sides.select("match_id", "team_id", "won", sorted_starters)
    )
    pair_count = lineups.count * math.comb(len(HOME_SLOTS), 2)
    regular_lineups, hot_lineups = split_hot_keys(lineups.rows, ["team_id"])
    top_pairs = _top_pairs_per_team(
        repartition_by_row_count(regular_lineups, pair_count, "team_id"), pairs_per_team
    )
    if hot_lineups is None:
        return top_pairs
    hot_repartitioned = repartition_by_row_count(
        hot_lineups.distinct(), pair_count, "match_id"
    )
    return union_all(_top_pairs_per_team(hot_repartitioned, pairs_per_team), top_pairs)


def _top_pairs_per_team(lineups: DataFrame, pairs_per_team: int) -> DataFrame:
    higher_ids = F.slice("eleven", col("index") + 2, len(HOME_SLOTS))
    pair_stats = (
        lineups.distinct()
        .select("*", posexplode("eleven").alias("index", "player_a"))
        .withColumn("player_b", explode(higher_ids))
        .groupBy("team_id", "player_a", "player_b")
        .agg(count("*").alias("matches"), count_if("won").alias("wins"))
    )
    sort_order = [desc("matches"), desc("wins"), asc("player_a"), asc("player_b")]
    top_pairs = top_n_per_group(
        pair_stats, ["team_id"], sort_order, pairs_per_team, "position"
    )
    return top_pairs.select(
        "team_id", "position", "player_a", "player_b", "matches", "wins"
    )


def starter_sketches(raw_matches: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the starters in all matches of each league and season."""
    return (
        drop_incomplete_rows(raw_matches, ["league_id", "season"])
        .select(
            "league_id", "season", explode(starter_ids(LINEUP_SLOTS)).alias("player_id")
        )
        .where(isnotnull("player_id"))
        .groupBy("league_id", "season")
        .agg(hll_sketch_agg("player_id", SKETCH_PRECISION).alias("sketch"))
    )


def estimate_distinct_starters(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ``players`` per league and season, plus league totals with a null season."""
    league_sketches = sketches.groupBy("league_id").agg(
        hll_union_agg("sketch").alias("sketch")
    )
    return sketches.unionByName(league_sketches, allowMissingColumns=True).select(
        "league_id", "season", hll_sketch_estimate("sketch").alias("players")
    )
