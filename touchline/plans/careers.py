"""Players and their teams over time: wins, spells, squad turnover and transfer markets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, count, count_if, desc, lag, when

from touchline.functions.periods import label_start_year
from touchline.operators.components import connected_components
from touchline.operators.ordered import prepare_ordered_rows, nearest_non_null, total
from touchline.operators.ranking import top_n_per_group, latest_per_key, with_rank
from touchline.operators.skew import skew_join
from touchline.operators.tasks import repartition_by_row_count, task_count
from touchline.plans.matches import (
    complete_sides,
    dated_sides,
    explode_starters,
    count_lineup_slots,
    side_lineups,
    team_lineups,
)
from touchline.scratch import materialize


def player_wins(raw_matches: DataFrame) -> DataFrame:
    """Count each player's starts and wins per league, and rank by wins within the league."""
    player_stats = (
        explode_starters(side_lineups(complete_sides(raw_matches), "league_id", "won"))
        .groupBy("league_id", "player_id")
        .agg(count("*").alias("starts"), count_if("won").alias("wins"))
    )
    return with_rank(player_stats, ["league_id"], ["wins"], "league_rank")


def player_spells(raw_matches: DataFrame) -> DataFrame:
    """Group each player's consecutive starts for one team into numbered spells.

    Returning to a former team starts a new spell.
    """
    team = col("team_id")
    from_team = col("from_team_id")
    is_new_spell = ~team.eqNullSafe(from_team)
    lineups = materialize(
        team_lineups(dated_sides(raw_matches), "played_at").distinct()
    )
    return (
        prepare_ordered_rows(
            explode_starters(lineups),
            ["player_id"],
            ["played_at", "match_id", "team_id"],
        )
        .before(from_team_id=nearest_non_null(team))
        .before(earlier_spells=total(is_new_spell.cast("long")))
        .rows.withColumn("spell_no", col("earlier_spells") + is_new_spell.cast("long"))
        .groupBy("player_id", "spell_no", "team_id")
        .agg(
            F.max(when(is_new_spell, from_team)).alias("from_team_id"),
            F.min("played_at").alias("first_at"),
            F.max("played_at").alias("last_at"),
            count("*").alias("starts"),
        )
    )


def current_teams(raw_matches: DataFrame, players: DataFrame) -> DataFrame:
    """Return curated players with the team and time of their latest start, or null if none."""
    lineups = team_lineups(dated_sides(raw_matches), "played_at")
    # Each task sorts its starts and emits one per player; co-locating teams keeps that output small.
    num_partitions = task_count(
        raw_matches.sparkSession, count_lineup_slots(raw_matches)
    )
    starts = explode_starters(
        lineups.repartitionByRange(num_partitions, "team_id", "match_id")
    )
    latest_starts = latest_per_key(
        starts, ["player_id"], ["played_at", "match_id", "team_id"]
    )
    return players.join(latest_starts, "player_id", "left").select(
        "player_id", "player_name", "team_id", col("played_at").alias("last_start_at")
    )


def roster_roles(appearances: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Return the most frequent ``slot`` per player, team and season, taking the lowest on ties.

    ``max_rows`` is an upper bound on appearances, used to size tasks. If omitted, they are counted.
    """
    roster_keys = ["player_id", "team_id", "season"]
    slot_counts = (
        repartition_by_row_count(
            appearances,
            appearances.count() if max_rows is None else max_rows,
            *roster_keys
        )
        .groupBy(*roster_keys, "slot")
        .agg(count("*").alias("starts_in_slot"))
    )
    order_by = [desc("starts_in_slot"), asc("slot")]
    return top_n_per_group(slot_counts, roster_keys, order_by, 1, "preference").drop(
        "preference"
    )


def squad_turnover(rosters: DataFrame) -> DataFrame:
    """Count each team's retained, arrived and departed players since the previous season.

    All three counts are null if the team had no squad in the immediately preceding season. Rows
    with non-standard season labels are excluded.
    """
    year = col("year")
    # Both windows have at most one row per season in each partition.
    player_window = Window.partitionBy("team_id", "player_id").orderBy(year)
    team_window = Window.partitionBy("team_id").orderBy(year)
    squads = (
        rosters.withColumn("year", label_start_year(col("season")))
        .where(year.isNotNull())
        .withColumn("stayed", lag(year).over(player_window) == year - 1)
        .groupBy("team_id", "season", "year")
        .agg(count("*").alias("squad_size"), count_if("stayed").alias("stayed"))
    )
    retained = when(lag(year).over(team_window) == year - 1, col("stayed"))
    return squads.select(
        "team_id",
        "season",
        "squad_size",
        retained.alias("retained"),
        (col("squad_size") - retained).alias("arrived"),
        (lag("squad_size").over(team_window) - retained).alias("departed"),
    )


def team_markets(rosters: DataFrame) -> DataFrame:
    """Group teams into connected components, where shared players form the edges.

    Each of a player's teams is linked to the one with the lowest ID, which gives the same
    components as linking every pair.
    """
    memberships = materialize(rosters.select("player_id", "team_id").distinct())
    multi_team_players = (
        memberships.groupBy("player_id")
        .agg(F.min("team_id").alias("anchor"), count("*").alias("teams"))
        .where(col("teams") > 1)
    )
    edges = skew_join(memberships, multi_team_players, ["player_id"], "inner").select(
        "anchor", "team_id"
    )
    teams = materialize(
        memberships.select("team_id")
        .distinct()
        .join(connected_components(edges), col("team_id") == col("node"), "left")
        .select("team_id", coalesce("component", "team_id").alias("label"))
    )
    markets = teams.groupBy("label").agg(
        F.min("team_id").alias("component_id"), count("*").alias("component_size")
    )
    return skew_join(teams, markets, ["label"], "inner").drop("label")
