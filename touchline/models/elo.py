"""Distributed Elo ratings, identical to processing each league's matches sequentially.

A match depends only on the earlier matches of its two teams, so a large league need not run in a
single task. Matches are partitioned into *pools* of bounded size, which are grouped into sequential
batches called *waves*. Pools within a wave share no team and run in parallel.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import groupby, islice

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    format_string,
    lit,
    signum,
    when,
    xxhash64,
)

from touchline.functions.periods import season_start_year
from touchline.operators.components import connected_components
from touchline.operators.ordered import prepare_ordered_rows, total
from touchline.operators.skew import skew_join
from touchline.plans.matches import scored_matches
from touchline.scratch import ScratchTable, ScratchFolder, materialize
from touchline.sources.keyed_table import KeyedTable

INITIAL_RATING = 1500.0
RATING_SCALE = 400.0

_POOL_KEYS = ["wave", "league_id", "pool"]
_MATCH_ORDER = ["played_at", "match_id"]
_RATINGS_SCHEMA = "league_id bigint, team_id bigint, matches bigint, rating double"
_ROWS_PER_FRAME = 10_000


def elo_ratings(
    raw_matches: DataFrame, k_factor: float = 20.0, pool_limit: int = 250_000
) -> DataFrame:
    """Return each team's match count and final rating for every league it played in.

    Args:
        k_factor: Maximum rating change per match.
        pool_limit: Maximum number of matches per pool. Affects partitioning only, not the results.
    """
    if pool_limit < 1:
        raise ValueError("A pool must have room for at least one match.")
    spark = raw_matches.sparkSession
    outcome = (signum(col("home_goals") - col("away_goals")) + 1) / 2
    matches = scored_matches(raw_matches, "league_id", "played_at").select(
        "league_id",
        *_MATCH_ORDER,
        "home_team_id",
        "away_team_id",
        outcome.alias("outcome"),
    )
    ratings_table = KeyedTable(
        spark, ScratchFolder(spark).path, ["league_id", "team_id"]
    )
    ratings = None
    for wave in _split_into_waves(materialize(matches), pool_limit):
        ratings_table.commit(
            _replay_matches(_with_starting_ratings(wave, ratings), k_factor)
        )
        ratings = ratings_table.read()
    return ratings


def _split_into_waves(matches: DataFrame, pool_limit: int) -> list[DataFrame]:
    """Assign each match a ``pool`` and return one DataFrame per wave, in chronological order.

    A league within ``pool_limit`` is one pool. A larger one is split by season, then into connected
    components of teams. A component that is still too large is bisected by time, and each half is
    split into components again. Wave names sort chronologically.
    """
    pending = matches.withColumns({"wave": lit("w"), "pool": col("league_id")})
    assigned_dfs = []
    while (oversized_pools := _find_oversized_pools(pending, pool_limit)).count:
        oversized_df = skew_join(pending, oversized_pools.rows, _POOL_KEYS, "inner")
        split_df = (
            _bisect_waves(oversized_df)
            if assigned_dfs
            else _split_by_season(oversized_df)
        )
        assigned_dfs.append(
            skew_join(pending, oversized_pools.rows, _POOL_KEYS, "left_anti")
        )
        pending = _group_by_opponents(split_df.select(*matches.columns, "wave"))
    if not assigned_dfs:
        return [pending]
    pooled = ScratchTable(
        reduce(DataFrame.unionByName, assigned_dfs, pending), partition_by="wave"
    ).rows
    wave_names = sorted(row.wave for row in pooled.select("wave").distinct().collect())
    return [pooled.where(col("wave") == name) for name in wave_names]


def _find_oversized_pools(matches: DataFrame, pool_limit: int) -> ScratchTable:
    pool_sizes = matches.groupBy(*_POOL_KEYS).agg(count("*").alias("pool_size"))
    return ScratchTable(pool_sizes.where(col("pool_size") > pool_limit))


def _split_by_season(matches: DataFrame) -> DataFrame:
    year = season_start_year(col("played_at"))
    return matches.withColumn("wave", format_string("%s%04d", "wave", year))


def _bisect_waves(matches: DataFrame) -> DataFrame:
    numbered = (
        prepare_ordered_rows(matches, _POOL_KEYS, _MATCH_ORDER)
        .before(earlier=total(lit(1)))
        .rows
    )
    suffix = when(col("earlier") * 2 < col("pool_size"), "a").otherwise("b")
    return materialize(numbered.withColumn("wave", concat("wave", suffix)))


def _group_by_opponents(matches: DataFrame) -> DataFrame:
    """Assign each wave's matches to pools by connected component of the team graph.

    A hash collision between two teams is harmless: it only merges their pools.
    """

    def hash_team(team_column: str) -> Column:
        return xxhash64("wave", "league_id", team_column)

    components = connected_components(
        matches.select(hash_team("home_team_id"), hash_team("away_team_id"))
    )
    labelled = skew_join(
        matches.withColumn("node", hash_team("home_team_id")),
        components,
        ["node"],
        "left",
    )
    pool = coalesce("component", "node")
    return materialize(labelled.select(*matches.columns, pool.alias("pool")))


def _with_starting_ratings(wave: DataFrame, ratings: DataFrame | None) -> DataFrame:
    """Add both teams' ratings and match counts as of the start of the wave."""
    for side in ("home", "away"):
        rating = lit(INITIAL_RATING)
        match_count = lit(0)
        if ratings is not None:
            side_ratings = ratings.withColumnRenamed("team_id", f"{side}_team_id")
            wave = wave.join(side_ratings, ["league_id", f"{side}_team_id"], "left")
            rating = coalesce("rating", rating)
            match_count = coalesce("matches", match_count)
        initial_state = {f"{side}_rating": rating, f"{side}_matches": match_count}
        wave = wave.withColumns(initial_state).drop("rating", "matches")
    return wave


def _replay_matches(wave: DataFrame, k_factor: float) -> DataFrame:
    """Apply Elo updates in match order. Tasks stream matches and hold one pool's state at a time."""

    def replay_pool(league_id: int, matches: Iterator[tuple]) -> Iterator[tuple]:
        ratings, match_counts = {}, {}
        for match in matches:
            home = match.home_team_id
            away = match.away_team_id
            home_rating = ratings.get(home, match.home_rating)
            away_rating = ratings.get(away, match.away_rating)
            expected = 1 / (1 + 10 ** ((away_rating - home_rating) / RATING_SCALE))
            delta = k_factor * (match.outcome - expected)
            ratings[home], ratings[away] = home_rating + delta, away_rating - delta
            match_counts[home] = match_counts.get(home, match.home_matches) + 1
            match_counts[away] = match_counts.get(away, match.away_matches) + 1
        return (
            (league_id, team, match_counts[team], ratings[team]) for team in ratings
        )

    def replay_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matches = (
            match for batch in batches for match in batch.itertuples(index=False)
        )
        pools = groupby(matches, lambda match: (match.league_id, match.pool))
        final_ratings = (
            row
            for (league_id, _), pool in pools
            for row in replay_pool(league_id, pool)
        )
        while rows := list(islice(final_ratings, _ROWS_PER_FRAME)):
            yield pd.DataFrame(
                rows, columns=["league_id", "team_id", "matches", "rating"]
            )

    return (
        wave.repartition("league_id", "pool")
        .sortWithinPartitions("league_id", "pool", *_MATCH_ORDER)
        .drop("wave", *_MATCH_ORDER)
        .mapInPandas(replay_partition, _RATINGS_SCHEMA)
    )
