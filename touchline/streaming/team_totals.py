"""Incrementally maintain team totals from the stream of match corrections.

A correction must retract the previous version's contribution, which a streaming aggregation cannot
do. The current version of each match is therefore stored alongside the totals, and each batch adds
the new versions and subtracts those they replace. A batch reads only the files that contain its
matches and teams.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from touchline.functions.gaps import drop_incomplete_rows
from touchline.plans.changes import is_upsert, filter_supported_changes
from touchline.plans.matches import (
    SCORELINE_COLUMNS,
    has_distinct_teams,
    match_facts,
    scored_matches,
    explode_sides,
)
from touchline.scratch import ScratchTable
from touchline.sources.keyed_table import KeyedTable
from touchline.streaming.runner import run_stream

_KEY_COLUMNS = ["league_id", "season", "team_id"]
_METRIC_COLUMNS = ("played", "wins", "goals")
_MATCH_DETAIL_COLUMNS = ("league_id", "season", *SCORELINE_COLUMNS)


def keep_team_totals(
    raw_matches: DataFrame,
    changes: DataFrame,
    output_dir: str,
    interval: str | None = None,
    keep_commits: int | None = None,
) -> DataFrame:
    """Maintain matches played, wins and goals by league, season and team in ``<output_dir>/table``.

    Totals are seeded from ``raw_matches`` on the first run, then updated by the ``changes`` stream.
    """
    spark = changes.sparkSession
    open_table = partial(KeyedTable, spark, keep_commits=keep_commits)
    versions = open_table(
        f"{output_dir}/versions", ["match_id"], ["change_id"], ranged_by="match_id"
    )
    totals = open_table(f"{output_dir}/table", _KEY_COLUMNS, ranged_by="team_id")
    initial_matches = scored_matches(raw_matches, "league_id", "season")
    versions.initialise(initial_matches.withColumn("change_id", lit(None).cast("long")))
    totals.initialise(_sum_deltas(_compute_team_deltas(versions.read(), 1)))

    def apply_changes(batch_df: DataFrame, batch_id: int) -> None:
        # Read both tables as of the commit before this batch, so that it can be replayed after a
        # failure between its two commits.
        commit_number = batch_id + 1
        if totals.is_repeat(commit_number):
            return
        detail_columns = [
            when(is_upsert(), col(name)).alias(name) for name in _MATCH_DETAIL_COLUMNS
        ]
        incoming_df = match_facts(filter_supported_changes(batch_df)).select(
            "match_id", *detail_columns, "change_id"
        )
        with versions.newer_rows(incoming_df, batch_id) as newer_df, ScratchTable(
            newer_df
        ) as updates_df:
            versions.commit(updates_df.drop("replaced"), number=commit_number)
            deltas = _compute_team_deltas(updates_df, 1).unionByName(
                _compute_team_deltas(updates_df.select("replaced.*"), -1)
            )
            previous_totals = totals.lookup(deltas, batch_id)
            totals.commit(
                _sum_deltas(deltas.unionByName(previous_totals)),
                col("played") == 0,
                commit_number,
            )

    run_stream(
        spark, changes.writeStream.foreachBatch(apply_changes), output_dir, interval
    )
    return totals.read()


def _compute_team_deltas(matches: DataFrame, sign: int) -> DataFrame:
    """Return per-team deltas for the valid ``matches``. ``sign`` is 1 to add or -1 to retract."""
    valid_matches = drop_incomplete_rows(matches.select(*_MATCH_DETAIL_COLUMNS)).where(
        has_distinct_teams()
    )
    return explode_sides(valid_matches).select(
        *_KEY_COLUMNS,
        lit(sign).cast("long").alias("played"),
        (sign * col("won").cast("long")).alias("wins"),
        (sign * col("goals")).alias("goals"),
    )


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy(*_KEY_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in _METRIC_COLUMNS)
    )
