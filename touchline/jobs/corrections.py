"""Apply the provider's corrections to stored tables incrementally, without a full rebuild."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    explode,
    expr,
    lit,
    struct,
    unix_date,
    when,
)

from touchline.functions.gaps import drop_incomplete_rows
from touchline.operators.unions import union_all
from touchline.plans.changes import is_upsert, with_live_flag
from touchline.plans.curated import build_matches, with_curated_match_columns
from touchline.plans.matches import SCORELINE_COLUMNS, match_facts, explode_sides
from touchline.schemas import CURATED_SCHEMAS
from touchline.scratch import ScratchTable
from touchline.sources.keyed_table import KeyedTable

_ROSTER_COLUMNS = CURATED_SCHEMAS["rosters"].names
_LINEUP_COLUMNS = ("season", *SCORELINE_COLUMNS, "home_starters", "away_starters")


class CuratedMatches:
    """Incrementally updated curated matches table in ``folder``, with one row per match.

    Each row is versioned by its change ID, and deleted matches leave a tombstone. This prevents a
    late or replayed change from overwriting a newer one.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = KeyedTable(spark, folder, ["match_id"], version=["change_id"])

    def initialise(self, raw_matches: DataFrame) -> None:
        """Write the initial snapshot of matches, unless the table already exists."""
        defaults = {"change_id": lit(None).cast("long"), "is_live": lit(True)}
        self._table.initialise(
            build_matches(raw_matches).distinct().withColumns(defaults)
        )

    def merge(self, changes: DataFrame) -> None:
        """Apply a batch of changes, treating upserts with missing values as deletes.

        The stored table is not read. An unparseable date in any upsert fails the whole batch.
        """
        flagged = with_live_flag(changes).withColumn(
            "date", when(is_upsert(), col("date"))
        )
        columns = *CURATED_SCHEMAS["matches"].names, "change_id", "is_live"
        self._table.upsert(with_curated_match_columns(flagged).select(*columns))

    def read(self) -> DataFrame:
        """Return the current matches, excluding tombstones."""
        return (
            self._table.read().where("is_live").select(CURATED_SCHEMAS["matches"].names)
        )


def batch_by_arrival(changes: DataFrame, max_batches: int) -> Iterator[DataFrame]:
    """Split changes by arrival date into up to ``max_batches`` ordered batches of similar size."""
    if max_batches < 1:
        raise ValueError("There must be at least one batch.")
    arrival_day = unix_date(col("received_at").cast("date"))
    quantiles = [(index + 1) / max_batches for index in range(max_batches)]
    cutoff_days = changes.select(arrival_day.alias("day")).approxQuantile(
        "day", quantiles, 0.01
    )
    remaining = changes
    for cutoff_day in sorted(set(cutoff_days))[:-1]:
        yield remaining.where(arrival_day <= cutoff_day)
        remaining = changes.where(arrival_day > cutoff_day)
    yield remaining


def merge_match_changes(
    raw_matches: DataFrame, changes: DataFrame, output_dir: str, max_batches: int = 3
) -> DataFrame:
    """Merge a backlog of changes into the stored ``matches`` table and read back the result."""
    table = CuratedMatches(raw_matches.sparkSession, f"{output_dir}/matches")
    table.initialise(raw_matches)
    for batch in batch_by_arrival(changes, max_batches):
        table.merge(batch)
    return table.read()


class StoredRosters:
    """Incrementally updated rosters stored in ``folder``.

    Each roster row tracks a start count, and a separate table holds each match's current lineups.
    A batch increments the counts for its lineups and decrements them for the lineups it replaces,
    reading only the files that contain the affected matches and teams.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._rosters = KeyedTable(
            spark, f"{folder}/rosters", _ROSTER_COLUMNS, ranged_by="team_id"
        )
        self._matches = KeyedTable(
            spark,
            f"{folder}/lineups",
            ["match_id"],
            version=["change_id"],
            ranged_by="match_id",
        )

    def initialise(self, raw_matches: DataFrame) -> None:
        """Write the initial lineup and roster snapshots, unless they already exist."""
        lineups = struct(*_LINEUP_COLUMNS)
        self._matches.initialise(
            match_facts(drop_incomplete_rows(raw_matches))
            .select("match_id", *_LINEUP_COLUMNS)
            .distinct()
            .select(
                "match_id",
                lit(None).cast("long").alias("change_id"),
                lineups.alias("lineups"),
                when(lit(False), lineups).alias("earlier"),
            )
        )
        starts = _start_count_deltas(self._matches.read(), "lineups", 1)
        self._rosters.initialise(
            _sum_starts(starts.withColumn("is_original", lit(True)))
        )

    def merge(self, changes: DataFrame) -> None:
        """Apply a batch of changes, ignoring any that were already applied or superseded."""
        self._catch_up()
        lineups = when(col("is_live"), struct(*_LINEUP_COLUMNS)).alias("lineups")
        incoming = match_facts(with_live_flag(changes)).select(
            "match_id", "change_id", lineups
        )
        with self._matches.newer_rows(incoming) as updates:
            self._matches.commit(updates.withColumn("earlier", col("replaced.lineups")))
        self._catch_up()

    def read(self) -> DataFrame:
        """Return the current rosters."""
        return self._rosters.read().where("starts > 0").select(_ROSTER_COLUMNS)

    def differences(self) -> DataFrame:
        """Return the roster rows ``added`` or ``removed`` relative to the initial snapshot."""
        change = when(col("is_original"), "removed").otherwise("added").alias("change")
        return (
            self._rosters.read()
            .where("NOT is_original OR starts = 0")
            .select(*_ROSTER_COLUMNS, change)
        )

    def _catch_up(self) -> None:
        """Propagate the latest lineup commit to the rosters, unless it was already applied."""
        commit_number = self._matches.last_commit()
        if self._rosters.is_repeat(commit_number):
            return
        changed = self._matches.committed_rows(commit_number)
        deltas = union_all(
            _start_count_deltas(changed, "lineups", 1),
            _start_count_deltas(changed, "earlier", -1),
        )
        with ScratchTable(_sum_starts(deltas).where("starts != 0")) as net_deltas:
            updated = _sum_starts(
                union_all(net_deltas, self._rosters.lookup(net_deltas))
            )
            self._rosters.commit(
                updated, expr("starts = 0 AND NOT is_original"), commit_number
            )


def refresh_rosters(
    raw_matches: DataFrame, changes: DataFrame, output_dir: str
) -> DataFrame:
    """Merge ``changes`` into the stored rosters and return the diff from the initial snapshot."""
    rosters = StoredRosters(raw_matches.sparkSession, output_dir)
    rosters.initialise(raw_matches)
    rosters.merge(changes)
    return rosters.differences()


def _start_count_deltas(
    matches: DataFrame, lineups_column: str, sign: int
) -> DataFrame:
    return explode_sides(matches.select(f"{lineups_column}.*")).select(
        explode("starters").alias("player_id"),
        "team_id",
        "season",
        lit(sign).alias("starts"),
        lit(False).alias("is_original"),
    )


def _sum_starts(starts: DataFrame) -> DataFrame:
    return starts.groupBy(*_ROSTER_COLUMNS).agg(
        F.sum("starts").alias("starts"), bool_or("is_original").alias("is_original")
    )
