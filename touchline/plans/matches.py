"""Shared transformations of the raw matches, used by the downstream analyses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, col, concat, explode, isnotnull, when

from touchline.functions.football import starter_ids
from touchline.functions.gaps import drop_incomplete_rows
from touchline.functions.parsing import try_parse_timestamp
from touchline.schemas import AWAY_SLOTS, HOME_SLOTS

# Maps source column names to curated column names.
_COLUMN_RENAMES = {
    "match_api_id": "match_id",
    "home_team_api_id": "home_team_id",
    "away_team_api_id": "away_team_id",
    "home_team_goal": "home_goals",
    "away_team_goal": "away_goals",
}

SCORELINE_COLUMNS = ("home_team_id", "away_team_id", "home_goals", "away_goals")


def match_facts(raw_matches: DataFrame) -> DataFrame:
    """Rename the source columns and add ``home_starters``, ``away_starters`` and ``played_at``.

    No rows are dropped; ``played_at`` is null where the date is missing or unparseable.
    """
    return raw_matches.withColumnsRenamed(_COLUMN_RENAMES).withColumns(
        {
            "played_at": try_parse_timestamp(col("date")),
            "home_starters": starter_ids(HOME_SLOTS),
            "away_starters": starter_ids(AWAY_SLOTS),
        }
    )


def has_distinct_teams() -> Column:
    """Return a predicate that is true when the home and away teams differ."""
    return col("home_team_id") != col("away_team_id")


def scored_matches(raw_matches: DataFrame, *required_columns: str) -> DataFrame:
    """Return deduplicated matches with two different teams, both scores and ``required_columns``.

    Missing values in other columns, such as the lineups, are ignored.
    """
    matches = match_facts(raw_matches).select(
        "match_id", *SCORELINE_COLUMNS, *required_columns
    )
    return drop_incomplete_rows(matches).where(has_distinct_teams()).distinct()


def explode_sides(matches: DataFrame) -> DataFrame:
    """Explode each match into two rows with ``is_home, team_id, opponent_id, goals, conceded, won``.

    Also adds ``starters`` if the input has lineup columns. Aggregating these rows takes one scan,
    whereas separate home and away aggregations would take two scans and a join.
    """

    def build_side_struct(side: str, opponent: str) -> str:
        fields = {
            "is_home": side == "home",
            "team_id": f"{side}_team_id",
            "opponent_id": f"{opponent}_team_id",
            "goals": f"{side}_goals",
            "conceded": f"{opponent}_goals",
            "won": f"{side}_goals > {opponent}_goals",
        }
        if f"{side}_starters" in matches.columns:
            fields["starters"] = f"{side}_starters"
        return (
            "struct("
            + ", ".join(f"{value} AS {name}" for name, value in fields.items())
            + ")"
        )

    return matches.selectExpr(
        "*",
        f"inline(array({build_side_struct('home', 'away')}, {build_side_struct('away', 'home')}))",
    )


def complete_sides(raw_matches: DataFrame) -> DataFrame:
    """Apply ``explode_sides`` to matches with no missing values. Duplicate rows are kept."""
    return explode_sides(match_facts(drop_incomplete_rows(raw_matches)))


def dated_sides(raw_matches: DataFrame) -> DataFrame:
    """Return the ``complete_sides`` rows that have a parseable date."""
    return complete_sides(raw_matches).where(isnotnull("played_at"))


def side_lineups(match_sides: DataFrame, *extra_columns: str) -> DataFrame:
    """Select and deduplicate ``match_id, is_home, starters`` and ``extra_columns`` for each side.

    Deduplicating before the starters are exploded keeps the shuffle small.
    """
    return match_sides.select(
        "match_id", "is_home", *extra_columns, "starters"
    ).distinct()


def team_lineups(match_sides: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``match_id, team_id, starters`` and ``extra_columns`` per team in each match record.

    If a record has the same home and away team, its two lineups are concatenated into one.
    """
    all_starters = concat("home_starters", "away_starters")
    starters = when(has_distinct_teams(), col("starters")).otherwise(all_starters)
    team_sides = match_sides.where(has_distinct_teams() | col("is_home"))
    return team_sides.select(
        "match_id", "team_id", *extra_columns, starters.alias("starters")
    )


def explode_starters(lineups: DataFrame) -> DataFrame:
    """Explode each lineup into one row per distinct ``player_id``."""
    return lineups.withColumn("player_id", explode(array_distinct("starters"))).drop(
        "starters"
    )


def count_lineup_slots(raw_matches: DataFrame) -> int:
    """Count the lineup slots in all raw rows, an upper bound on the exploded starter row count."""
    return raw_matches.count() * (len(HOME_SLOTS) + len(AWAY_SLOTS))


def filter_by_seasons(df: DataFrame, seasons: Sequence[str]) -> DataFrame:
    """Keep rows whose ``season`` exactly matches one of ``seasons``."""
    return df.where(col("season").isin(list(seasons)))
