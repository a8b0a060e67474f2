"""Goal analyses based on each match's goal XML.

These include incomplete matches and count each match once. Truncated or otherwise malformed XML
yields no goals and does not raise an error.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    inline,
    isnotnull,
    posexplode,
    rank,
    size,
    struct,
    transform,
    when,
)

from touchline.functions.gaps import drop_incomplete_rows
from touchline.functions.parsing import INTEGER_PATTERN
from touchline.operators.xml_documents import count_paths, read_records
from touchline.plans.matches import SCORELINE_COLUMNS, has_distinct_teams, match_facts

# Source XML element names: the root, a goal record, and its team, scorer, minute and type fields.
_ROOT, _GOAL = "goal", "value"
_GOAL_FIELDS = ("team", "player1", "elapsed", "goal_type")
OWN_GOAL = "o"


def _parse_unsigned_int(text: Column) -> Column:
    return when(text.rlike(r"\A\d{1,18}\z"), text.try_cast("bigint"))


def _cast_goal_fields(goal: Column) -> Column:
    team, scorer, minute, goal_type = (goal[name] for name in _GOAL_FIELDS)
    return struct(
        _parse_unsigned_int(team).alias("team_id"),
        _parse_unsigned_int(scorer).alias("player_id"),
        _parse_unsigned_int(minute).alias("minute"),
        goal_type.alias("goal_type"),
    )


def select_goal_xml(raw_matches: DataFrame, *required_columns: str) -> DataFrame:
    """Select ``match_id``, ``required_columns`` and ``goal``, dropping rows missing any of them."""
    return drop_incomplete_rows(
        match_facts(raw_matches).select("match_id", *required_columns, "goal")
    )


def _credited_team(goal: Column) -> Column:
    """Parse the goal's team id, allowing any bigint as it is only compared to the match's teams."""
    return when(goal["team"].rlike(INTEGER_PATTERN), goal["team"].try_cast("bigint"))


def _parse_goal_events(
    goal_xml: DataFrame, parse_goal: Callable[[Column], Column] = _cast_goal_fields
) -> DataFrame:
    """Replace ``goal`` with an ``events`` array (null if malformed) and deduplicate the matches.

    Parsing runs before deduplication so the XML, which is most of the data, is never shuffled.
    """
    parsed = read_records(goal_xml, "goal", _ROOT, _GOAL, _GOAL_FIELDS)
    return (
        parsed.withColumn("events", transform("goal", parse_goal))
        .drop("goal")
        .distinct()
    )


def goal_events(raw_matches: DataFrame, *required_columns: str) -> DataFrame:
    """Return one row per goal, numbered in document order, with its match's ``required_columns``."""
    return (
        _parse_goal_events(select_goal_xml(raw_matches, *required_columns))
        .select("*", posexplode("events").alias("index", "event"))
        .withColumn("goal_no", (col("index") + 1).cast("long"))
        .select("match_id", *required_columns, "goal_no", "event.*")
    )


def player_goals(events: DataFrame) -> DataFrame:
    """Count each scorer's total goals in ``goal_events``, and how many of those were own goals."""
    return (
        events.where(isnotnull("player_id"))
        .groupBy("player_id")
        .agg(
            count("*").alias("goals"),
            count_if(col("goal_type") == OWN_GOAL).alias("own_goals"),
        )
    )


def top_scorers(
    raw_matches: DataFrame, raw_players: DataFrame, max_rank: int = 3
) -> DataFrame:
    """Return the top scorers per league and season, including ties and excluding own goals."""
    goal_counts = (
        goal_events(raw_matches, "league_id", "season")
        .where(isnotnull("player_id") & ~col("goal_type").eqNullSafe(OWN_GOAL))
        .groupBy("league_id", "season", "player_id")
        .agg(count("*").alias("goals"))
    )
    player_names = raw_players.select(
        col("player_api_id").alias("player_id"), "player_name"
    )
    # Spark applies the rank limit within each partition before shuffling by league and season.
    scorer_rank = rank().over(
        Window.partitionBy("league_id", "season").orderBy(desc("goals"))
    )
    return (
        goal_counts.withColumn("scorer_rank", scorer_rank)
        .where(col("scorer_rank") <= max_rank)
        .withColumn("scorer_rank", col("scorer_rank").cast("long"))
        .join(player_names, "player_id", "left")
        .select(
            "league_id", "season", "player_id", "player_name", "goals", "scorer_rank"
        )
    )


def goal_score_mismatches(raw_matches: DataFrame) -> DataFrame:
    """Find matches whose XML is ``malformed`` or disagrees with the score (``count_differs``)."""
    is_well_formed = isnotnull("events")

    def count_team_goals(team_column: str) -> Column:
        goals = F.filter("events", lambda team_id: team_id == col(team_column))
        return when(is_well_formed, size(goals).cast("long"))

    count_columns = ["xml_home_goals", "xml_away_goals", "xml_other_goals"]
    xml_home, xml_away, xml_other = map(col, count_columns)
    is_mismatch = (
        (xml_home != col("home_goals"))
        | (xml_away != col("away_goals"))
        | (xml_other > 0)
    )
    return (
        _parse_goal_events(
            select_goal_xml(raw_matches, *SCORELINE_COLUMNS).where(
                has_distinct_teams()
            ),
            _credited_team,
        )
        .withColumn("xml_home_goals", count_team_goals("home_team_id"))
        .withColumn("xml_away_goals", count_team_goals("away_team_id"))
        .withColumn("xml_other_goals", size("events") - xml_home - xml_away)
        .withColumn(
            "problem",
            when(~is_well_formed, "malformed").when(is_mismatch, "count_differs"),
        )
        .where(isnotnull("problem"))
        .select("match_id", "problem", "home_goals", "away_goals", *count_columns)
    )


def goal_xml_paths(raw_matches: DataFrame) -> DataFrame:
    """Count occurrences of each element path in the goal XML, without assuming a schema."""
    return (
        count_paths(select_goal_xml(raw_matches), "goal")
        .distinct()
        .select(inline("goal"))
        .groupBy("path")
        .agg(
            F.sum("elements").alias("elements"),
            count("*").alias("matches"),
            F.max("elements").alias("max_per_match"),
        )
    )
