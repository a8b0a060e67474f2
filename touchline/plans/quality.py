"""Data quality checks on the raw tables: rows dropped by cleaning and issues it does not catch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
    zeroifnull,
)

from touchline.functions.football import starter_ids
from touchline.functions.gaps import drop_incomplete_rows, has_missing_value
from touchline.functions.periods import label_start_year, season_start_year
from touchline.operators.profile import (
    compare_key_sets,
    check_key_uniqueness,
    count_nulls_by_table,
)
from touchline.operators.unions import union_with_label
from touchline.plans.matches import complete_sides, match_facts, explode_sides
from touchline.schemas import LINEUP_SLOTS
from touchline.sources.tables import Tables

ID_COLUMNS = {
    "raw_player_attributes": "player_api_id",
    "raw_players": "player_api_id",
    "raw_teams": "team_api_id",
    "raw_leagues": "country_id",
}

CANDIDATE_KEYS = {
    "raw_teams": ["team_api_id", "team_fifa_api_id"],
    "raw_leagues": ["country_id"],
    "raw_players": ["player_api_id"],
    "raw_matches": ["match_api_id"],
    "raw_player_attributes": ["player_api_id,date"],
}

# Functional dependencies assumed by the draft data model: (determinant, per season, dependent).
DEPENDENCIES = {
    "team->league": ("team_id", False, "league_id"),
    "team,season->league": ("team_id", True, "league_id"),
    "player->team": ("player_id", False, "team_id"),
    "player,season->team": ("player_id", True, "team_id"),
}

DROP_REASONS = ("core", "lineup", "goal_xml")


def table_profile(tables: Tables) -> DataFrame:
    """Report the data type and non-null count of every column in ``tables``."""
    non_null_count = (col("row_count") - col("null_count")).alias("non_null_count")
    return count_nulls_by_table(tables).select(
        "table_name", "column_name", "data_type", non_null_count, "row_count"
    )


def key_null_audit(raw_tables: Tables) -> DataFrame:
    """Count the missing values in each of the ``ID_COLUMNS``."""
    id_tables = {
        name: raw_tables[name].select(column) for name, column in ID_COLUMNS.items()
    }
    return count_nulls_by_table(id_tables).select(
        "table_name", "column_name", "null_count"
    )


def candidate_key_check(raw_tables: Tables) -> DataFrame:
    """Check whether each of the ``CANDIDATE_KEYS`` uniquely identifies a row."""
    checks = {
        name: union_with_label(
            {
                key: check_key_uniqueness(raw_tables[name], key.split(","))
                for key in keys
            },
            "key_columns",
        )
        for name, keys in CANDIDATE_KEYS.items()
    }
    return union_with_label(checks, "table_name")


def join_key_check(curated: Tables) -> DataFrame:
    """Count the unmatched join keys on either side of each inner join between curated tables."""
    match_sides = explode_sides(curated["matches"])
    checks = {
        "players,ratings": compare_key_sets(
            curated["players"], curated["ratings"], ["player_id"]
        ),
        "players,rosters": compare_key_sets(
            curated["players"], curated["rosters"], ["player_id"]
        ),
        "teams,matches": compare_key_sets(curated["teams"], match_sides, ["team_id"]),
    }
    return union_with_label(checks, "tables")


def dropped_matches(raw_matches: DataFrame) -> DataFrame:
    """Return the incomplete rows, each labeled with the first of the ``DROP_REASONS`` that applies."""
    core_columns = [
        name for name in raw_matches.columns if name not in (*LINEUP_SLOTS, "goal")
    ]
    reason_exprs = [
        when(has_missing_value(raw_matches, columns), reason)
        for reason, columns in zip(DROP_REASONS, (core_columns, LINEUP_SLOTS, ["goal"]))
    ]
    return raw_matches.where(has_missing_value(raw_matches)).withColumn(
        "reason", coalesce(*reason_exprs)
    )


def cleaning_loss(raw_matches: DataFrame, dropped_rows: DataFrame) -> DataFrame:
    """Count total rows, ``dropped_matches`` by reason, and retained rows per league and season."""
    group_columns = ["league_id", "season"]
    reason = col("reason")
    row_count = count_if(reason.isNull())
    return (
        raw_matches.select(*group_columns)
        .unionByName(
            dropped_rows.select(*group_columns, "reason"), allowMissingColumns=True
        )
        .groupBy(*group_columns)
        .agg(
            row_count.alias("row_count"),
            *(count_if(reason == name).alias(f"lost_{name}") for name in DROP_REASONS),
            (row_count - count(reason)).alias("kept"),
        )
    )


def orphan_references(raw_tables: Tables) -> DataFrame:
    """Count the references to each id missing from its parent table, per foreign key (``link``)."""
    matches = raw_tables["raw_matches"]
    ratings = raw_tables["raw_player_attributes"]
    leagues = raw_tables["raw_leagues"]
    player_ids = raw_tables["raw_players"].select("player_api_id")
    orphans_by_link = {
        "match_league": _find_orphan_ids(
            matches.select("league_id"), leagues.select("country_id")
        ),
        "match_team": _find_orphan_ids(
            matches.select(explode(array("home_team_api_id", "away_team_api_id"))),
            raw_tables["raw_teams"].select("team_api_id"),
        ),
        "match_player": _find_orphan_ids(
            matches.select(explode(starter_ids(LINEUP_SLOTS))), player_ids
        ),
        "rating_player": _find_orphan_ids(ratings.select("player_api_id"), player_ids),
        "league_country": _find_orphan_ids(
            leagues.select("country_id"), raw_tables["raw_countries"].select("id")
        ),
    }
    return union_with_label(orphans_by_link, "link")


def _find_orphan_ids(foreign_keys: DataFrame, parent_keys: DataFrame) -> DataFrame:
    reference_counts = (
        foreign_keys.toDF("missing_id")
        .dropna()
        .groupBy("missing_id")
        .agg(count("*").alias("uses"))
    )
    return reference_counts.join(
        parent_keys.toDF("missing_id"), "missing_id", "left_anti"
    )


def match_rule_violations(raw_matches: DataFrame) -> DataFrame:
    """Return one row per match and violated ``rule``. Missing values are not violations."""
    matches = match_facts(raw_matches).withColumns(
        {
            "label_year": label_start_year(col("season")),
            "starters": array_compact(starter_ids(LINEUP_SLOTS)),
        }
    )
    violation_conditions = {
        "same_team": col("home_team_id") == col("away_team_id"),
        "repeated_starter": size(array_distinct("starters")) < size("starters"),
        "season_label": isnotnull("season") & isnull("label_year"),
        "date_outside_season": season_start_year(col("played_at")) != col("label_year"),
    }
    violated_rules = array(
        *(when(condition, rule) for rule, condition in violation_conditions.items())
    )
    row_violations = matches.select(
        "match_id", explode(violated_rules).alias("rule")
    ).dropna()
    double_bookings = _find_double_booked_matches(raw_matches).withColumn(
        "rule", lit("double_booked")
    )
    return row_violations.unionByName(double_bookings).distinct()


def _find_double_booked_matches(raw_matches: DataFrame) -> DataFrame:
    """Find matches where either team has another match on the same day.

    Anti-joining single-match days puts the match id in the join key, so busy days cause no skew.
    """
    match_date = col("played_at").cast("date").alias("day")
    team_matches = explode_sides(
        match_facts(raw_matches).drop("home_starters", "away_starters")
    )
    team_matches = drop_incomplete_rows(
        team_matches.select("team_id", match_date, "match_id")
    )
    single_match_days = (
        team_matches.groupBy("team_id", "day")
        .agg(
            F.min("match_id").alias("match_id"),
            F.max("match_id").alias("last_match_id"),
        )
        .where(col("match_id") == col("last_match_id"))
    )
    return (
        team_matches.distinct()
        .join(single_match_days, team_matches.columns, "left_anti")
        .select("match_id")
    )


def model_dependency_check(raw_matches: DataFrame) -> DataFrame:
    """Validate each of the ``DEPENDENCIES`` against the lineups of the complete matches."""

    def build_dependency_struct(name: str) -> Column:
        determinant, per_season, dependent = DEPENDENCIES[name]
        return struct(
            lit(name).alias("dependency"),
            col(determinant).alias("subject"),
            when(lit(per_season), col("season")).alias("season"),
            col(dependent).alias("value"),
        )

    distinct_counts = (
        complete_sides(raw_matches)
        .select(
            explode("starters").alias("player_id"), "team_id", "league_id", "season"
        )
        .distinct()
        .select(inline(array(*map(build_dependency_struct, DEPENDENCIES))))
        .groupBy("dependency", "subject", "season")
        .agg(count_distinct("value").alias("values"))
    )
    # Ensure every dependency has an output row, even when there are no complete matches.
    dependency_names = raw_matches.sparkSession.range(1).select(
        explode(lit(list(DEPENDENCIES))).alias("dependency")
    )
    violation_count = count_if(col("values") > 1)
    return (
        distinct_counts.unionByName(dependency_names, allowMissingColumns=True)
        .groupBy("dependency")
        .agg(
            count("values").alias("subjects"),
            violation_count.alias("violations"),
            zeroifnull(F.max("values")).alias("max_values"),
            (violation_count == 0).alias("holds"),
        )
    )
