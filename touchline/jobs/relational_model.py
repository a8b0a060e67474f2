"""Publish the relational model: six tables with unique primary keys and referential integrity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from touchline.operators.profile import count_rows_by_table
from touchline.operators.skew import skew_join
from touchline.operators.tasks import repartition_by_row_count
from touchline.operators.unions import union_with_label
from touchline.plans import careers, curated
from touchline.plans.matches import count_lineup_slots, explode_sides
from touchline.scratch import materialize, scratch_scope
from touchline.sources.tables import Tables, write_table

PRIMARY_KEYS = {
    "countries": ["country_id"],
    "leagues": ["league_id"],
    "teams": ["team_id"],
    "players": ["player_id"],
    "matches": ["match_id"],
    "rosters": ["player_id", "team_id", "season"],
}

# The parent table of each foreign key column. Parents precede their children in ``PRIMARY_KEYS``.
FOREIGN_KEYS = {
    "leagues": {"country_id": "countries"},
    "teams": {"league_id": "leagues"},
    "players": {"team_id": "teams"},
    "matches": {
        "league_id": "leagues",
        "home_team_id": "teams",
        "away_team_id": "teams",
    },
    "rosters": {"player_id": "players", "team_id": "teams"},
}

# When unmatched, these foreign keys are set to null and the row is kept rather than quarantined.
NULLABLE_FOREIGN_KEYS = {("players", "team_id")}


def publish_model(raw: Tables, output_dir: str) -> DataFrame:
    """Overwrite the six tables and ``quarantine``; count kept, duplicate and orphan rows per table.

    Foreign keys are checked against the parent tables as written, so rejections cascade. The
    outputs are read back, and the job fails if they violate a primary or foreign key constraint.
    """
    published, rejected = {}, {}
    with scratch_scope():
        for name, candidates in _candidates(raw).items():
            flagged = materialize(_flag_orphans(name, candidates, published))
            valid_rows = flagged.where(isnull("reason")).drop("reason")
            published[name] = write_table(valid_rows, output_dir, name)
            row_json = to_json(struct(*valid_rows.columns)).alias("row")
            rejected[name] = flagged.where(isnotnull("reason")).select(
                "reason", row_json
            )
        quarantine = write_table(
            union_with_label(rejected, "table_name"), output_dir, "quarantine"
        )
    validate_key_constraints(published)

    rejected_counts = (
        quarantine.groupBy("table_name")
        .pivot("reason", ["duplicate", "orphan"])
        .count()
    )
    return (
        count_rows_by_table(published)
        .join(rejected_counts, "table_name", "left")
        .fillna(0)
        .toDF("table_name", "kept", "duplicates", "orphans")
    )


def validate_key_constraints(tables: Tables) -> None:
    """Raise a ``ValueError`` listing all violated primary and foreign key constraints, if any."""
    violations = {}
    for name, primary_key in PRIMARY_KEYS.items():
        keys = repartition_by_row_count(
            tables[name].select(primary_key), tables[name].count(), *primary_key
        )
        violations[f"{name} has a repeated key"] = (
            keys.groupBy(*primary_key).count().where("count > 1")
        )
    for name, foreign_keys in FOREIGN_KEYS.items():
        for column, parent in foreign_keys.items():
            child_keys = tables[name].select(column).dropna().distinct()
            parent_keys = tables[parent].select(PRIMARY_KEYS[parent]).toDF(column)
            violations[f"{name}.{column} is not in {parent}"] = child_keys.join(
                parent_keys, column, "left_anti"
            )
    failures = union_with_label(
        {message: rows.select() for message, rows in violations.items()}, "fault"
    ).distinct()
    if messages := sorted(row.fault for row in failures.collect()):
        raise ValueError("; ".join(messages))


def _candidates(raw: Tables) -> dict[str, DataFrame]:
    """Build each table's distinct rows. ``reason`` flags those rejected for a duplicate key."""
    raw_matches = materialize(curated.clean_matches(raw["raw_matches"]))
    matches = curated.build_matches(raw_matches)
    null_reason = lit(None).cast("string")

    leagues = curated.build_leagues(raw["raw_leagues"]).distinct()
    canonical_names = leagues.groupBy("league_id").agg(
        F.min("league_name").alias("chosen")
    )
    leagues = skew_join(leagues, canonical_names, ["league_id"], "inner").select(
        "league_id",
        "league_name",
        col("league_id").alias("country_id"),
        when(col("league_name") != col("chosen"), "duplicate").alias("reason"),
    )

    latest_league_id = F.max(struct("played_at", "match_id", "league_id"))[
        "league_id"
    ].alias("chosen")
    teams = curated.build_teams(matches, raw["raw_teams"])
    teams = teams.join(
        explode_sides(matches).groupBy("team_id").agg(latest_league_id), "team_id"
    ).select(
        "team_id",
        "team_name",
        "league_id",
        when(col("league_id") != col("chosen"), "duplicate").alias("reason"),
    )

    countries = (
        raw["raw_countries"].select("id", "name").toDF("country_id", "country_name")
    )
    players = careers.current_teams(
        raw_matches, curated.build_players(raw["raw_players"])
    )
    roles = careers.roster_roles(
        curated.build_appearances(raw_matches), count_lineup_slots(raw_matches)
    )
    rosters = roles.select(*PRIMARY_KEYS["rosters"], col("slot").alias("role"))
    return {
        "countries": countries.distinct().withColumn("reason", null_reason),
        "leagues": leagues,
        "teams": teams,
        "players": players.drop("last_start_at").withColumn("reason", null_reason),
        "matches": matches.distinct().withColumn("reason", null_reason),
        "rosters": rosters.withColumn("reason", null_reason),
    }


def _flag_orphans(
    table_name: str, candidates: DataFrame, published: Tables
) -> DataFrame:
    rows = candidates
    for column, parent in FOREIGN_KEYS.get(table_name, {}).items():
        parent_keys = (
            published[parent]
            .select(*PRIMARY_KEYS[parent], lit(True))
            .toDF(column, "is_known")
        )
        rows = skew_join(rows, parent_keys, [column], "left")
        if (table_name, column) in NULLABLE_FOREIGN_KEYS:
            rows = rows.withColumn(column, when(col("is_known"), col(column)))
        else:
            orphan_reason = when(isnull("is_known"), "orphan")
            rows = rows.withColumn("reason", coalesce("reason", orphan_reason))
        rows = rows.select(candidates.columns)
    return rows
