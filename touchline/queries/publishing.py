"""Published outputs, data profiling and schema analysis for the raw and curated tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.folders import new_scratch_path
from touchline.jobs import review
from touchline.jobs.curate import curate
from touchline.jobs.relational_model import publish_model
from touchline.operators.inclusions import column_overlaps
from touchline.plans import results
from touchline.queries import curation
from touchline.queries.inputs import build_curated_tables, raw_matches
from touchline.queries.sql_views import with_shared_views
from touchline.schemas import CURATED_SCHEMAS, RAW_SCHEMAS
from touchline.sources.csv_files import write_csv
from touchline.sources.tables import read_raw_parquet
from touchline.study import DEFAULT_STUDY_CONFIG


def match_calendar(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all reported matches to CSV, numbered by league, season and date with nulls last."""
    calendar = results.match_calendar(raw_matches(spark, data_dir)).orderBy("position")
    return write_csv(
        calendar, output_dir or new_scratch_path(spark, "calendar"), "calendar"
    )


MATCH_CALENDAR_SQL = """
    SELECT row_number() OVER (ORDER BY league_id, season, played_at, match_id) AS position, * FROM (
        SELECT DISTINCT match_api_id AS match_id, league_id, season,
            TRY_CAST(date AS TIMESTAMP) AS played_at,
            home_team_api_id AS home_team_id, away_team_api_id AS away_team_id
        FROM raw_matches)
"""


def build_relational_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write six tables with unique keys and valid foreign keys, and count kept and dropped rows."""
    return publish_model(
        read_raw_parquet(spark, data_dir),
        output_dir or new_scratch_path(spark, "model"),
    )


BUILD_RELATIONAL_MODEL_SQL = with_shared_views("""
    WITH league_ids AS (
        SELECT country_id AS id, count(DISTINCT name) AS n,
            country_id IN (SELECT id FROM raw_countries) AS ok
        FROM raw_leagues GROUP BY country_id
    ),
    team_ids AS (
        SELECT team_id AS id, count(DISTINCT league_id) AS n,
            last(league_id ORDER BY played_at, match_id)
                IN (SELECT id FROM league_ids WHERE ok) AS ok
        FROM clean_sides SEMI JOIN teams USING (team_id) GROUP BY team_id
    ),
    kept_teams AS (SELECT id FROM team_ids WHERE ok),
    judged AS (
        SELECT 'countries' AS table_name, 1 AS n, true AS ok FROM raw_countries
        UNION ALL SELECT 'leagues', n, ok FROM league_ids
        UNION ALL SELECT 'teams', n, ok FROM team_ids
        UNION ALL SELECT 'players', 1, true FROM players
        UNION ALL SELECT 'matches', 1, league_id IN (SELECT id FROM league_ids WHERE ok)
            AND home_team_id IN (FROM kept_teams) AND away_team_id IN (FROM kept_teams)
        FROM (SELECT DISTINCT * FROM matches)
        UNION ALL SELECT 'rosters', 1,
            team_id IN (FROM kept_teams) AND player_id IN (SELECT player_id FROM players)
        FROM rosters
    )
    SELECT table_name, count(*) FILTER (ok) AS kept, coalesce(sum(n - 1), 0)::BIGINT AS duplicates,
        count(*) FILTER (NOT ok) AS orphans
    FROM unnest(['countries', 'leagues', 'teams', 'players', 'matches', 'rosters']) AS t(table_name)
    LEFT JOIN judged USING (table_name) GROUP BY ALL
""")


def profile_curated_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    league_id: int = DEFAULT_STUDY_CONFIG.league_id,
) -> DataFrame:
    """Write the curated tables, then report each column's type, non-null and distinct counts."""
    output_path = output_dir or new_scratch_path(spark, "curated")
    curate(read_raw_parquet(spark, data_dir), output_path, league_id)
    return review.profile_curated(spark, output_path)


PROFILE_CURATED_TABLES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, '{field.name}' AS column_name,
        '{field.dataType.simpleString()}' AS data_type, count(*) AS row_count,
        count({field.name}) AS non_null_count, count(DISTINCT {field.name}) AS distinct_count
    FROM ({sql})"""
    for name, sql in curation.CURATED_TABLES_SQL.items()
    for field in CURATED_SCHEMAS[name]
)


def check_third_normal_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minimal functional dependencies in the curated tables and flag 3NF violations."""
    tables = build_curated_tables(spark, data_dir)
    table_names = ("teams", "leagues", "matches", "rosters", "players", "ratings")
    return review.review_normal_form(
        spark, {name: tables[name] for name in table_names}
    )


def discover_foreign_keys(
    spark: SparkSession, data_dir: str, least: float = 0.9
) -> DataFrame:
    """Find raw column pairs with overlapping values and flag foreign key candidates.

    A pair is a candidate if both coverage (the fraction of non-null source values found in the
    target) and uniqueness (distinct target values / rows) reach ``least``. Column names are ignored.
    """
    overlaps = column_overlaps(read_raw_parquet(spark, data_dir))
    return overlaps.withColumn(
        "is_candidate", F.least("coverage", "uniqueness") >= least
    )


_VALUE_SQL = {
    "string": "'text ' || {0}",
    "bigint": "{0}::VARCHAR",
    "double": "CASE WHEN abs({0}) < 1e30 AND {0} = trunc({0}) THEN {0}::HUGEINT::VARCHAR"
    " WHEN NOT isnan({0}) THEN {0}::VARCHAR END",
}
_CELLS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, '{field.name}' AS column_name, count(*) OVER () AS row_count,
        {_VALUE_SQL[field.dataType.simpleString()].format(field.name)} AS value
    FROM (SELECT DISTINCT * FROM {name})"""
    for name, schema in RAW_SCHEMAS.items()
    for field in schema
)
DISCOVER_FOREIGN_KEYS_SQL = f"""
    WITH counted AS (
        SELECT *, sum(cells) OVER own AS filled, count(*) OVER own / row_count AS uniqueness
        FROM (SELECT *, count(*) AS cells FROM ({_CELLS_SQL}) WHERE value IS NOT NULL GROUP BY ALL)
        WINDOW own AS (PARTITION BY table_name, column_name)
    )
    SELECT *, coverage >= 0.9 AND uniqueness >= 0.9 AS is_candidate FROM (
        SELECT a.table_name AS from_table, a.column_name AS from_column,
            b.table_name AS to_table, b.column_name AS to_column, count(*) AS shared_values,
            sum(a.cells) / max(a.filled) AS coverage, b.uniqueness
        FROM counted a JOIN counted b USING (value)
        WHERE a.table_name != b.table_name OR a.column_name != b.column_name
        GROUP BY ALL
    )
"""
