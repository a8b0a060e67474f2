"""Incremental ingestion of the provider's CSV deliveries and match corrections."""

from pyspark.sql import DataFrame, SparkSession

from touchline.folders import new_scratch_path
from touchline.functions.parsing import COMMON_MISSING_MARKERS
from touchline.jobs import corrections, ingest
from touchline.jobs.untyped_load import load_without_schema
from touchline.queries.inputs import raw_matches
from touchline.queries.sql_views import (
    IS_COMPLETE_MATCH,
    MATCH_COLUMNS,
    with_shared_views,
    build_sides_sql,
)
from touchline.sources.deliveries import infer_types
from touchline.sources.tables import read_table


def ingest_csv_matches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest match CSV files regardless of column order and quarantine invalid records."""
    deliveries = read_table(spark, data_dir, "csv_drops")
    return ingest.ingest_matches(
        deliveries, output_dir or new_scratch_path(spark, "deliveries")
    )


def ingest_csv_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest rating CSV files and report each record's validation status."""
    deliveries = read_table(spark, data_dir, "csv_drops")
    return ingest.ingest_ratings(
        deliveries, output_dir or new_scratch_path(spark, "deliveries")
    )


def upsert_csv_players(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert curated players from CSV files, keeping the latest record for each player."""
    players, deliveries = (
        read_table(spark, data_dir, name) for name in ("raw_players", "csv_drops")
    )
    return ingest.upsert_players(
        players, deliveries, output_dir or new_scratch_path(spark, "deliveries")
    )


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types and count missing values in each CSV file to detect schema drift."""
    return infer_types(read_table(spark, data_dir, "csv_drops"))


def load_csv_without_schema(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    missing_markers: tuple[str, ...] = COMMON_MISSING_MARKERS,
) -> DataFrame:
    """Load the CSV files into one typed table per entity and return the stored cell values."""
    deliveries = read_table(spark, data_dir, "csv_drops")
    return load_without_schema(
        deliveries, output_dir or new_scratch_path(spark, "load"), missing_markers
    )


def merge_match_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge updates, late-arriving records and deletes, and return the stored curated matches."""
    return corrections.merge_match_changes(
        raw_matches(spark, data_dir),
        read_table(spark, data_dir, "match_changes"),
        output_dir or new_scratch_path(spark, "corrected"),
        batches,
    )


MERGE_MATCH_CHANGES_SQL = with_shared_views(
    f"SELECT {MATCH_COLUMNS} FROM corrected_matches WHERE {IS_COMPLETE_MATCH}"
)


def refresh_changed_rosters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored rosters after corrections and return the added and removed rows."""
    return corrections.refresh_rosters(
        raw_matches(spark, data_dir),
        read_table(spark, data_dir, "match_changes"),
        output_dir or new_scratch_path(spark, "corrected"),
    )


REFRESH_CHANGED_ROSTERS_SQL = with_shared_views(f"""
    WITH kept AS (FROM corrected_matches WHERE {IS_COMPLETE_MATCH}),
    rebuilt AS (SELECT unnest(starters) AS player_id, team_id, season FROM ({build_sides_sql("kept")}))
    SELECT *, 'added' AS change FROM (FROM rebuilt EXCEPT FROM rosters)
    UNION ALL
    SELECT *, 'removed' FROM (FROM rosters EXCEPT FROM rebuilt)
""")
