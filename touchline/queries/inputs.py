"""Helpers for loading the input tables shared by most queries."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from touchline.plans.curated import curated_tables
from touchline.sources.tables import Tables, read_raw_parquet, read_table
from touchline.study import DEFAULT_STUDY_CONFIG


def raw_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the provider's raw match records."""
    return read_table(spark, data_dir, "raw_matches")


def read_raw_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the provider's raw player rating snapshots."""
    return read_table(spark, data_dir, "raw_player_attributes")


def build_curated_tables(
    spark: SparkSession,
    data_dir: str,
    league_id: int = DEFAULT_STUDY_CONFIG.league_id,
    reused: Collection[str] = (),
) -> Tables:
    """Build the curated tables as lazy DataFrames over the raw tables."""
    return curated_tables(read_raw_parquet(spark, data_dir), league_id, reused)
