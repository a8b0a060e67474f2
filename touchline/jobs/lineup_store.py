"""Store home line-ups so that they can be looked up by team without a full table scan.

Partitioning by team would create millions of small files. Instead, teams are hashed into a fixed
number of buckets and sorted within them, so a lookup reads one partition and skips to the team's
row groups.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from touchline.plans.lineups import home_lineups
from touchline.schemas import HOME_SLOTS
from touchline.sources.tables import get_parquet_path

BUCKETS = 32

_TABLE_NAME = "home_lineups"
_TEAM_COLUMN = "home_team_api_id"
_COLUMNS = [*HOME_SLOTS, _TEAM_COLUMN]
_SCHEMA = ", ".join(f"{name} bigint" for name in [*_COLUMNS, "bucket"])


def _bucket(team_id: Column) -> Column:
    return pmod(xxhash64(team_id.cast("long")), lit(BUCKETS))


def store_lineups(raw_matches: DataFrame, season: str, store_dir: str) -> None:
    """Overwrite ``home_lineups`` in ``store_dir`` with all teams' home line-ups for ``season``."""
    lineups = (
        home_lineups(raw_matches, season)
        .select(*_COLUMNS, _bucket(col(_TEAM_COLUMN)).alias("bucket"))
        # Unlike a repartition, a rebalance spreads a large bucket over several tasks.
        .hint("rebalance", "bucket")
        .sortWithinPartitions("bucket", _TEAM_COLUMN)
    )
    writer = lineups.write.option("partitionOverwriteMode", "static")
    writer.parquet(
        get_parquet_path(store_dir, _TABLE_NAME), mode="overwrite", partitionBy="bucket"
    )


def fetch_lineups(spark: SparkSession, store_dir: str, team_id: int) -> DataFrame:
    """Return a team's stored line-ups, or an empty DataFrame if it has none."""
    lineups = spark.read.schema(_SCHEMA).parquet(
        get_parquet_path(store_dir, _TABLE_NAME)
    )
    team_filter = (col("bucket") == _bucket(lit(team_id))) & (
        col(_TEAM_COLUMN) == team_id
    )
    return lineups.where(team_filter).select(_COLUMNS)
