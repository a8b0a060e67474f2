"""Data profiling queries over all rows of the raw tables, before any cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from touchline.functions.parsing import parse_timestamp_strict
from touchline.operators import profile
from touchline.plans import quality
from touchline.queries.inputs import read_raw_attributes, raw_matches
from touchline.queries.sql_views import RATING_NULL_COUNT
from touchline.schemas import RAW_SCHEMAS
from touchline.sources.tables import read_raw_parquet


def _build_null_counts_sql(table: str, group: str = "") -> str:
    column_structs = []
    for field in RAW_SCHEMAS[table]:
        data_type = field.dataType.simpleString()
        not_nan_predicate = (
            f"NOT isnan({field.name})" if data_type == "double" else "true"
        )
        column_structs.append(
            f"{{column_name: '{field.name}', data_type: '{data_type}', "
            f"null_count: count(*) - count({field.name}) FILTER ({not_nan_predicate})}}"
        )
    return f"""
        SELECT * EXCLUDE (gaps), unnest(gaps, recursive := true) FROM (
            SELECT '{table}' AS table_name, count(*) AS row_count, [{", ".join(column_structs)}] AS gaps,
                {group or "NULL"} AS label
            FROM {table} GROUP BY ({group}))
    """


def _build_null_rates_sql(table: str, group: str, name: str) -> str:
    return f"""
        SELECT label AS {name}, column_name, row_count, null_count,
            null_count / row_count AS null_share
        FROM ({_build_null_counts_sql(table, group)})
    """


RAW_COLUMN_GAPS = " UNION ALL ".join(
    _build_null_counts_sql(table) for table in RAW_SCHEMAS
)


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and non-null count of every column in the six raw tables."""
    return quality.table_profile(read_raw_parquet(spark, data_dir))


TABLE_PROFILE_SQL = f"""
    SELECT table_name, column_name, data_type, row_count - null_count AS non_null_count, row_count
    FROM ({RAW_COLUMN_GAPS})
"""


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in every column of the six raw tables."""
    column_null_counts = profile.count_nulls_by_table(read_raw_parquet(spark, data_dir))
    return column_null_counts.select("table_name", "column_name", "null_count")


NULL_COUNTS_SQL = f"SELECT table_name, column_name, null_count FROM ({RAW_COLUMN_GAPS})"


def audit_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in the ID columns of four raw tables before they are used as keys."""
    return quality.key_null_audit(read_raw_parquet(spark, data_dir))


KEY_NULL_AUDIT_SQL = f"""
    SELECT table_name, column_name, null_count FROM ({RAW_COLUMN_GAPS})
    WHERE column_name IN ('player_api_id', 'team_api_id', 'country_id')
"""


def null_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the rating columns by ascending null count, for plotting as a bar chart."""
    return profile.rank_columns_by_nulls(read_raw_attributes(spark, data_dir))


NULL_RANKING_SQL = f"""
    SELECT column_name, null_count, row_number() OVER (ORDER BY null_count, column_name) AS position
    FROM ({_build_null_counts_sql("raw_player_attributes")})
"""


def profile_match_nulls_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null rate of each match column per season."""
    return profile.compute_null_ratios(
        raw_matches(spark, data_dir), {"season": col("season")}
    )


MATCH_GAPS_BY_SEASON_SQL = _build_null_rates_sql("raw_matches", "season", "season")


def profile_rating_nulls_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null rate of each rating column per year to identify usable scores."""
    year = F.year(parse_timestamp_strict(col("date"))).cast("long")
    return profile.compute_null_ratios(
        read_raw_attributes(spark, data_dir), {"year": year}
    )


RATING_GAPS_BY_YEAR_SQL = _build_null_rates_sql(
    "raw_player_attributes", "year(date::TIMESTAMP)", "year"
)


def date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest rating timestamps."""
    return profile.get_time_range(
        read_raw_attributes(spark, data_dir), parse_timestamp_strict(col("date"))
    )


DATE_COVERAGE_SQL = """
    SELECT min(date::TIMESTAMP) AS first_at, max(date::TIMESTAMP) AS last_at
    FROM raw_player_attributes
"""


def nulls_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing rating values per calendar year."""
    yearly_null_counts = profile.count_nulls_by_year(
        read_raw_attributes(spark, data_dir), parse_timestamp_strict(col("date"))
    )
    return yearly_null_counts.select("year", "null_count")


NULLS_BY_YEAR_SQL = f"""
    SELECT year(date::TIMESTAMP) AS year, sum({RATING_NULL_COUNT})::BIGINT AS null_count
    FROM raw_player_attributes WHERE date IS NOT NULL GROUP BY ALL
"""


def cleanest_period(spark: SparkSession, data_dir: str, years: int = 4) -> DataFrame:
    """Find the window of consecutive years with the fewest missing rating values."""
    return profile.cleanest_period(nulls_by_year(spark, data_dir), years)


CLEANEST_PERIOD_SQL = f"""
    SELECT year AS first_year, year + 3 AS last_year,
        (sum(null_count) OVER run)::BIGINT AS null_count
    FROM ({NULLS_BY_YEAR_SQL})
    WINDOW run AS (ORDER BY year RANGE BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY count(*) OVER run = 4 ORDER BY 3, 1 DESC LIMIT 1
"""
