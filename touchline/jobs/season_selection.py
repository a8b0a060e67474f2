"""Profile nulls in the raw tables and select the most complete years to study."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, isnotnull, lit, year

from touchline.functions.parsing import parse_timestamp_strict
from touchline.operators.profile import (
    cleanest_period,
    count_nulls_by_column,
    count_nulls_by_table,
)
from touchline.operators.unions import union_with_label, union_all
from touchline.scratch import materialize
from touchline.sources.csv_exports import DEFAULT_FORMAT, ExportFormat
from touchline.sources.tables import Tables, read_raw_csv

_RATINGS_TABLE = "raw_player_attributes"


def select_seasons(raw: Tables, years: int) -> DataFrame:
    """Report null counts per column, plus the date range and yearly null counts of the ratings.

    Returns ``section, item, null_count``. The last section, ``chosen_period``, is the window of
    ``years`` consecutive years with the fewest nulls in the ratings.
    """
    # The ratings table is the largest, so scan it once and reuse the result for all sections.
    ratings = raw[_RATINGS_TABLE].withColumn(
        "date", parse_timestamp_strict(col("date"))
    )
    date_range_aggs = {"first_at": F.min("date"), "last_at": F.max("date")}
    rating_stats = materialize(
        count_nulls_by_column(ratings, {"year": year("date")}, **date_range_aggs)
    )
    # An empty ratings table has no year groups, so also list its columns from a zero-row copy.
    column_nulls = union_all(
        rating_stats.withColumn("table_name", lit(_RATINGS_TABLE)),
        count_nulls_by_table({**raw, _RATINGS_TABLE: ratings.limit(0)}),
    ).withColumn("item", concat_ws(".", "table_name", "column_name"))
    total_nulls = F.sum("null_count").alias("null_count")
    yearly_nulls = (
        rating_stats.where(isnotnull("year")).groupBy("year").agg(total_nulls)
    )
    period = concat_ws("-", "first_year", "last_year")
    sections = {
        "column": column_nulls.groupBy("item").agg(total_nulls),
        "first_date": rating_stats.select(
            F.min("first_at").cast("string").alias("item")
        ),
        "last_date": rating_stats.select(F.max("last_at").cast("string").alias("item")),
        "year": yearly_nulls.select(
            col("year").cast("string").alias("item"), "null_count"
        ),
        "chosen_period": cleanest_period(yearly_nulls, years).select(
            period.alias("item"), "null_count"
        ),
    }
    return union_with_label(sections, "section").where(isnotnull("item"))


def season_selection_report(
    spark: SparkSession,
    raw_dir: str,
    years: int = 4,
    form: ExportFormat = DEFAULT_FORMAT,
) -> DataFrame:
    """Count nulls in the six CSV exports and select the years with the most complete ratings."""
    return select_seasons(read_raw_csv(spark, raw_dir, form), years)
