"""Single-pass data profiling and key checks for any table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    inline,
    isnotnull,
    lit,
    posexplode,
    sequence,
    struct,
    when,
    zeroifnull,
)

from touchline.functions.gaps import (
    count_missing_per_row,
    count_missing_per_column,
    has_missing_value,
    quote_identifier,
)
from touchline.operators.ranking import top_n_rows
from touchline.operators.unions import union_with_label


def count_nulls_by_column(
    df: DataFrame, group_by: Mapping[str, Column] | None = None, **aggregates: Column
) -> DataFrame:
    """Return ``column_name, data_type, row_count, null_count`` per column and optional group.

    Extra ``aggregates`` are computed in the same pass and repeated on each row of their group.
    """
    group_by, group_aggs = group_by or {}, {**aggregates, "row_count": count("*")}
    names, types = zip(*df.dtypes)
    index = col("_index")
    return (
        df.groupBy(*(expr.alias(name) for name, expr in group_by.items()))
        .agg(
            count_missing_per_column(df).alias("_gaps"),
            *(group_aggs[name].alias(name) for name in group_aggs),
        )
        .select(
            *group_by, *group_aggs, posexplode("_gaps").alias("_index", "null_count")
        )
        .select(
            *group_by,
            lit(list(names))[index].alias("column_name"),
            lit(list(types))[index].alias("data_type"),
            *group_aggs,
            "null_count",
        )
    )


def count_nulls_by_table(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the ``count_nulls_by_column`` results of several tables, labelled by ``table_name``."""
    return union_with_label(
        {name: count_nulls_by_column(df) for name, df in tables.items()}, "table_name"
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return ``data_type, row_count, non_null_count`` and exact ``distinct_count`` per column."""

    def build_column_stats(name: str, data_type: str) -> Column:
        value = when(~has_missing_value(df, [name]), col(quote_identifier(name)))
        return struct(
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            count("*").alias("row_count"),
            count(value).alias("non_null_count"),
            count_distinct(value).alias("distinct_count"),
        )

    column_stats = array(*(build_column_stats(*column) for column in df.dtypes))
    return df.agg(column_stats.alias("_columns")).select(inline("_columns"))


def count_rows_by_table(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name, row_count`` for each table."""
    counts = {
        name: df.agg(count("*").alias("row_count")) for name, df in tables.items()
    }
    return union_with_label(counts, "table_name")


def compute_null_ratios(df: DataFrame, group_by: Mapping[str, Column]) -> DataFrame:
    """Return ``row_count``, ``null_count`` and the ratio ``null_share`` per group and column."""
    null_counts = count_nulls_by_column(df, group_by).drop("data_type")
    return null_counts.withColumn("null_share", col("null_count") / col("row_count"))


def rank_columns_by_nulls(df: DataFrame) -> DataFrame:
    """Rank columns by ascending null count, breaking ties by name."""
    null_counts = count_nulls_by_column(df).select("column_name", "null_count")
    return top_n_rows(null_counts, ["null_count", "column_name"], len(df.columns))


def count_nulls_by_year(df: DataFrame, timestamp: Column) -> DataFrame:
    """Count missing values across all columns per calendar ``year``, ignoring undated rows."""
    by_year = df.groupBy(F.year(timestamp).cast("long").alias("year"))
    return by_year.agg(F.sum(count_missing_per_row(df)).alias("null_count")).where(
        isnotnull("year")
    )


def get_time_range(df: DataFrame, timestamp: Column) -> DataFrame:
    """Return one row with the earliest and latest timestamps."""
    timestamps = df.select(timestamp.alias("time"))
    return timestamps.agg(
        F.min("time").alias("first_at"), F.max("time").alias("last_at")
    )


def cleanest_period(yearly_null_counts: DataFrame, num_years: int) -> DataFrame:
    """Find the ``num_years`` consecutive years with the fewest missing values.

    Takes the output of ``count_nulls_by_year``. Ties go to the latest period.
    """
    if num_years < 1:
        raise ValueError("A period needs at least one year.")
    year = col("year")
    return (
        yearly_null_counts.withColumn(
            "first_year", explode(sequence(year - (num_years - 1), year))
        )
        .groupBy("first_year")
        .agg(
            F.max(year).alias("last_year"),
            F.sum("null_count").alias("null_count"),
            count("*").alias("years"),
        )
        .where(col("years") == num_years)
        .drop("years")
        .orderBy("null_count", desc("first_year"))
        .limit(1)
    )


def check_key_uniqueness(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row of ``row_count, distinct_count, is_unique``. Null counts as a key value."""
    row_count = zeroifnull(F.sum("_rows"))
    distinct_count = count("*")
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("_rows"))
        .agg(
            row_count.alias("row_count"),
            distinct_count.alias("distinct_count"),
            (row_count == distinct_count).alias("is_unique"),
        )
    )


def compare_keys_by_side(
    df: DataFrame, keys: Sequence[str], is_left: Column
) -> DataFrame:
    """Compare the keys of two subsets of ``df``, returning ``only_left, only_right, is_equal``."""
    only_left = count_if("_only_left")
    only_right = count_if("_only_right")
    return (
        df.groupBy(*keys)
        .agg(
            bool_and(is_left).alias("_only_left"),
            bool_and(~is_left).alias("_only_right"),
        )
        .agg(
            only_left.alias("only_left"),
            only_right.alias("only_right"),
            (only_left + only_right == 0).alias("is_equal"),
        )
    )


def compare_key_sets(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compare the keys of two DataFrames; see ``compare_keys_by_side`` for the output."""
    combined_df = union_with_label(
        {"left": left.select(*keys), "right": right.select(*keys)}, "_side"
    )
    return compare_keys_by_side(combined_df, keys, col("_side") == "left")
