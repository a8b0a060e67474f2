"""Ranking, row numbering and top-N operators that never sort a whole group or table in one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
    zeroifnull,
)

from touchline.operators.ordered import all_preceding
from touchline.operators.skew import skew_join
from touchline.scratch import materialize


def rows_at_extreme(
    df: DataFrame, measure: str, agg_func: Callable[[str], Column] = F.max
) -> DataFrame:
    """Return all rows tied for the maximum (``F.max``) or minimum (``F.min``) of ``measure``."""
    return df.where(col(measure) == df.agg(agg_func(measure)).scalar())


def with_rank(
    df: DataFrame, group_by: Sequence[str], score_cols: Sequence[str], rank_col: str
) -> DataFrame:
    """Add ``rank_col``: 1 plus the number of rows in the group with higher ``score_cols``.

    Intended for counts such as wins or goals, which have low cardinality regardless of group size:
    only the distinct values are sorted, and their ranks are joined back. No column may be null.
    """
    df = materialize(df)
    higher_count = _count_preceding_rows(
        Window.partitionBy(*group_by).orderBy(*map(desc, score_cols))
    )
    ranks = df.groupBy(*group_by, *score_cols).agg((higher_count + 1).alias(rank_col))
    return skew_join(df, ranks, [*group_by, *score_cols], "inner").select(
        *df.columns, rank_col
    )


def with_position(df: DataFrame, *order_by: Column) -> DataFrame:
    """Add ``position``, a global 1-based row number. ``order_by`` must have no ties.

    Scales to any table size: each range partition numbers its own rows, then offsets them by the
    row count of the preceding partitions.
    """
    # Within a partition, the generated IDs are consecutive.
    partitioned_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
        .withColumn("_table", lit(0))
    )
    preceding_count = _count_preceding_rows(
        Window.partitionBy("_table").orderBy("_range")
    )
    offsets = partitioned_df.groupBy("_table", "_range").agg(
        (preceding_count + 1 - F.min("_id")).alias("_shift")
    )
    # Safe to broadcast: one row per shuffle partition.
    numbered_df = partitioned_df.join(broadcast(offsets), "_range")
    return numbered_df.select(
        *df.columns, (col("_id") + col("_shift")).alias("position")
    )


def _count_preceding_rows(window: WindowSpec) -> Column:
    """Count the rows in all preceding groups of the window. For use inside an aggregation."""
    return zeroifnull(F.sum(count("*")).over(all_preceding(window)))


def top_n_rows(df: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """Return the first ``n`` rows by ``order_by`` (ascending, nulls last) with a ``position``."""
    sort_keys = [expr for name in order_by for expr in (isnull(name), col(name))]
    entry = struct(struct(*sort_keys).alias("order"), struct("*").alias("row"))
    return (
        df.orderBy(*map(asc_nulls_last, order_by))
        .limit(n)
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .select(posexplode("entries").alias("index", "entry"))
        .select("entry.row.*", (col("index") + 1).cast("long").alias("position"))
    )


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number in ``rank_col``.

    Spark applies the limit within each partition before the shuffle, so a hot group shuffles at
    most ``n`` rows per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    top_df = df.withColumn(rank_col, row_number).where(col(rank_col) <= n)
    return top_df.withColumn(rank_col, col(rank_col).cast("long"))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the highest version. Null versions count as oldest."""
    return top_n_per_group(
        df, keys, [desc(name) for name in version_cols], 1, "_age"
    ).drop("_age")
