"""Data skew handling for hot keys that have too many rows for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, xxhash64

from touchline.scratch import ScratchTable
from touchline.session import get_shuffle_partitions


def split_hot_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into regular rows and hot-key rows (``None`` if there are no hot keys).

    A key is hot if it has more rows than an average shuffle partition. There are therefore fewer
    hot keys than partitions, so the list can be broadcast regardless of table size. Only that list
    is materialized; computing it takes an extra scan of the key columns.
    """
    key_counts = df.groupBy(*keys).agg(count("*").alias("_rows"))
    avg_partition_rows = key_counts.agg(
        F.sum("_rows") / get_shuffle_partitions(df.sparkSession)
    ).scalar()
    hot_key_table = ScratchTable(key_counts.where(col("_rows") > avg_partition_rows))
    if not hot_key_table.count:
        hot_key_table.discard()
        return df, None
    hot_keys = broadcast(hot_key_table.rows)
    regular_df = df.join(hot_keys, list(keys), "left_anti")
    return regular_df, df.join(hot_keys, list(keys), "left_semi")


def skew_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join a possibly skewed ``df`` so that adaptive query execution can split its hot partitions.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no later
    step relies on the join's partitioning. An adjacent aggregation on the same keys prevents that.
    Adding the keys' hash as a join key gives the join a partitioning that nothing else shares.
    """
    left, right = (
        side.withColumn("_hash", xxhash64(*keys)) for side in (df, lookup_df)
    )
    if left.select(*keys).dtypes != right.select(*keys).dtypes:
        raise TypeError(
            f"The keys {', '.join(keys)} must have the same types on both sides."
        )
    return left.join(right, [*keys, "_hash"], how).drop("_hash")
