"""Helpers to union DataFrames by column name."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

_MAX_PARTITIONS = 2**31 - 1


def union_all(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Use this when the inputs may be co-partitioned, e.g. by a join on the same key. Spark 4.1 then
    plans a downstream join or aggregation without a shuffle, but can lose the partitioning at
    runtime when it reuses an exchange. A no-op coalesce drops that partitioning guarantee.
    """
    df = first.coalesce(_MAX_PARTITIONS)
    for other in others:
        df = df.unionByName(other, allowMissingColumns=True)
    return df


def union_with_label(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union tables with ``union_all``, adding each table's name in a leading ``label_col``."""
    return union_all(
        *(df.select(lit(name).alias(label_col), "*") for name, df in tables.items())
    )
