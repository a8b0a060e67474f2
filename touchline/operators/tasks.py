"""Repartitioning helpers that scale the number of tasks with the data.

Spark sizes tasks by compressed input bytes, which are a poor estimate of memory use when rows are
narrow or are exploded later. These helpers size tasks by row count instead.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

ROWS_PER_TASK = 1_000_000

# Salts are hash-partitioned, so many are needed per task for an even distribution.
_SALTS_PER_TASK = 64


def task_count(spark: SparkSession, rows: int) -> int:
    """Return the task count needed to use every core and stay within ``ROWS_PER_TASK``."""
    return max(
        math.ceil(rows / ROWS_PER_TASK), spark.sparkContext.defaultParallelism, 2
    )


def repartition_by_row_count(rows: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Repartition ``rows`` by ``keys``, sized for steps that process up to ``max_rows`` in total.

    Aggregations and windows whose keys include these need no further shuffle.
    """
    return rows.repartition(task_count(rows.sparkSession, max_rows), *keys)


def with_salt(rows: DataFrame, max_rows: int, *columns: str) -> DataFrame:
    """Add a ``salt`` column hashed from ``columns`` and apply ``repartition_by_row_count`` on it.

    Grouping by the salt and any keys needs no shuffle and reduces a hot key to a few rows per task.
    """
    num_salts = task_count(rows.sparkSession, max_rows) * _SALTS_PER_TASK
    salted_df = rows.withColumn("salt", pmod(xxhash64(*columns), lit(num_salts)))
    return repartition_by_row_count(salted_df, max_rows, "salt")
