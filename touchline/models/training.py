"""Shared helpers for model training and scoring."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

ROWS_PER_PARTITION = 500_000
MIN_PARTITIONS = 4

# MLlib aggregates partitions in completion order, which changes the low-order bits of the
# coefficients. Rounding makes predictions reproducible across runs.
COEFFICIENT_DECIMALS = 6


def with_feature_vector(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the ``features`` vector column that MLlib estimators expect."""
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(
        rows
    )


@contextmanager
def training_set(
    rows: DataFrame, row_count: int, features: Sequence[str], *labels: str
) -> Iterator[DataFrame]:
    """Yield cached feature vectors and ``labels``, deterministically partitioned and sorted.

    Seeded estimators sample per partition, so results would otherwise depend on input file layout.
    """
    sort_columns = [*features, *labels]
    num_partitions = max(MIN_PARTITIONS, math.ceil(row_count / ROWS_PER_PARTITION))
    partitioned = rows.repartition(num_partitions, *rows.columns).sortWithinPartitions(
        *sort_columns
    )
    vectors = (
        with_feature_vector(partitioned, features).select("features", *labels).persist()
    )
    try:
        yield vectors
    finally:
        vectors.unpersist()


def linear_score(
    features: Sequence[str], weights: Sequence[float], intercept: float
) -> Column:
    """Build a column expression that evaluates a fitted linear model."""
    score = lit(round(float(intercept), COEFFICIENT_DECIMALS))
    for name, weight in zip(features, weights):
        score += col(name) * round(float(weight), COEFFICIENT_DECIMALS)
    return score
