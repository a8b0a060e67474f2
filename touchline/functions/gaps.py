"""Detect and count missing values (null or NaN). A row is complete if it has none."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DoubleType, FloatType


def quote_identifier(name: str) -> str:
    """Quote and escape a column name for use in SQL expressions and ``F.col``."""
    return "`" + name.replace("`", "``") + "`"


def _missing_value_predicates(
    df: DataFrame, columns: Sequence[str] | None = None
) -> list[str]:
    predicates = []
    for name in df.columns if columns is None else columns:
        predicate = f"{quote_identifier(name)} IS NULL"
        if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
            predicate += f" OR isnan({quote_identifier(name)})"
        predicates.append(f"({predicate})")
    return predicates


def has_missing_value(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Return whether a row has a missing value in any of ``columns`` (default: all columns)."""
    return expr(" OR ".join(_missing_value_predicates(df, columns)) or "false")


def count_missing_per_row(df: DataFrame) -> Column:
    """Count the missing values in each row."""
    return expr(
        " + ".join(f"CAST({pred} AS BIGINT)" for pred in _missing_value_predicates(df))
    )


def count_missing_per_column(df: DataFrame) -> Column:
    """Aggregate each column's missing-value count into an array, in column order."""
    count_exprs = ", ".join(
        f"count_if({pred})" for pred in _missing_value_predicates(df)
    )
    return expr(f"array({count_exprs})")


def drop_incomplete_rows(
    df: DataFrame, subset: Sequence[str] | None = None
) -> DataFrame:
    """Drop rows with missing values. Unlike ``dropna``, null checks are pushed down to the scan."""
    return df.where(~has_missing_value(df, subset))
