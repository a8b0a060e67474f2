"""Skew-resistant running aggregations over each key's ordered rows.

``Window.partitionBy(key)`` sorts all rows of a key in one task, and one player or team may account
for a third of a table. This module splits each hot key into blocks of consecutive rows. The window
runs per block; the block aggregates are then folded over the key's few blocks and carried into
subsequent ones. The result is identical to that of a plain window, and a table without hot keys
uses just the plain window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    flatten,
    isnotnull,
    isnull,
    last,
    lead,
    monotonically_increasing_id,
    reverse,
    spark_partition_id,
    struct,
    zeroifnull,
)

from touchline.operators.skew import split_hot_keys
from touchline.scratch import ScratchTable, materialize

_BLOCK, _ROW = "_block", "_row"


@dataclass(frozen=True)
class Fold:
    """An associative aggregation over consecutive rows.

    Attributes:
        value: The partial aggregate of a single row.
        preceding: Folds a column of partial aggregates over the preceding rows in a window.
        combine: Merges the aggregates of two adjacent row ranges. The one farther from the current
            row comes first and may be null.
    """

    value: Column
    preceding: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column) -> Fold:
    """Build a fold that sums the non-null values, defaulting to 0."""
    return Fold(
        zeroifnull(value),
        lambda values, window: zeroifnull(F.sum(values).over(all_preceding(window))),
        lambda acc, x: zeroifnull(acc) + x,
    )


def nearest_non_null(value: Column) -> Fold:
    """Build a fold that returns the nearest non-null value."""
    return Fold(
        value,
        lambda values, window: last(values, ignorenulls=True).over(
            all_preceding(window)
        ),
        lambda acc, x: coalesce(x, acc),
    )


def recent_values(value: Column, n: int) -> Fold:
    """Build a fold that collects values from up to ``n`` adjacent rows, nearest first."""

    def collect_preceding(arrays: Column, window: WindowSpec) -> Column:
        collected = collect_list(arrays).over(window.rowsBetween(-n, -1))
        return F.slice(flatten(reverse(collected)), 1, n)

    return Fold(
        array(value),
        collect_preceding,
        lambda acc, x: F.slice(coalesce(concat(x, acc), x), 1, n),
    )


def all_preceding(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class OrderedRows:
    """Chainable running aggregations from ``prepare_ordered_rows``; ``rows`` returns the result."""

    _rows: DataFrame
    _keys: tuple[str, ...]
    _order: tuple[str, ...]

    @property
    def rows(self) -> DataFrame:
        """The rows with the columns calculated so far."""
        return self._rows.drop(_BLOCK, _ROW)

    def where(self, condition: Column) -> "OrderedRows":
        """Filter the rows; subsequent aggregations only see those that match."""
        return replace(self, _rows=self._rows.where(condition))

    def before(self, **folds: Fold) -> "OrderedRows":
        """Add a column per fold, aggregating the key's earlier rows (excluding the current row)."""
        return replace(self, _rows=self._fold(folds, asc))

    def after(self, **folds: Fold) -> "OrderedRows":
        """Add a column per fold, aggregating the key's later rows (excluding the current row)."""
        return replace(self, _rows=self._fold(folds, desc))

    def _fold(
        self, folds: Mapping[str, Fold], direction: Callable[[str], Column]
    ) -> DataFrame:
        if conflicts := folds.keys() & set(self._rows.columns):
            raise ValueError(
                f"The rows already have columns named {', '.join(sorted(conflicts))}"
            )
        has_blocks = _BLOCK in self._rows.columns
        block_keys = [*self._keys, _BLOCK] if has_blocks else list(self._keys)
        block_window = Window.partitionBy(*block_keys).orderBy(
            *map(direction, self._order)
        )
        df = self._rows.withColumns(
            {
                name: fold.preceding(fold.value, block_window)
                for name, fold in folds.items()
            }
        )
        if not has_blocks:
            return df

        block_ends = df.withColumn("_next", lead(_ROW).over(block_window)).where(
            isnotnull(_BLOCK) & isnull("_next")
        )
        key_window = Window.partitionBy(*self._keys).orderBy(direction(_BLOCK))
        prefix_aggs = [
            fold.preceding(fold.combine(col(name), fold.value), key_window).alias(name)
            for name, fold in folds.items()
        ]
        # Safe to broadcast: one row per hot key and block, so fewer than two per shuffle partition.
        prefix_df = broadcast(
            block_ends.select(*block_keys, struct(*prefix_aggs).alias("_carried"))
        )
        combined = {
            name: fold.combine(col("_carried")[name], col(name))
            for name, fold in folds.items()
        }
        return (
            df.join(prefix_df, block_keys, "left")
            .withColumns(combined)
            .select(df.columns)
        )


def prepare_ordered_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> OrderedRows:
    """Prepare running aggregations partitioned by ``keys`` and sorted ascending by ``order_by``.

    Detecting hot keys takes an extra scan of the key columns, and only hot-key rows are
    materialized. Ties are broken in an arbitrary but fixed order, so even duplicate rows can be
    split across blocks.
    """
    order_by = (*order_by, _ROW)
    df, hot_df = split_hot_keys(df, keys)
    df = df.withColumn(_ROW, monotonically_increasing_id())
    if hot_df is not None:
        # Materialize because row IDs and range boundaries are non-deterministic.
        with ScratchTable(
            hot_df.withColumn(_ROW, monotonically_increasing_id())
        ) as numbered_df:
            partitioned_df = numbered_df.repartitionByRange(*keys, *order_by)
            blocks = materialize(
                partitioned_df.withColumn(_BLOCK, spark_partition_id())
            )
        df = df.unionByName(blocks, allowMissingColumns=True)
    return OrderedRows(df, tuple(keys), order_by)
