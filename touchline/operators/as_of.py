"""As-of lookups: point-in-time aggregations per key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from touchline.operators.ordered import Fold, prepare_ordered_rows


def aggregate_as_of(
    df: DataFrame,
    events: DataFrame,
    key_column: str,
    time_column: str,
    aggregations: Mapping[str, Fold],
    *,
    inclusive: bool,
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Add ``aggregations`` to each row of ``df``, computed over its key's events up to its time.

    The inputs are unioned and ordered per key instead of joined, so cost grows with the sum of
    their sizes, not the product. They must share only ``key_column`` and ``time_column``. Event
    columns are null in the rows from ``df``, so the aggregations must ignore nulls.

    Args:
        inclusive: Whether to include events with the same timestamp as the row.
        tiebreak: Event columns that break timestamp ties; the highest value counts as the latest.
    """
    order_column = "_turn"
    unioned = df.withColumn(order_column, lit(1 if inclusive else -1)).unionByName(
        events.withColumn(order_column, lit(0)), allowMissingColumns=True
    )
    aggregated = (
        prepare_ordered_rows(
            unioned, [key_column], [time_column, order_column, *tiebreak]
        )
        .before(**aggregations)
        .rows
    )
    return aggregated.where(col(order_column) != 0).select(*df.columns, *aggregations)
