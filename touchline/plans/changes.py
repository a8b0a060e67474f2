"""The provider's change feed: an ``upsert`` contains a full match record, a ``delete`` removes one.

The latest change for a match is the one with the highest ``change_id``, regardless of arrival order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from touchline.functions.gaps import has_missing_value
from touchline.schemas import RAW_SCHEMAS

UPSERT, DELETE = "upsert", "delete"


def filter_supported_changes(changes: DataFrame) -> DataFrame:
    """Keep upserts and deletes, ignoring all other change types."""
    return changes.where(col("change_type").isin(UPSERT, DELETE))


def is_upsert() -> Column:
    """Return a predicate that is true for upserts."""
    return col("change_type") == UPSERT


def with_live_flag(changes: DataFrame) -> DataFrame:
    """Return supported changes with ``is_live``: whether the match belongs in the curated tables.

    Both a delete and an upsert with a missing value remove the match.
    """
    is_live = is_upsert() & ~has_missing_value(
        changes, RAW_SCHEMAS["raw_matches"].names
    )
    return filter_supported_changes(changes).withColumn("is_live", is_live)
