"""DataFrame helpers shared by the operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnull,
    lit,
    octet_length,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from touchline.scratch import ScratchTable, enable_shuffle_cleanup

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_ID = 2**63 - 1

_ROW_OVERHEAD_BYTES = 64


def materialize(rows: DataFrame, **metrics: Column) -> ScratchTable:
    """Write ``rows`` to shared scratch storage and let Spark clean up upstream shuffle files."""
    with enable_shuffle_cleanup(rows.sparkSession):
        return ScratchTable(rows, compression="zstd", **metrics)


def estimate_text_bytes(documents: DataFrame) -> int:
    """Estimate total text size, including per-row overhead, for choosing a partition count."""
    return (
        documents.agg(
            F.sum(zeroifnull(octet_length("text")) + _ROW_OVERHEAD_BYTES)
        ).first()[0]
        or 0
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def null_to_empty(name: str) -> Column:
    """Replace nulls in a string column with the empty string."""
    return coalesce(col(name), lit(""))


def id_order(name: str = "doc_id") -> Column:
    """Convert an id column to a non-null sort and join key that orders null ids last."""
    return coalesce(col(name).cast("long"), lit(MAX_ID))


def row_key(*columns: str) -> Column:
    """Build a document key from the id and a hash of ``columns``, allowing null or duplicate ids."""
    hash_inputs = [expr for name in columns for expr in (isnull(name), col(name))]
    return struct(id_order().alias("id"), xxhash64(*hash_inputs).alias("digest"))


def anti_join(documents: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Drop rows whose ``key`` is in the single-column ``excluded_keys``, preserving all columns."""
    keyed = documents.select(struct("*").alias("row"), key.alias("key"))
    return keyed.join(excluded_keys.toDF("key"), "key", "left_anti").select("row.*")


def flatten_row(rows: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``row`` struct, adding ``columns`` or overwriting fields of the same name."""
    row = col("row")
    for name, value in columns.items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")
