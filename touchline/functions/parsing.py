"""Parse strings into typed values. The ``try_`` functions return null for invalid input.

Spark's casts accept far more than the provider's formats (``2016``, ``1e3``, padding), so each
is guarded by a regex. None depends on the session time zone or ANSI mode.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    count,
    count_if,
    lit,
    raise_error,
    substring_index,
    when,
)
from pyspark.sql.types import DataType, DoubleType, LongType, TimestampNTZType

# Missing-value markers used in the provider's CSV files.
MISSING_MARKERS = ("", "NA", "NaN", "null")

# Missing-value markers commonly written by spreadsheets, databases and C libraries.
COMMON_MISSING_MARKERS = (
    *(
        "",
        "NA",
        "N/A",
        "n/a",
        "NaN",
        "nan",
        "-NaN",
        "-nan",
        "null",
        "NULL",
        "None",
        "<NA>",
    ),
    *("#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"),
)

INTEGER_PATTERN = r"\A-?\d+\z"
NUMBER_PATTERN = r"\A-?\d+(?:\.\d+)?\z"
_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d(?: \d\d:\d\d:\d\d)?\z"


def is_present(text: Column, markers: Sequence[str] = MISSING_MARKERS) -> Column:
    """Return whether a field contains a value rather than a missing-value marker."""
    return ~text.isin(*markers)


def missing_to_null(text: Column, markers: Sequence[str] = MISSING_MARKERS) -> Column:
    """Replace missing-value markers with null, leaving other values unchanged."""
    return when(is_present(text, markers), text)


def infer_narrowest_type(text: Column, row_count: Column) -> Column:
    """Return an aggregate that infers the narrowest type name for a column of ``row_count`` rows.

    Integer columns with missing values are inferred as ``double``, matching DataFrame libraries
    without nullable integers.
    """
    integer_count = count(when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint")))
    return (
        when(integer_count == row_count, "bigint")
        .when(count_if(text.rlike(NUMBER_PATTERN)) == count(text), "double")
        .otherwise("string")
    )


def try_parse_integer(text: Column) -> Column:
    """Parse ``123`` or ``123.9`` as 123, avoiding a float cast so 64-bit IDs stay exact."""
    return when(
        text.rlike(NUMBER_PATTERN), substring_index(text, ".", 1).try_cast("bigint")
    )


def try_parse_double(text: Column) -> Column:
    """Parse a plain decimal number as a double."""
    return when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def try_parse_timestamp(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date with optional ``HH:mm:ss`` as a ``timestamp_ntz``."""
    return when(text.rlike(_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def try_parse(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``."""
    parsers = {
        LongType(): try_parse_integer,
        DoubleType(): try_parse_double,
        TimestampNTZType(): try_parse_timestamp,
    }
    return (
        parsers[data_type](text) if data_type in parsers else text.try_cast(data_type)
    )


def require_parsed(parsed: Column, text: Column, field_name: str) -> Column:
    """Return ``parsed``, failing the job if it is null for a non-null source ``text``."""
    parse_error = raise_error(concat(lit(f"Unreadable {field_name}: "), text))
    return when(text.isNotNull(), coalesce(parsed, parse_error))


def parse_timestamp_strict(text: Column) -> Column:
    """Parse like ``try_parse_timestamp``, but fail the job on invalid input."""
    return require_parsed(try_parse_timestamp(text), text, "date")
