"""Readers for the provider's raw exports: one CSV file, or a folder of CSV files, per table.

All exports use Spark's CSV reader, regardless of size or content. Files that may contain multiline
fields are not splittable, because record boundaries cannot be found from an arbitrary offset, so
each is parsed by a single task. Files of tables declared as single-line are split across tasks.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    inline,
    left,
    length,
    lit,
    nullif,
    raise_error,
    struct,
    when,
)
from pyspark.sql.types import DataType, LongType, StringType, StructType

from touchline.functions.gaps import quote_identifier
from touchline.functions.parsing import (
    MISSING_MARKERS,
    COMMON_MISSING_MARKERS,
    is_present,
    missing_to_null,
    infer_narrowest_type,
    require_parsed,
    try_parse_integer,
)
from touchline.session import get_shuffle_partitions
from touchline.sources.csv_files import build_csv_reader

_RAGGED_RECORD_COLUMN = "_ragged_record"


@dataclass(frozen=True)
class ExportFormat:
    """Read options for a folder of CSV exports.

    Attributes:
        missing_markers: Strings to treat as null.
        single_line_tables: Tables whose fields never contain line breaks.
        spread: Whether to repartition the other tables after CSV parsing. This adds a shuffle,
            which is worthwhile when the input is a few large files.
    """

    missing_markers: tuple[str, ...] = MISSING_MARKERS
    single_line_tables: tuple[str, ...] = ("raw_player_attributes",)
    spread: bool = False


DEFAULT_FORMAT = ExportFormat()


def read_export(
    spark: SparkSession,
    path: str,
    schema: StructType,
    missing_markers: tuple[str, ...] = MISSING_MARKERS,
    single_line: bool = False,
    repartition: bool = False,
) -> DataFrame:
    """Read a CSV export, matching columns to ``schema`` by header name.

    LF and CRLF line endings may be mixed, so a record's last field cannot itself end in a carriage
    return. Blank lines are skipped. Empty fields and ``missing_markers`` become null. An
    unparseable value, a wrong field count or a part file with a mismatched header fails the job.
    Extra columns are kept as strings, because their nulls count when incomplete rows are dropped.
    """
    raw_df = _read_as_strings(spark, path, single_line)
    if missing_columns := [name for name in schema.names if name not in raw_df.columns]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")
    if repartition and not single_line:
        raw_df = raw_df.repartition(get_shuffle_partitions(spark))
    types = {field.name: field.dataType for field in schema}
    types |= {name: StringType() for name in raw_df.columns if name not in types}
    return _select_with_pushdown_barrier(
        raw_df, [_parse_column(*item, missing_markers) for item in types.items()]
    )


def read_without_schema(
    spark: SparkSession,
    path: str,
    missing_markers: tuple[str, ...] = COMMON_MISSING_MARKERS,
    single_line: bool = False,
) -> DataFrame:
    """Read a CSV table, inferring each column's narrowest type: bigint, double or string."""
    raw_df = _read_as_strings(spark, path, single_line)
    columns = {
        name: missing_to_null(col(quote_identifier(name)), missing_markers)
        for name in raw_df.columns
    }
    types = raw_df.agg(
        *(infer_narrowest_type(column, count("*")) for column in columns.values())
    ).first()
    return raw_df.select(
        *(
            columns[name].cast(data_type).alias(name)
            for name, data_type in zip(columns, types)
        )
    )


def _read_as_strings(spark: SparkSession, path: str, single_line: bool) -> DataFrame:
    # With CRLF auto-detection, the parser also normalizes line breaks inside quoted fields.
    # Split on LF instead and strip the trailing CR from the last field.
    reader = build_csv_reader(spark).options(multiLine=not single_line, lineSep="\n")
    header = reader.csv(path).columns
    schema_ddl = ", ".join(
        f"{quote_identifier(name)} string" for name in [*header, _RAGGED_RECORD_COLUMN]
    )
    records = reader.csv(
        path,
        schema_ddl,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=_RAGGED_RECORD_COLUMN,
    )

    *fields, last_field = (col(quote_identifier(name)) for name in header)
    last_field = when(
        last_field.endswith("\r"), left(last_field, length(last_field) - 1)
    ).otherwise(last_field)
    fields.append(nullif(last_field, lit("")).alias(header[-1].removesuffix("\r")))
    corrupt_record = col(_RAGGED_RECORD_COLUMN)
    parse_error = raise_error(concat(lit("Malformed CSV record: "), corrupt_record))
    is_valid = (
        when(corrupt_record.isNull(), True)
        .when(corrupt_record.rlike(r"\S"), parse_error)
        .otherwise(False)
    )
    return (
        _select_with_pushdown_barrier(records, [*fields, corrupt_record])
        .where(is_valid)
        .drop(_RAGGED_RECORD_COLUMN)
    )


def _select_with_pushdown_barrier(df: DataFrame, columns: list[Column]) -> DataFrame:
    """Select ``columns`` through a generator to block predicate pushdown and column pruning."""
    return df.select(struct(*columns).alias("record")).select(inline(array("record")))


def _parse_column(
    name: str, data_type: DataType, missing_markers: tuple[str, ...]
) -> Column:
    value = raw_value = col(quote_identifier(name))
    if data_type != StringType():
        value = raw_value.try_cast(data_type)
        if data_type == LongType():
            # Integer columns with nulls are often exported as floats, e.g. 123.0.
            value = when(
                raw_value.contains("."), try_parse_integer(raw_value)
            ).otherwise(value)
        value = require_parsed(value, raw_value, name)
    return when(is_present(raw_value, missing_markers), value).alias(name)
