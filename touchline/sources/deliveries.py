"""Parse delivered CSV files, which arrive as rows of ``file_id, subject, received_at, body``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    inline,
    lit,
    map_filter,
    map_from_arrays,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import NumericType, StructType, TimestampNTZType

from touchline.functions.csv_text import split_fields, split_records
from touchline.functions.gaps import quote_identifier
from touchline.functions.parsing import (
    INTEGER_PATTERN,
    MISSING_MARKERS,
    NUMBER_PATTERN,
    missing_to_null,
    try_parse,
)

RECORDS_PER_CHUNK = 500

LINEAGE_COLUMNS = ("file_id", "received_at", "record_no")


def _split_into_chunks(deliveries: DataFrame) -> DataFrame:
    """Split files into chunks of records and repartition them to avoid skew from large files.

    A header-only file produces one empty chunk.
    """
    records = col("records")
    chunk_starts = sequence(
        lit(2), greatest(size(records), lit(2)), lit(RECORDS_PER_CHUNK)
    )
    chunks = transform(
        chunk_starts, lambda start: F.slice(records, start, RECORDS_PER_CHUNK)
    )
    return (
        deliveries.withColumn("records", split_records(col("body")))
        .select("file_id", "subject", "received_at", "records")
        .withColumns({"header": split_fields(get(records, 0)), "runs": chunks})
        .select("*", posexplode_outer("runs").alias("run", "chunk"))
        .drop("records", "runs")
        .repartition("file_id", "run")
    )


def _parse_record_values(
    record: Column, missing_markers: Sequence[str] = MISSING_MARKERS
) -> Column:
    return transform(
        split_fields(record), lambda field: missing_to_null(field, missing_markers)
    )


def _compute_record_number() -> Column:
    return col("run").cast("long") * RECORDS_PER_CHUNK + col("offset") + 1


def read_untyped_deliveries(
    deliveries: DataFrame, missing_markers: Sequence[str]
) -> DataFrame:
    """Return one row per CSV record, plus one row for each file with no records.

    Each row has ``subject, file_id, record_no, header`` and ``cells``, a map of column names to
    string values. If the field count does not match the header, ``cells`` is null and ``record``
    holds the raw text.
    """
    field_count_matches = size("fields") == size("header")
    return (
        _split_into_chunks(deliveries)
        .select("*", posexplode_outer("chunk").alias("offset", "record"))
        .withColumns(
            {
                "record_no": _compute_record_number(),
                "fields": _parse_record_values(col("record"), missing_markers),
            }
        )
        .select(
            *("subject", "file_id", "record_no", "header"),
            when(field_count_matches, map_from_arrays("header", "fields")).alias(
                "cells"
            ),
            when(~field_count_matches, col("record")).alias("record"),
        )
    )


def read_deliveries(
    deliveries: DataFrame, subject: str, schema: StructType
) -> DataFrame:
    """Parse the files for ``subject`` into one row per record, using each file's own header.

    Returns ``LINEAGE_COLUMNS``; the ``schema`` columns, null if missing from the file;
    ``extra``, a map of the file's other columns; ``record``, the raw text; and ``problem``,
    which is null or the first failed check among ``field_count``, ``bad_number`` and ``bad_date``.
    """
    schema_names = lit(schema.names)
    header_indices = transform(
        schema_names, lambda name: array_position("header", name).cast("int") - 1
    )
    fields = when(size("fields") == size("header"), col("fields"))
    records = (
        _split_into_chunks(deliveries.where(col("subject") == subject))
        .withColumn("places", header_indices)
        .select("*", posexplode("chunk").alias("offset", "record"))
        .withColumns(
            {
                "record_no": _compute_record_number(),
                "fields": _parse_record_values(col("record")),
            }
        )
        .withColumn("texts", transform("places", lambda index: get(fields, index)))
    )

    def has_parse_error(type_class: type) -> Column:
        conditions = [
            f"(texts[{index}] IS NOT NULL AND {quote_identifier(field.name)} IS NULL)"
            for index, field in enumerate(schema)
            if isinstance(field.dataType, type_class)
        ]
        return expr(" OR ".join(conditions) or "false")

    error_code = (
        when(fields.isNull(), "field_count")
        .when(has_parse_error(NumericType), "bad_number")
        .when(has_parse_error(TimestampNTZType), "bad_date")
    )
    extra_fields = map_filter(
        map_from_arrays("header", fields), lambda name, _value: ~name.isin(schema.names)
    )
    typed_columns = {
        field.name: try_parse(col("texts")[index], field.dataType)
        for index, field in enumerate(schema)
    }
    return records.withColumns({**typed_columns, "extra": extra_fields}).select(
        *LINEAGE_COLUMNS, *schema.names, "extra", "record", error_code.alias("problem")
    )


def infer_types(deliveries: DataFrame) -> DataFrame:
    """Infer the narrowest data type and count the nulls for each column of each file.

    Integer columns with nulls are reported as ``double``, matching how they load in data frames
    that lack nullable integers. Records with the wrong field count are skipped.
    """
    records = transform("chunk", lambda record: _parse_record_values(record))
    valid_rows = F.filter(records, lambda row: size(row) == size("header"))
    columns = transform(
        "header",
        lambda name, index: struct(
            (index + 1).cast("long").alias("position"),
            name.alias("column_name"),
            transform("rows", lambda row: row[index]).alias("fields"),
        ),
    )
    cells = (
        _split_into_chunks(deliveries)
        .select("file_id", "header", explode(array(valid_rows)).alias("rows"))
        .select("file_id", inline(columns))
        .select("*", posexplode_outer("fields").alias("row_no", "field"))
    )
    field = col("field")
    row_count = count("row_no")
    non_null_count = count("field")
    data_type = (
        when(row_count == 0, "string")
        .when(count_if(field.rlike(INTEGER_PATTERN)) == row_count, "bigint")
        .when(count_if(field.rlike(NUMBER_PATTERN)) == non_null_count, "double")
        .otherwise("string")
    )
    return cells.groupBy("file_id", "position", "column_name").agg(
        data_type.alias("data_type"), (row_count - non_null_count).alias("null_count")
    )
