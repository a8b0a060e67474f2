"""Load delivered CSV files with no declared schema into one typed table per subject.

The files are parsed once. Only the inferred schemas are collected to the driver, as one row per
subject and column.
"""

import re
from collections import defaultdict
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    size,
    struct,
    xxhash64,
)

from touchline.functions.parsing import COMMON_MISSING_MARKERS, infer_narrowest_type
from touchline.jobs.parallel import run_concurrently
from touchline.operators.unions import union_all
from touchline.scratch import ScratchTable
from touchline.sources.deliveries import read_untyped_deliveries
from touchline.sources.tables import create_local_dataframe, write_table

_RECORD_KEY = ("file_id", "record_no")
_TYPES = ("bigint", "double", "string")
_LAYOUT_SCHEMA = "subject string, table_name string, column_name string, stored_as string, data_type string"
_CELLS_SCHEMA = (
    "subject string, file_id bigint, record_no bigint, column_name string, data_type string, "
    "bigint_value bigint, double_value double, string_value string"
)


def load_without_schema(
    deliveries: DataFrame,
    output_dir: str,
    missing_markers: tuple[str, ...] = COMMON_MISSING_MARKERS,
) -> DataFrame:
    """Overwrite ``tables/<subject>``, ``layout`` and ``quarantine``; return the cells as read back.

    A table's columns are the union of the headers in its subject's files. Subjects and column
    names are compared exactly, so they are stored under unique sanitised identifiers. ``layout``
    records the mapping.
    """
    spark = deliveries.sparkSession
    parsed = read_untyped_deliveries(deliveries, missing_markers).withColumn(
        "part", xxhash64("subject")
    )
    with ScratchTable(parsed, partition_by="part") as records:
        schemas = _infer_column_types(records)
        table_names = _make_unique_identifiers(schemas)
        column_aliases = {
            subject: _make_unique_identifiers(columns, _RECORD_KEY)
            for subject, columns in schemas.items()
        }

        def load_subject(subject: str) -> DataFrame:
            subject_filter = (col("part") == xxhash64(lit(subject))) & (
                col("subject") == subject
            )
            aliases = column_aliases[subject]
            columns = [
                (name, aliases[name], data_type)
                for name, data_type in schemas[subject].items()
            ]
            typed_columns = (
                col("cells")[name].cast(data_type).alias(alias)
                for name, alias, data_type in columns
            )
            table = records.where(subject_filter & isnotnull("cells")).select(
                *_RECORD_KEY, *typed_columns
            )
            stored_table = write_table(
                table, f"{output_dir}/tables", table_names[subject]
            )
            return _cells(stored_table, columns).withColumn("subject", lit(subject))

        cells_by_subject = run_concurrently(
            spark, {subject: partial(load_subject, subject) for subject in schemas}
        )
        reason = lit("field_count").alias("reason")
        rejected = records.select("subject", *_RECORD_KEY, reason, "record").dropna(
            subset="record"
        )
        write_table(rejected, output_dir, "quarantine")

    layout = [
        (subject, table_names[subject], name, column_aliases[subject][name], data_type)
        for subject, columns in schemas.items()
        for name, data_type in columns.items()
    ]
    write_table(
        create_local_dataframe(spark, layout, _LAYOUT_SCHEMA).coalesce(1),
        output_dir,
        "layout",
    )
    return union_all(
        create_local_dataframe(spark, [], _CELLS_SCHEMA), *cells_by_subject.values()
    )


def _infer_column_types(records: DataFrame) -> dict[str, dict[str, str]]:
    """Infer each subject's column types. A column absent from a file counts as null in its rows."""
    record_counts = records.groupBy("subject").agg(count("cells").alias("n_records"))
    null_cells = map_from_arrays("header", array_repeat(lit(None), size("header")))
    cells = records.select("subject", explode(coalesce("cells", null_cells)))
    # There are few subjects, so join their counts to the per-column aggregates, never to the cells.
    non_null_count = count("value")
    column_stats = (
        cells.groupBy("subject", "key")
        .agg(infer_narrowest_type(col("value"), non_null_count), non_null_count)
        .join(record_counts, "subject")
    )
    schemas = defaultdict(dict)
    for subject, name, data_type, n_non_null, n_records in sorted(
        column_stats.collect()
    ):
        schemas[subject][name] = (
            "double" if data_type == "bigint" and n_non_null < n_records else data_type
        )
    return schemas


def _make_unique_identifiers(
    names: Iterable[str], reserved: Iterable[str] = ()
) -> dict[str, str]:
    """Map each name to a sanitised, truncated identifier, adding a numeric suffix on collision."""
    used, identifiers = set(reserved), {}
    for name in names:
        base_name = (
            re.sub(r"[^a-z0-9]+", "_", name.lower())[:100].strip("_") or "unnamed"
        )
        identifier, suffix = base_name, 1
        while identifier in used:
            suffix += 1
            identifier = f"{base_name}__{suffix}"
        used.add(identifier)
        identifiers[name] = identifier
    return identifiers


def _cells(table: DataFrame, columns: list[tuple[str, str, str]]) -> DataFrame:
    cell_structs = (
        struct(
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            *(
                (
                    col(alias)
                    if value_type == data_type
                    else lit(None).cast(value_type)
                ).alias(f"{value_type}_value")
                for value_type in _TYPES
            ),
        )
        for name, alias, data_type in columns
    )
    return table.select(*_RECORD_KEY, inline(array(*cell_structs)))
