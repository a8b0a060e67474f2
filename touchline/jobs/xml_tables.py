"""Normalise XML with an unknown schema into typed relational tables.

The layout is first inferred by profiling all elements. The root, and every element that repeats or
has children or attributes, then gets its own table. Any other element becomes a column of its
parent's table. A row is identified by the document key and its ``element_no``, and references its
parent row through ``parent_no``.

The number of paths is unbounded, so the layout is itself a DataFrame, and all rows go out in a
single write, partitioned by table name, with their typed values in a ``cells`` map.
``read_xml_table`` reads one table and expands the map into columns.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    bool_or,
    btrim,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    first,
    greatest,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    lower,
    map_from_entries,
    nullif,
    regexp_replace,
    right,
    row_number,
    sort_array,
    struct,
    substring_index,
    when,
    zeroifnull,
)

from touchline.functions.parsing import (
    INTEGER_PATTERN,
    try_parse_double,
    try_parse_timestamp,
)
from touchline.operators.ranking import top_n_per_group
from touchline.operators.skew import skew_join
from touchline.operators.xml_documents import read_elements
from touchline.scratch import materialize, scratch_scope
from touchline.sources.tables import get_parquet_path, read_table, write_table

# A column gets the first type in ``_PARSERS`` that parses at least this fraction of its values.
TYPE_INFERENCE_THRESHOLD = 0.9
_PARSERS = {
    "bigint": lambda text: when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint")),
    "double": try_parse_double,
    "timestamp_ntz": try_parse_timestamp,
}

_STRUCTURAL_COLUMNS = ("element_no", "parent_no", "attributes")
_MAX_IDENTIFIER_LENGTH = 100


def normalise_xml(
    documents: DataFrame, key: str, xml_column: str, output_dir: str
) -> DataFrame:
    """Overwrite ``tables``, ``catalogue`` and ``malformed``, and return the catalogue.

    Documents are deduplicated by ``key``. The catalogue has one row per element path, with
    counts read back from the tables; ``malformed`` has the keys of the documents that are not
    well-formed.

    Each element is stored as one cell with its element number, typed value and tail text. The
    original text is also kept when it does not round-trip through the typed value, e.g. ``007``.
    """
    deduplicated = top_n_per_group(
        documents.select(key, xml_column), [key], [col(key)], 1, "_copy"
    )
    parsed = read_elements(deduplicated.drop("_copy"), xml_column)
    with scratch_scope():
        elements = materialize(parsed.select(key, inline_outer(xml_column)))
        write_table(elements.where(isnull("path")).select(key), output_dir, "malformed")
        layout = materialize(_assign_table_layout(_profile_paths(elements), key))
        rows = _build_table_rows(skew_join(elements, layout, ["path"], "inner"), key)
        output_path = get_parquet_path(output_dir, "tables")
        writer = rows.write.option("partitionOverwriteMode", "static")
        writer.parquet(output_path, mode="overwrite", partitionBy="table_name")
        stored_rows = documents.sparkSession.read.schema(rows.schema).parquet(
            output_path
        )
        return write_table(
            _build_catalogue(layout, stored_rows), output_dir, "catalogue"
        )


def read_xml_table(spark: SparkSession, output_dir: str, table_name: str) -> DataFrame:
    """Read one normalised XML table, with a typed column for each of its element paths.

    Each numeric or timestamp column has a companion ``<column>__text`` column, which holds the
    original text where it differs from the parsed value.
    """
    table_filter = col("table_name") == table_name
    entries = (
        read_table(spark, output_dir, "catalogue")
        .where(table_filter)
        .orderBy("path")
        .collect()
    )
    if not entries:
        raise ValueError(f"{output_dir} has no table {table_name}")
    columns = []
    for entry in entries:
        name, cell = entry.column_name, col("cells")[entry.column_name]
        if entry.data_type in _PARSERS:
            columns += cell[entry.data_type].alias(name), cell["text"].alias(
                f"{name}__text"
            )
        elif entry.data_type:
            columns.append(cell["text"].alias(name))
    partition_path = f"{get_parquet_path(output_dir, 'tables')}/table_name={table_name}"
    rows = spark.read.parquet(partition_path)
    return rows.select(*(name for name in rows.columns if name != "cells"), *columns)


def _profile_paths(elements: DataFrame) -> DataFrame:
    """For each ``path``, infer ``is_table`` and the ``data_type`` of its text, if it has any."""
    text = col("text")
    min_parsed_count = greatest(TYPE_INFERENCE_THRESHOLD * count(text), lit(1))
    candidate_types = [
        when(count(parse(text)) >= min_parsed_count, name)
        for name, parse in _PARSERS.items()
    ]
    is_table = bool_or(
        expr(
            "parent_no IS NULL OR has_children OR occurrence > 1 OR size(attributes) > 0"
        )
    )
    fallback_type = when(~is_table | (count(text) > 0), "string")
    return (
        elements.where(isnotnull("path"))
        .groupBy("path")
        .agg(
            is_table.alias("is_table"),
            coalesce(*candidate_types, fallback_type).alias("data_type"),
        )
    )


def _assign_table_layout(paths: DataFrame, key: str) -> DataFrame:
    """Add each path's ``table_name``, ``parent_table`` and ``column_name``."""
    path, is_table = col("path"), col("is_table")
    table_names = paths.where(is_table).select("path", _unique_name(path).alias("name"))
    tag = when(is_table, "text").otherwise(substring_index(path, "/", -1))
    with_column_name = (
        paths.withColumn(
            "table_path", when(is_table, path).otherwise(_parent_path(path))
        )
        .withColumn("parent_path", _parent_path(col("table_path")))
        .withColumn(
            "column_name",
            _unique_name(tag, "table_path", taken=(key.lower(), *_STRUCTURAL_COLUMNS)),
        )
    )
    with_table_name = with_column_name.join(
        table_names.toDF("table_path", "table_name"), "table_path"
    )
    with_parent_table = with_table_name.join(
        table_names.toDF("parent_path", "parent_table"), "parent_path", "left"
    )
    return with_parent_table.drop("table_path", "parent_path")


def _parent_path(path: Column) -> Column:
    return regexp_replace(path, r"/[^/]*\z", "")


def _unique_name(raw_name: Column, *scope: str, taken: tuple[str, ...] = ()) -> Column:
    """Build a sanitised, truncated identifier that is unique within ``scope``.

    Collisions get a ``__<n>`` suffix, which is safe because base names never contain ``__``.
    """
    sanitised = right(
        regexp_replace(lower(raw_name), "[^a-z0-9]+", "_"), lit(_MAX_IDENTIFIER_LENGTH)
    )
    base_name = coalesce(nullif(btrim(sanitised, lit("_")), lit("")), lit("element"))
    suffix = row_number().over(Window.partitionBy(*scope, base_name).orderBy("path"))
    return when(
        (suffix > 1) | base_name.isin(*taken), concat_ws("__", base_name, suffix)
    ).otherwise(base_name)


def _build_table_rows(elements: DataFrame, key: str) -> DataFrame:
    text = coalesce("text", lit(""))
    is_table = col("is_table")
    data_type = col("data_type")
    typed_columns = {
        name: when(data_type == name, parse(text)) for name, parse in _PARSERS.items()
    }
    round_trip_text = coalesce(*(col(name).cast("string") for name in typed_columns))
    preserved_text = when(~round_trip_text.eqNullSafe(text), text).alias("text")
    cell = struct(
        "column_name", struct("element_no", *typed_columns, preserved_text, "tail")
    )
    row_no = (
        when(is_table, col("element_no")).otherwise(col("parent_no")).alias("row_no")
    )
    return (
        elements.withColumns(typed_columns)
        .groupBy(key, row_no, "table_name")
        .agg(
            *(
                first(when(is_table, col(name)), True).alias(name)
                for name in _STRUCTURAL_COLUMNS
            ),
            map_from_entries(sort_array(collect_list(cell))).alias("cells"),
        )
        .drop("row_no")
    )


def _build_catalogue(layout: DataFrame, stored_rows: DataFrame) -> DataFrame:
    typed_count = sum(count(col("cell")[name]) for name in _PARSERS)
    counts = (
        stored_rows.select("table_name", explode("cells").alias("column_name", "cell"))
        .groupBy("table_name", "column_name")
        .agg(count("*").alias("elements"), typed_count.alias("typed"))
    )
    untyped_count = when(
        col("data_type").isin(*_PARSERS), col("elements") - col("typed")
    )
    return layout.join(counts, ["table_name", "column_name"]).select(
        "table_name",
        "parent_table",
        when(isnotnull("data_type"), col("column_name")).alias("column_name"),
        "path",
        "data_type",
        "elements",
        zeroifnull(untyped_count).alias("untyped"),
    )
