"""Inclusion dependency profiling: value overlap for all column pairs across a set of tables.

Cells are grouped by value once to find the columns containing each value. Values that occur in the
same set of columns are then aggregated, and only those few sets are exploded into pairs. This costs
one distinct count, whereas a join per pair would be quadratic in the number of columns.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    inline,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, IntegralType, StructField

from touchline.functions.gaps import quote_identifier
from touchline.operators.unions import union_all

# Sentinel column index used to count a table's rows in the same pass as its values.
_ROW_COUNT_SENTINEL = -1


def column_overlaps(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return a row per ordered pair of distinct columns sharing a value, within or across tables.

    The output columns are ``from_table``, ``from_column``, ``to_table``, ``to_column`` and

    - ``shared_values``, the number of distinct values present in both columns;
    - ``coverage``, the fraction of non-missing source cells whose value occurs in the target;
    - ``uniqueness``, the target column's distinct count divided by its table's row count.

    Rows are deduplicated and missing values are ignored. Integers and floats compare by exact
    value. Other values match only within the same type, and strings must match exactly.
    """
    cells = union_all(
        *(_cells(df, table_index) for table_index, df in enumerate(tables.values()))
    )
    occurrence = struct(struct("table", "column").alias("at"), "count")
    pairs = (
        cells.groupBy(*cells.columns)
        .count()
        .groupBy("whole", "fraction", "text")
        .agg(sort_array(collect_list(occurrence)).alias("holders"))
        .select(col("holders.at").alias("together"), inline("holders"))
        .groupBy("together", col("at").alias("source"))
        .agg(count("*").alias("shared_values"), F.sum("count").alias("cells"))
        .withColumn("target", explode("together"))
        .groupBy("source", "target")
        .agg(*(F.sum(name).alias(name) for name in ("shared_values", "cells")))
    )

    def get_partition_metric(
        metric: str, partition_key: str, condition: Column
    ) -> Column:
        return F.max(when(condition, col(metric))).over(
            Window.partitionBy(partition_key)
        )

    def resolve_names(side: str, prefix: str) -> list[Column]:
        table_index = col(f"{side}.table")
        column_index = col(f"{side}.column")
        column_names = array(*(lit(df.columns) for df in tables.values()))
        return [
            lit(list(tables))[table_index].alias(f"{prefix}_table"),
            column_names[table_index][column_index].alias(f"{prefix}_column"),
        ]

    is_self_pair = col("source") == col("target")
    is_sentinel = col("target.column") == _ROW_COUNT_SENTINEL
    row_count = get_partition_metric(
        "cells", "target.table", is_self_pair & is_sentinel
    )
    ratios = {
        "coverage": col("cells")
        / get_partition_metric("cells", "source", is_self_pair),
        "uniqueness": get_partition_metric("shared_values", "target", is_self_pair)
        / row_count,
    }
    return (
        pairs.withColumns(ratios)
        .where(~is_self_pair & ~is_sentinel)
        .select(
            *resolve_names("source", "from"),
            *resolve_names("target", "to"),
            "shared_values",
            *ratios,
        )
    )


def _cells(df: DataFrame, table_index: int) -> DataFrame:
    """Unpivot non-missing cells to ``table``, ``column`` and value, plus one sentinel per row."""
    cell_structs = [
        _cell_struct_sql(i, **_normalised_value_sql(field))
        for i, field in enumerate(df.schema)
    ]
    unpivoted = df.distinct().selectExpr(
        f"inline(array({', '.join([_cell_struct_sql(_ROW_COUNT_SENTINEL), *cell_structs])}))"
    )
    has_value = isnotnull("whole") | isnotnull("fraction") | isnotnull("text")
    return unpivoted.where(
        has_value | (col("column") == _ROW_COUNT_SENTINEL)
    ).withColumn("table", lit(table_index))


def _cell_struct_sql(
    column: int, whole: str = "NULL", fraction: str = "NULL", text: str = "NULL"
) -> str:
    return (
        f"struct({column} AS column, bigint({whole}) AS whole, double({fraction}) AS fraction,"
        f" string({text}) AS text)"
    )


def _normalised_value_sql(field: StructField) -> dict[str, str]:
    name = quote_identifier(field.name)
    if isinstance(field.dataType, IntegralType):
        return {"whole": name}
    if not isinstance(field.dataType, (DoubleType, FloatType)):
        return {"text": f"'{field.dataType.typeName()}:' || string({name})"}
    is_integral = (
        f"{name} = rint({name}) AND {name} >= -pow(2, 63) AND {name} < pow(2, 63)"
    )
    return {
        "whole": f"if({is_integral}, {name}, NULL)",
        "fraction": f"if({is_integral} OR isnan({name}), NULL, {name})",
    }
