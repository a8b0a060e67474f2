"""Read and write the tables in a folder by name."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.schemas import CURATED_SCHEMAS, RAW_SCHEMAS
from touchline.sources.csv_exports import DEFAULT_FORMAT, ExportFormat, read_export
from touchline.sources.csv_files import get_csv_path, read_csv

Tables = Mapping[str, DataFrame]


class LazyTables(Tables):
    """A mapping that loads tables on first access, so that a job lists only the files it reads."""

    def __init__(self, names: Iterable[str], open_table: Callable[[str], DataFrame]):
        self._names = tuple(names)
        self._open_table = cache(open_table)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        return self._open_table(name)

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def get_parquet_path(folder: str, name: str) -> str:
    """Return the path to a table's Parquet file or folder of part files."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table with its stored schema."""
    return spark.read.parquet(get_parquet_path(folder, name))


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame that reads it back."""
    path = get_parquet_path(folder, name)
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so that reading it needs no Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def read_raw_parquet(spark: SparkSession, folder: str) -> Tables:
    """Lazily read the six raw tables from Parquet."""
    return LazyTables(RAW_SCHEMAS, lambda name: read_table(spark, folder, name))


def read_raw_csv(
    spark: SparkSession, folder: str, export_format: ExportFormat = DEFAULT_FORMAT
) -> Tables:
    """Lazily read the six raw tables from CSV exports."""

    def load_table(name: str) -> DataFrame:
        path = get_csv_path(folder, name)
        single_line = name in export_format.single_line_tables
        return read_export(
            spark,
            path,
            RAW_SCHEMAS[name],
            export_format.missing_markers,
            single_line,
            export_format.spread,
        )

    return LazyTables(RAW_SCHEMAS, load_table)


def read_curated_csv(spark: SparkSession, folder: str) -> Tables:
    """Lazily read the curation job's eight output tables with their schemas."""
    return LazyTables(
        CURATED_SCHEMAS,
        lambda name: read_csv(spark, folder, name, CURATED_SCHEMAS[name]),
    )
