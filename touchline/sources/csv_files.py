"""Read and write CSV outputs with headers, in a lossless format compatible with other tools."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StringType, StructType

# Spark's defaults would backslash-escape quotes, trim values and use a T separator in timestamps.
_DIALECT = {"header": True, "escape": '"', "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"}
_WRITING = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# Fail on a wrong field count or a mismatched part file header, rather than misalign columns.
_READING = {"multiLine": True, "mode": "FAILFAST", "enforceSchema": False}

# Multiline CSV files are not splittable, so cap their size. The limit counts fields rather than
# records, because record size grows with the number of columns.
FIELDS_PER_FILE = 4_000_000


def get_csv_path(folder: str, name: str) -> str:
    """Return the path to a table's CSV file or folder of part files."""
    return f"{folder}/{name}.csv"


def build_csv_reader(spark: SparkSession) -> DataFrameReader:
    """Build a strict reader for CSV with a header and quotes escaped by doubling."""
    return spark.read.options(**_DIALECT, **_READING)


def write_csv(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite the CSV table ``name`` in ``folder`` and return a DataFrame that reads it back."""
    max_records = FIELDS_PER_FILE // len(df.columns)
    writer = df.write.options(**_DIALECT, **_WRITING, maxRecordsPerFile=max_records)
    writer.csv(get_csv_path(folder, name), mode="overwrite")
    return read_csv(df.sparkSession, folder, name, df.schema)


def read_csv(
    spark: SparkSession, folder: str, name: str, schema: StructType
) -> DataFrame:
    """Read ``write_csv`` output. Only empty fields become null, so a name like ``NA`` is kept."""
    # Only string columns can contain line breaks, so files without them are splittable.
    has_string_columns = any(field.dataType == StringType() for field in schema)
    return build_csv_reader(spark).csv(
        get_csv_path(folder, name), schema=schema, multiLine=has_string_columns
    )
