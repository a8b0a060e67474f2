"""Range partitioning and file pruning for Parquet folders with an integer key column.

Each shuffle partition produces one file, or several if the session limits records per file. In
that case a key's rows may span multiple files, whose ranges overlap at that key.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.folders import is_file

# The leading underscore makes table readers skip this subfolder.
_INDEX_PATH = "_index/ranges"


def partition_by_key_range(df: DataFrame, column: str) -> DataFrame:
    """Range-partition and sort ``df`` by ``column``, so each output file covers one key range."""
    return df.repartitionByRange(column).sortWithinPartitions(column)


def find_files_for_keys(folder: str, keys: DataFrame, column: str) -> list[str]:
    """Return files whose range contains any of ``keys``. Builds the min/max index on first use."""
    spark = keys.sparkSession
    index_path = f"{folder}/{_INDEX_PATH}"
    if not is_file(spark, f"{index_path}/_SUCCESS"):
        rows_by_file = (
            spark.read.schema(f"{column} long")
            .parquet(folder)
            .groupBy("_metadata.file_name")
        )
        file_stats = rows_by_file.agg(
            F.min(column).alias("low"), F.max(column).alias("high")
        )
        file_stats.write.parquet(index_path, mode="append")
    ranges = (
        spark.read.schema("low long, high long, file_name string")
        .parquet(index_path)
        .collect()
    )
    if not ranges:
        return []
    min_keys, max_keys, file_names = map(np.array, zip(*sorted(set(ranges))))

    def find_file_indices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_keys = np.sort(batch[column].drop_null().to_numpy())
            has_key_in_range = np.searchsorted(sorted_keys, min_keys) < np.searchsorted(
                sorted_keys, max_keys, "right"
            )
            yield pa.record_batch({"number": np.flatnonzero(has_key_in_range)})

    file_indices = (
        keys.select(column)
        .mapInArrow(find_file_indices, "number long")
        .distinct()
        .collect()
    )
    return [f"{folder}/{file_names[row.number]}" for row in file_indices]
