"""Helpers for reading file streams and writing streaming queries to tables.

Every job checkpoints to ``<output_dir>/checkpoint`` and resumes from there. Without an ``interval``
it processes the available data and returns; with one, such as ``"1 minute"``, it keeps running.
Reports may arrive years late and must not be dropped, so no job uses a watermark.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from touchline.folders import list_child_names, hadoop_path, is_file
from touchline.sources.keyed_table import KeyedTable

BYTES_PER_BATCH = 64 * 2**30

_OWNER_MARKER_PREFIX = "_stream-"

# State is never evicted, so store it on disk and checkpoint only each batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read a folder of incoming Parquet files, or a single Parquet file, as a stream."""
    if is_file(spark, path):
        # The file source accepts only folders and glob patterns.
        folder, separator, file_name = path.rpartition("/")
        path = f"{folder}{separator}{{{file_name}}}"
    # By default Spark skips new files with a timestamp over a week older than the latest file's.
    options = {"maxBytesPerTrigger": bytes_per_batch, "maxFileAge": "36500d"}
    return spark.readStream.schema(schema).options(**options).parquet(path)


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily set defaults for unset state store configs, which a query copies on start."""
    unset_keys = [
        name for name in _STATE_SETTINGS if spark.conf.get(name, None) is None
    ]
    for name in unset_keys:
        spark.conf.set(name, _STATE_SETTINGS[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)


def run_stream(
    spark: SparkSession, writer: DataStreamWriter, output_dir: str, interval: str | None
) -> None:
    """Start a streaming query and await termination, propagating any failure.

    The query id is recorded in ``<output_dir>/table``. A query with a different checkpoint is
    rejected, because its batch ids would restart and be mistaken for replays.
    """
    table_path = f"{output_dir}/table"
    checkpoint_path = f"{output_dir}/checkpoint"
    owner_markers = [
        name
        for name in list_child_names(spark, table_path)
        if name.startswith(_OWNER_MARKER_PREFIX)
    ]
    if owner_markers and owner_markers != [
        f"{_OWNER_MARKER_PREFIX}{_read_stream_id(spark, checkpoint_path)}"
    ]:
        raise ValueError(
            f"{table_path} was written by another stream than the one in {checkpoint_path}."
        )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = writer.option("checkpointLocation", checkpoint_path).trigger(**trigger)
    with _apply_state_store_defaults(spark):
        query = writer.start()
    try:
        file_system, marker_path = hadoop_path(
            spark, f"{table_path}/{_OWNER_MARKER_PREFIX}{query.id}"
        )
        file_system.createNewFile(marker_path)
        query.awaitTermination()
    finally:
        query.stop()


def _read_stream_id(spark: SparkSession, checkpoint_path: str) -> str | None:
    path = f"{checkpoint_path}/metadata"
    return (
        spark.read.json(path, "id string").first().id if is_file(spark, path) else None
    )


def upsert_streaming_aggregate(
    aggregate_df: DataFrame,
    key_columns: list[str],
    output_dir: str,
    interval: str | None,
    keep_commits: int | None,
) -> DataFrame:
    """Upsert a streaming aggregate into the ``KeyedTable`` at ``<output_dir>/table`` and return it.

    Each batch commits only the keys it changed, under its batch id, so replays are idempotent.
    """
    spark = aggregate_df.sparkSession
    table = KeyedTable(
        spark, f"{output_dir}/table", key_columns, keep_commits=keep_commits
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.is_repeat(batch_id):
            # The rows are already committed, but the batch must run for Spark to save its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.commit(batch_df, number=batch_id)

    writer = aggregate_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    run_stream(spark, writer, output_dir, interval)
    return (
        table.read()
        if table.exists()
        else spark.createDataFrame([], aggregate_df.schema)
    )
