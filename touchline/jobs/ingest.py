"""Ingest the provider's CSV files. Invalid delivered records are quarantined with a reason."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, when
from pyspark.sql.types import StructType

from touchline.functions.gaps import has_missing_value
from touchline.operators.profile import count_rows_by_table
from touchline.plans.curated import build_players
from touchline.schemas import (
    CURATED_SCHEMAS,
    DELIVERED_MATCHES_SCHEMA,
    DELIVERED_RATINGS_SCHEMA,
    RATING_SCORES,
    RAW_SCHEMAS,
)
from touchline.scratch import ScratchTable
from touchline.sources.csv_exports import DEFAULT_FORMAT, ExportFormat
from touchline.sources.deliveries import LINEAGE_COLUMNS, read_deliveries
from touchline.sources.keyed_table import KeyedTable
from touchline.sources.tables import read_raw_csv, write_table

# A player's latest record is chosen by arrival time, then by file ID, then by position in the file.
_RECORD_ORDER_COLUMNS = ("received_at", "file_id", "record_no")


def import_exports(
    spark: SparkSession,
    raw_dir: str,
    data_dir: str,
    form: ExportFormat = DEFAULT_FORMAT,
) -> DataFrame:
    """Write the six CSV exports, typed but uncleaned, to the Parquet tables that queries read."""
    exports = read_raw_csv(spark, raw_dir, form)
    return count_rows_by_table(
        {name: write_table(exports[name], data_dir, name) for name in exports}
    )


def _materialize_records(records: DataFrame) -> ScratchTable:
    """Materialize records for two downstream writes, keeping raw text only for rejected ones."""
    return ScratchTable(
        records.withColumn("record", when(isnotnull("problem"), col("record")))
    )


def _get_rejected_records(records: DataFrame) -> DataFrame:
    with_reason = records.select(
        *LINEAGE_COLUMNS, col("problem").alias("reason"), "record"
    )
    return with_reason.where(isnotnull("reason"))


def _ingest_subject(
    deliveries: DataFrame, subject: str, schema: StructType, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    with _materialize_records(read_deliveries(deliveries, subject, schema)) as records:
        valid_records = records.where(isnull("problem")).drop("record", "problem")
        accepted = write_table(valid_records, output_dir, f"delivered_{subject}")
        return accepted, write_table(
            _get_rejected_records(records), output_dir, f"quarantined_{subject}"
        )


def ingest_matches(deliveries: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite ``delivered_matches`` and ``quarantined_matches``; return the accepted records."""
    accepted, _ = _ingest_subject(
        deliveries, "matches", DELIVERED_MATCHES_SCHEMA, output_dir
    )
    return accepted.select("file_id", *DELIVERED_MATCHES_SCHEMA.names)


def ingest_ratings(deliveries: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite ``delivered_ratings`` and ``quarantined_ratings``; return each record's ``status``.

    The status is ``ok``, ``incomplete``, or the quarantine reason. Quarantined records have nulls
    in all value columns.
    """
    accepted, rejected = _ingest_subject(
        deliveries, "ratings", DELIVERED_RATINGS_SCHEMA, output_dir
    )
    is_incomplete = has_missing_value(accepted, DELIVERED_RATINGS_SCHEMA.names)
    accepted_with_status = accepted.select(
        "file_id",
        when(is_incomplete, "incomplete").otherwise("ok").alias("status"),
        col("player_api_id").alias("player_id"),
        col("date").alias("rated_at"),
        *RATING_SCORES,
    )
    rejected_with_status = rejected.select("file_id", col("reason").alias("status"))
    return accepted_with_status.unionByName(
        rejected_with_status, allowMissingColumns=True
    )


def upsert_players(
    raw_players: DataFrame, deliveries: DataFrame, output_dir: str
) -> DataFrame:
    """Upsert delivered records into ``players``, which is initialised from ``raw_players``.

    Rows are versioned by their source record, so files may be loaded twice or out of order.
    Rejected records accumulate in ``quarantined_players``. Returns the table, with a null
    ``file_id`` for players that no delivery has updated.
    """
    spark = deliveries.sparkSession
    schema = RAW_SCHEMAS["raw_players"]
    delivered = read_deliveries(deliveries, "players", schema)
    reject_reason = coalesce(
        "problem", when(has_missing_value(delivered, schema.names), "incomplete")
    )
    table = KeyedTable(
        spark, f"{output_dir}/players", ["player_id"], version=_RECORD_ORDER_COLUMNS
    )
    quarantine = KeyedTable(
        spark, f"{output_dir}/quarantined_players", ["file_id", "record_no"]
    )
    with _materialize_records(
        delivered.withColumn("problem", reject_reason)
    ) as records:
        quarantine.commit(_get_rejected_records(records))
        valid_records = (
            records.where(isnull("problem"))
            .select(*schema.names, *LINEAGE_COLUMNS)
            .withColumnRenamed("player_api_id", "player_id")
        )
        table.initialise(build_players(raw_players).to(valid_records.schema))
        table.upsert(valid_records)
    return table.read().select(*CURATED_SCHEMAS["players"].names, "file_id")
