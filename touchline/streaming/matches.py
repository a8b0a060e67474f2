"""Streaming jobs over match reports. Reports with the same match id are treated as duplicates."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull

from touchline.functions.gaps import drop_incomplete_rows
from touchline.functions.parsing import try_parse_timestamp
from touchline.plans.curated import build_matches
from touchline.plans.matches import (
    SCORELINE_COLUMNS,
    explode_starters,
    match_facts,
    explode_sides,
    team_lineups,
)
from touchline.schemas import CURATED_SCHEMAS
from touchline.streaming.runner import upsert_streaming_aggregate, run_stream


def _deduplicate_matches(matches: DataFrame) -> DataFrame:
    """Deduplicate by match id, however late duplicates arrive. The state holds every id seen.

    Unlike in batch, streaming ``dropDuplicates`` does no partial aggregation before the shuffle,
    so a heavily duplicated match would cause skew. Each Arrow batch is deduplicated locally first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _ids, first_indices = np.unique(batch["match_id"], return_index=True)
            yield batch.take(first_indices)

    return matches.mapInArrow(deduplicate_batches, matches.schema).dropDuplicates(
        ["match_id"]
    )


def keep_curated_matches(
    reports: DataFrame, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Deduplicate complete, dated matches and append them as Parquet to ``<output_dir>/table``."""
    spark = reports.sparkSession
    path = f"{output_dir}/table"
    dated_matches = build_matches(reports, try_parse_timestamp).where(
        isnotnull("played_at")
    )
    writer = (
        _deduplicate_matches(dated_matches)
        .writeStream.format("parquet")
        .option("path", path)
    )
    run_stream(spark, writer, output_dir, interval)
    return spark.read.schema(CURATED_SCHEMAS["matches"]).parquet(path)


def keep_rosters(
    reports: DataFrame,
    output_dir: str,
    interval: str | None = None,
    keep_commits: int | None = None,
) -> DataFrame:
    """Maintain each player's start count and first and last match time, per team and season."""
    key_columns = CURATED_SCHEMAS["rosters"].names
    matches = _deduplicate_matches(
        match_facts(drop_incomplete_rows(reports))
        .where(isnotnull("played_at"))
        .select(
            "match_id",
            "season",
            "played_at",
            *SCORELINE_COLUMNS,
            "home_starters",
            "away_starters",
        )
    )
    rosters = (
        explode_starters(team_lineups(explode_sides(matches), "season", "played_at"))
        .groupBy(*key_columns)
        .agg(
            count("*").alias("starts"),
            F.min("played_at").alias("first_at"),
            F.max("played_at").alias("last_at"),
        )
    )
    return upsert_streaming_aggregate(
        rosters, key_columns, output_dir, interval, keep_commits
    )
