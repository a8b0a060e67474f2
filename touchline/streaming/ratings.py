"""Streaming jobs over rating snapshots.

Both are plain aggregations, which Spark partially aggregates before the shuffle. Each player needs
only one row of state, however often they are re-rated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, struct

from touchline.functions.gaps import count_missing_per_row
from touchline.functions.moments import moments, sample_stddev
from touchline.functions.parsing import try_parse_timestamp
from touchline.functions.periods import week_start
from touchline.plans.curated import dated_ratings
from touchline.streaming.runner import upsert_streaming_aggregate


def keep_latest_ratings(
    snapshots: DataFrame,
    output_dir: str,
    interval: str | None = None,
    keep_commits: int | None = None,
) -> DataFrame:
    """Maintain each player's latest rating by date, snapshot count and stddev of potential."""
    summary = col("summary")
    latest_ratings = (
        dated_ratings(snapshots)
        .groupBy("player_id")
        .agg(
            F.max(struct("rated_at", "potential", "sprint_speed")).alias("latest"),
            moments(col("potential")).alias("summary"),
        )
        .select(
            "player_id",
            "latest.*",
            summary["n"].alias("snapshots"),
            sample_stddev(summary).alias("variation"),
        )
    )
    return upsert_streaming_aggregate(
        latest_ratings, ["player_id"], output_dir, interval, keep_commits
    )


def stream_weekly_null_counts(
    snapshots: DataFrame,
    output_dir: str,
    interval: str | None = None,
    keep_commits: int | None = None,
) -> DataFrame:
    """Maintain weekly counts of rows, incomplete rows and nulls. Late rows update their week."""
    week = week_start(try_parse_timestamp(col("date"))).alias("week_start")
    weekly_counts = (
        snapshots.select(week, count_missing_per_row(snapshots).alias("gaps"))
        .where(isnotnull("week_start"))
        .groupBy("week_start")
        .agg(
            count("*").alias("row_count"),
            count_if(col("gaps") > 0).alias("incomplete_rows"),
            F.sum("gaps").alias("null_count"),
        )
    )
    return upsert_streaming_aggregate(
        weekly_counts, ["week_start"], output_dir, interval, keep_commits
    )
