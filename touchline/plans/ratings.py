"""Rating history analyses: validity periods, year-over-year changes and distributions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnotnull,
    lag,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from touchline.functions.gaps import drop_incomplete_rows
from touchline.functions.parsing import try_parse_timestamp
from touchline.operators.ordered import prepare_ordered_rows, nearest_non_null
from touchline.operators.tasks import repartition_by_row_count, with_salt
from touchline.schemas import RATING_SCORES

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
QUANTILE_ACCURACY = 1000


def dated_snapshots(raw_attributes: DataFrame, *extra_columns: str) -> DataFrame:
    """Return deduplicated snapshots with a player id and parseable date, plus ``extra_columns``.

    Scores may be missing.
    """
    snapshots = raw_attributes.distinct().select(
        col("player_api_id").alias("player_id"),
        try_parse_timestamp(col("date")).alias("rated_at"),
        *RATING_SCORES,
        *extra_columns,
    )
    return drop_incomplete_rows(snapshots, ["player_id", "rated_at"])


def rating_periods(ratings: DataFrame) -> DataFrame:
    """Collapse each player's curated ratings into validity periods of unchanged values (SCD Type 2).

    Timestamp ties are broken by highest rating. ``valid_to`` is exclusive, and null for the
    current period.
    """
    scores = col("scores")
    snapshots = ratings.groupBy("player_id", col("rated_at").alias("valid_from")).agg(
        F.max(struct("potential", "sprint_speed")).alias("scores")
    )
    return (
        prepare_ordered_rows(snapshots, ["player_id"], ["valid_from"])
        .before(previous=nearest_non_null(scores))
        .where(~scores.eqNullSafe(col("previous")))
        .after(valid_to=nearest_non_null(col("valid_from")))
        .rows.select("player_id", "valid_from", "valid_to", "scores.*")
    )


def yearly_development(raw_attributes: DataFrame) -> DataFrame:
    """Compute each player's yearly mean potential and shot power, with year-over-year changes."""
    row_count = raw_attributes.count()
    score_columns = ("potential", "shot_power")
    # Salt and pre-aggregate to handle skew, since one player may have a large share of the rows.
    # Size for twice the row count: tasks hold each row once to deduplicate and once to aggregate.
    salted = with_salt(
        raw_attributes, 2 * row_count, "player_api_id", "date", *score_columns
    )
    partial_aggregates = (
        dated_snapshots(salted, "salt")
        .groupBy("salt", "player_id", F.year("rated_at").cast("long").alias("year"))
        .agg(
            count("*").alias("snapshots"),
            *(F.sum(col(score).cast("double")).alias(score) for score in score_columns),
            *(count(score).alias(f"n_{score}") for score in score_columns),
        )
    )
    mean_exprs = (
        try_divide(F.sum(score), F.sum(f"n_{score}")).alias(f"mean_{score}")
        for score in score_columns
    )
    yearly_means = (
        repartition_by_row_count(partial_aggregates, row_count, "player_id")
        .groupBy("player_id", "year")
        .agg(F.sum("snapshots").alias("snapshots"), *mean_exprs)
    )
    # Each player now has one row per year, so snapshot skew does not affect this window.
    player_window = Window.partitionBy("player_id").orderBy("year")

    def compute_yoy_change(mean_column: str) -> Column:
        is_consecutive_year = lag("year").over(player_window) == col("year") - 1
        return when(
            is_consecutive_year, col(mean_column) - lag(mean_column).over(player_window)
        )

    return yearly_means.withColumns(
        {
            "potential_change": compute_yoy_change("mean_potential"),
            "shot_power_change": compute_yoy_change("mean_shot_power"),
        }
    )


def yearly_quantiles(raw_attributes: DataFrame) -> DataFrame:
    """Approximate the ``QUANTILES`` of each score per calendar year, within 0.1% rank error."""
    year = F.year(try_parse_timestamp(col("date"))).cast("long").alias("year")
    summaries = [
        struct(
            lit(score).alias("attribute"),
            count(score).alias("value_count"),
            percentile_approx(score, list(QUANTILES.values()), QUANTILE_ACCURACY).alias(
                "values"
            ),
        )
        for score in RATING_SCORES
    ]
    quantiles = [
        col("values")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return (
        raw_attributes.groupBy(year)
        .agg(array(*summaries).alias("summaries"))
        .select("year", inline("summaries"))
        .where(isnotnull("year") & (col("value_count") > 0))
        .select("year", "attribute", "value_count", *quantiles)
    )
