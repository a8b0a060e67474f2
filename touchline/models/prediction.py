"""Prediction of home win, draw and away win probabilities."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count_if,
    exp,
    explode,
    greatest,
    lit,
    when,
    zeroifnull,
)

from touchline.functions.football import AWAY_WIN, DRAW, HOME_WIN, result_label
from touchline.models.training import linear_score, training_set
from touchline.operators.as_of import aggregate_as_of
from touchline.operators.ordered import total
from touchline.plans.curated import dated_ratings
from touchline.plans.lineups import lineup_strength
from touchline.plans.matches import dated_sides, side_lineups
from touchline.scratch import ScratchTable, materialize

_PROBABILITY_COLUMNS = {HOME_WIN: "p_home", DRAW: "p_draw", AWAY_WIN: "p_away"}
_FEATURES = ("mean_potential", "mean_sprint_speed", "mean_margin")

# Smooth each team's mean margin with a prior of this many draws to down-weight its first results.
_PRIOR_MATCHES = 10
_RIDGE_PENALTY = 1e-3
_MIN_LOG_ODDS = -30.0


def predict_results(
    raw_matches: DataFrame, raw_attributes: DataFrame, train_before: date
) -> DataFrame:
    """Return ``result`` and predicted probabilities for complete matches from ``train_before`` on.

    A multinomial logistic regression is trained on the earlier matches. Features are home-away
    differences in starter ratings and prior goal margins, all from strictly before kick-off.
    """
    is_training_row = col("played_at").cast("date") < lit(train_before)
    feature_table = ScratchTable(
        _build_feature_differences(raw_matches, raw_attributes),
        examples=count_if(is_training_row),
    )
    logits = _fit_log_odds(
        feature_table.rows.where(is_training_row), feature_table.metrics["examples"]
    )
    max_logit = greatest(*logits)
    odds = [exp(greatest(logit - max_logit, lit(_MIN_LOG_ODDS))) for logit in logits]
    total_odds = sum(map(col, _PROBABILITY_COLUMNS.values()))
    return (
        feature_table.rows.where(~is_training_row)
        .withColumns(dict(zip(_PROBABILITY_COLUMNS.values(), odds)))
        .select(
            "match_id",
            "result",
            *((col(c) / total_odds).alias(c) for c in _PROBABILITY_COLUMNS.values())
        )
    )


def _build_feature_differences(
    raw_matches: DataFrame, raw_attributes: DataFrame
) -> DataFrame:
    """Return one row per match with its result and each feature's home value minus away value."""
    match_sides = materialize(
        side_lineups(
            dated_sides(raw_matches), "team_id", "played_at", "goals", "conceded"
        )
    )
    strength = lineup_strength(
        match_sides, dated_ratings(raw_attributes), include_kick_off=False
    )

    def get_side_value(name: str, is_home: bool) -> Column:
        return F.max(when(col("is_home") == is_home, col(name)))

    differences = [
        zeroifnull(get_side_value(f, True) - get_side_value(f, False)).alias(f)
        for f in _FEATURES
    ]
    result = result_label(get_side_value("goals", True), get_side_value("goals", False))
    return (
        strength.unionByName(
            _compute_prior_margins(match_sides), allowMissingColumns=True
        )
        .groupBy("match_id")
        .agg(
            F.max("played_at").alias("played_at"), result.alias("result"), *differences
        )
    )


def _compute_prior_margins(match_sides: DataFrame) -> DataFrame:
    margin = col("margin")
    prior_totals = aggregate_as_of(
        match_sides.select("match_id", "is_home", "team_id", "played_at"),
        match_sides.select(
            "team_id", "played_at", (col("goals") - col("conceded")).alias("margin")
        ),
        "team_id",
        "played_at",
        {"margins": total(margin), "played": total(margin.isNotNull().cast("long"))},
        inclusive=False,
    )
    mean_margin = col("margins") / (col("played") + _PRIOR_MATCHES)
    return prior_totals.select(
        "match_id", "is_home", "played_at", mean_margin.alias("mean_margin")
    )


def _fit_log_odds(train_df: DataFrame, row_count: int) -> list[Column]:
    """Fit the model and return each result's log-odds, in ``_PROBABILITY_COLUMNS`` order."""
    classes = lit(list(_PROBABILITY_COLUMNS))
    # Add one all-zero row per class so that even unseen results get a non-zero probability.
    smoothing_df = train_df.sparkSession.range(1).select(
        explode(classes).alias("result"), *(lit(0.0).alias(name) for name in _FEATURES)
    )
    labelled = train_df.unionByName(smoothing_df, allowMissingColumns=True).withColumn(
        "label", array_position(classes, col("result")) - 1
    )
    with training_set(labelled, row_count, _FEATURES, "label") as vectors:
        model = LogisticRegression(family="multinomial", regParam=_RIDGE_PENALTY).fit(
            vectors
        )
    class_params = zip(
        model.coefficientMatrix.toArray(), model.interceptVector.toArray()
    )
    return [
        linear_score(_FEATURES, weights, intercept)
        for weights, intercept in class_params
    ]
