"""Imputation of missing potential ratings."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from touchline.models.training import linear_score, with_feature_vector
from touchline.operators.as_of import aggregate_as_of
from touchline.operators.ordered import nearest_non_null, total
from touchline.plans.ratings import dated_snapshots
from touchline.scratch import ScratchTable

_OTHER_SCORES = ("sprint_speed", "shot_power")
# Just enough regularisation to keep the normal equations solvable with collinear features.
_RIDGE_PENALTY = 1e-4


def impute_potential(raw_attributes: DataFrame, train_before: date) -> DataFrame:
    """Return each distinct snapshot with an ``estimate`` of its potential and ``filled_potential``.

    A linear model is trained on the rated snapshots before ``train_before``. Its features use the
    snapshot's other scores and the player's strictly earlier potentials, so known values from that
    date onwards can be used for evaluation without target leakage.
    """
    snapshots = dated_snapshots(raw_attributes)
    features = _build_features()
    is_training_row = isnotnull("potential") & (
        col("rated_at").cast("date") < lit(train_before)
    )
    feature_table = ScratchTable(
        _with_history(snapshots)
        .withColumns(features)
        .select(*snapshots.columns, *features),
        examples=count_if(is_training_row),
    )
    if not feature_table.metrics["examples"]:
        raise ValueError(f"There is no potential before {train_before} to learn from.")

    regression = LinearRegression(
        labelCol="potential", solver="normal", regParam=_RIDGE_PENALTY
    )
    model = regression.fit(
        with_feature_vector(feature_table.rows.where(is_training_row), features)
    )
    estimate = linear_score(features, model.coefficients, model.intercept)
    return feature_table.rows.select(
        *snapshots.columns, estimate.alias("estimate")
    ).withColumn(
        "filled_potential", coalesce(col("potential").cast("double"), "estimate")
    )


def _with_history(snapshots: DataFrame) -> DataFrame:
    """Add the player's ``latest`` prior rated snapshot and the sum and count of prior potentials."""
    known_scores = col("known")
    rated_snapshots = snapshots.where(isnotnull("potential")).select(
        "player_id", "rated_at", struct("potential", *_OTHER_SCORES).alias("known")
    )
    aggregations = {
        "latest": nearest_non_null(known_scores),
        "earlier_sum": total(known_scores["potential"]),
        "earlier_count": total(known_scores.isNotNull().cast("long")),
    }
    return aggregate_as_of(
        snapshots,
        rated_snapshots,
        "player_id",
        "rated_at",
        aggregations,
        inclusive=False,
        tiebreak=["known"],
    )


def _build_features() -> dict[str, Column]:
    """Build two disjoint feature sets: one for snapshots with history, one for first snapshots."""
    latest = col("latest")
    is_first = latest.isNull()
    features = {
        "latest_potential": latest["potential"],
        "mean_potential": try_divide("earlier_sum", "earlier_count"),
        "is_first": is_first,
    }
    for score in _OTHER_SCORES:
        features[f"{score}_change"] = col(score) - latest[score]
        features[f"first_{score}"] = when(is_first, col(score))
        features[f"first_lacks_{score}"] = is_first & isnull(score)
    return {name: zeroifnull(value.cast("double")) for name, value in features.items()}
