"""K-means clustering of players by height, weight and ratings."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, stddev_pop, when

from touchline.functions.gaps import drop_incomplete_rows
from touchline.models.training import training_set, with_feature_vector
from touchline.schemas import RATING_SCORES
from touchline.scratch import ScratchTable

FEATURES = ("height", "weight", *(f"mean_{score}" for score in RATING_SCORES))

# Stop once no centroid moves by more than this fraction of a standard deviation.
_TOLERANCE = 5e-3
_MAX_ITERATIONS = 200


def player_clusters(
    players: DataFrame, raw_attributes: DataFrame, num_clusters: int = 4
) -> DataFrame:
    """Return the ``FEATURES`` and ``cluster`` of each curated player with a complete snapshot.

    Features are standardised to mean 0 and variance 1, so that none dominates because of its scale.
    """
    mean_ratings = (
        drop_incomplete_rows(raw_attributes)
        .groupBy(col("player_api_id").alias("player_id"))
        .agg(*(avg(score).alias(f"mean_{score}") for score in RATING_SCORES))
    )
    profiles = ScratchTable(
        players.join(mean_ratings, "player_id").select("player_id", *FEATURES),
        **{f"{name}_centre": avg(name) for name in FEATURES},
        **{f"{name}_spread": _stddev_or_null(name) for name in FEATURES},
    )
    if not any(profiles.metrics[f"{name}_spread"] for name in FEATURES):
        # MLlib needs at least two distinct points.
        return profiles.rows.withColumn("cluster", lit(0).cast("long"))

    scaled_features = {
        f"scaled_{name}": _standardise_feature(name, profiles.metrics)
        for name in FEATURES
    }
    scaled_df = profiles.rows.withColumns(scaled_features)
    with training_set(scaled_df, profiles.count, scaled_features) as vectors:
        model = KMeans(
            k=num_clusters, seed=0, tol=_TOLERANCE, maxIter=_MAX_ITERATIONS
        ).fit(vectors)
    return model.transform(with_feature_vector(scaled_df, scaled_features)).select(
        "player_id", *FEATURES, col("prediction").cast("long").alias("cluster")
    )


def _stddev_or_null(name: str) -> Column:
    return when(F.min(name) < F.max(name), stddev_pop(name))


def _standardise_feature(name: str, metrics: dict[str, float | None]) -> Column:
    """Return the feature's z-score, or 0 if the feature is constant."""
    mean = metrics[f"{name}_centre"]
    stddev = metrics[f"{name}_spread"]
    if not stddev:
        return lit(0.0)
    # Cast to float to drop the low-order bits, which depend on row order.
    return (col(name).cast("double") - lit(mean).cast("float")) / lit(stddev).cast(
        "float"
    )
