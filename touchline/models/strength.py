"""Opponent-adjusted team strength (Colley's matrix method)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from touchline.operators.linear_system import solve
from touchline.plans.matches import scored_matches, explode_sides
from touchline.scratch import ScratchTable, materialize

AVERAGE_STRENGTH = 0.5


def opponent_adjusted_strength(
    raw_matches: DataFrame, tolerance: float = 1e-5
) -> DataFrame:
    """Return each team's record over all leagues and seasons and its strength within ``tolerance``.

    The strengths solve ``(2 + matches) * strength = 1 + (wins - losses) / 2 + sum of opponent
    strength over matches``. The matrix is diagonally dominant by a margin of 2, so the error in
    any strength is at most half the largest residual.
    """
    head_to_head = (
        explode_sides(scored_matches(raw_matches))
        .groupBy("team_id", "opponent_id")
        .agg(
            count("*").alias("matches"),
            count_if("won").alias("wins"),
            count_if(col("goals") < col("conceded")).alias("losses"),
        )
    )
    with ScratchTable(head_to_head) as pairs:
        count_columns = ("matches", "wins", "losses")
        team_records = materialize(
            pairs.groupBy("team_id").agg(*(F.sum(c).alias(c) for c in count_columns))
        )
        # Solve for deviations from the average strength, which cancels the constant term 1.
        equations = team_records.select(
            col("team_id").alias("id"),
            (2 + col("matches")).alias("diagonal"),
            ((col("wins") - col("losses")) / 2).alias("target"),
        )
        edges = pairs.select("team_id", "opponent_id", "matches").toDF(
            "id", "other", "weight"
        )
        deviations = solve(equations, edges, max_residual=2 * tolerance)
    strengths = deviations.select(
        col("id").alias("team_id"),
        (AVERAGE_STRENGTH + col("solution")).alias("strength"),
    )
    return team_records.join(strengths, "team_id")
