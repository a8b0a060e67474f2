"""Each starter's impact on goal margin, adjusted for teammates, opponents and home advantage."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    array_except,
    array_intersect,
    array_repeat,
    col,
    concat,
    lit,
    size,
)

from touchline.functions.gaps import drop_incomplete_rows
from touchline.operators.least_squares import solve_least_squares
from touchline.plans.matches import match_facts
from touchline.scratch import ScratchTable

# Sentinel id for the home advantage coefficient. Player ids in line-ups are far smaller.
_HOME_ADVANTAGE_ID = 2**63 - 1
_STARTERS_PER_MATCH = 22
# Adjacent matches in this sort order share many of their players.
_SORT_COLUMNS = ("league_id", "home_team_id", "match_id")


def player_impact(
    raw_matches: DataFrame, penalty: float, tolerance: float = 1e-4
) -> DataFrame:
    """Return ``player_id``, ``matches``, ``impact`` and ``home_advantage``, within ``tolerance``.

    Fits a ridge regression on the deduplicated complete matches. The goal margin is modelled as
    home advantage plus the home starters' impacts minus the away starters', with an L2 ``penalty``
    on the impacts. A player listed twice in a line-up counts once, and a player listed on both
    sides cancels out.
    """
    if penalty <= 0:
        raise ValueError("Without a positive penalty the impacts are not unique.")

    matches = match_facts(drop_incomplete_rows(raw_matches)).select(
        *_SORT_COLUMNS,
        (col("home_goals").cast("double") - col("away_goals")).alias("value"),
        array_append("home_starters", lit(_HOME_ADVANTAGE_ID)).alias("home"),
        col("away_starters").alias("away"),
    )
    ids_by_weight = {
        1: array_except("home", "away"),
        -1: array_except("away", "home"),
        0: array_intersect("home", "away"),
    }
    weights = (
        array_repeat(lit(w).cast("byte"), size(ids)) for w, ids in ids_by_weight.items()
    )
    terms = {"ids": concat(*ids_by_weight.values()), "weights": concat(*weights)}
    # A lower bound on the system's eigenvalues, so the residual bounds each coefficient's error.
    min_eigenvalue = 1 / (1 + (_STARTERS_PER_MATCH + 1) / penalty)
    with ScratchTable(matches.distinct()) as distinct_matches:
        coefficients = solve_least_squares(
            distinct_matches.withColumns(terms),
            _SORT_COLUMNS,
            penalty,
            _HOME_ADVANTAGE_ID,
            tolerance * min_eigenvalue,
        )
    is_player = col("id") != _HOME_ADVANTAGE_ID
    home_advantage = coefficients.where(~is_player).select("solution").scalar()
    return (
        coefficients.where(is_player)
        .select("id", "observations", "solution", home_advantage)
        .toDF("player_id", "matches", "impact", "home_advantage")
    )
