"""Column expressions for match results, league points and lineups."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

# Result labels in the curated matches table: the home team won, lost or drew.
HOME_WIN = "Ganado"
AWAY_WIN = "Perdido"
DRAW = "Empate"

WIN_POINTS, DRAW_POINTS = 3, 1


def result_label(home_goals: Column, away_goals: Column) -> Column:
    """Return the result from the home team's perspective, or null if either score is missing."""
    return (
        when(home_goals > away_goals, HOME_WIN)
        .when(home_goals < away_goals, AWAY_WIN)
        .when(home_goals == away_goals, DRAW)
    )


def points(margin: Column) -> Column:
    """Return a team's league points for a match with goal difference ``margin``."""
    return when(margin > 0, WIN_POINTS).when(margin == 0, DRAW_POINTS).otherwise(0)


def starter_ids(slot_columns: Sequence[str]) -> Column:
    """Combine lineup columns into an array of player IDs, with null for empty slots."""
    id_exprs = ", ".join(
        f"IF(isnan({col}), NULL, CAST({col} AS BIGINT))" for col in slot_columns
    )
    return expr(f"array({id_exprs})")
