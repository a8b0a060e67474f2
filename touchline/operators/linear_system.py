"""Conjugate gradient solver for sparse linear systems.

Uses the recurrences of Chronopoulos and Gear (1989) with a diagonal preconditioner. They need one
matrix-vector product and one reduction per iteration, so each iteration is a single Spark write
and only four scalars reach the driver.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from touchline.operators.skew import skew_join, split_hot_keys
from touchline.scratch import ScratchTable, materialize
from touchline.session import get_shuffle_partitions

MIN_LINKS_PER_PARTITION = 100_000

_STATE_COLUMNS = ("diagonal", "solution", "residual", "direction", "direction_product")


def solve(
    equations: DataFrame,
    links: DataFrame,
    max_residual: float,
    max_iterations: int = 1000,
) -> DataFrame:
    """Solve ``diagonal * x[id] - sum(weight * x[other]) = target`` and return ``id, solution``.

    Args:
        equations: ``id, diagonal, target``, one row per unknown.
        links: ``id, other, weight``, each pair in both directions. The matrix must be positive
            definite, which holds when every diagonal entry exceeds the sum of its row's weights.
        max_residual: Convergence tolerance for the absolute residual of each equation.
        max_iterations: Iteration limit. The job fails rather than return an unconverged result.
    """
    weighted_term = (col("weight") * col("correction")).alias("pull")
    with _cached_link_joiner(links) as join_links:
        return _solve_iteratively(
            equations,
            lambda vector_df: join_links(vector_df).select("id", weighted_term),
            lambda metrics: metrics["worst"] <= max_residual,
            max_iterations,
        )


def conjugate_gradients(
    state: ScratchTable,
    iterate: Callable[[DataFrame, float, float], ScratchTable],
    has_converged: Callable[[dict[str, float]], bool],
    max_iterations: int,
) -> ScratchTable:
    """Iterate until the state's metrics satisfy ``has_converged`` and return that state.

    The metrics must include ``norm`` and ``curvature``. ``iterate`` computes the next state from
    the current state's rows, a step size and a momentum.
    """
    # An infinite previous norm makes the momentum zero on the first iteration.
    step, norm = 1.0, math.inf
    for _ in range(max_iterations):
        metrics = state.metrics
        if not state.count or has_converged(metrics):
            return state
        momentum = metrics["norm"] / norm
        norm = metrics["norm"]
        step = norm / (metrics["curvature"] - momentum * norm / step)
        previous = state
        state = iterate(state.rows, step, momentum)
        previous.discard()
    raise ArithmeticError(
        f"No solution within the tolerance after {max_iterations} iterations."
    )


def _solve_iteratively(
    equations: DataFrame,
    multiply_off_diagonal: Callable[[DataFrame], DataFrame],
    has_converged: Callable[[dict[str, float]], bool],
    max_iterations: int,
) -> DataFrame:
    """Run conjugate gradients from a zero initial solution.

    ``multiply_off_diagonal`` multiplies ``other, correction`` by the negated off-diagonal entries.
    """
    zero = lit(0.0)
    initial_state = equations.withColumn(
        "residual", col("target").cast("double")
    ).withColumns({"solution": zero, "direction": zero, "direction_product": zero})
    final_state = conjugate_gradients(
        _precondition_and_multiply(initial_state, multiply_off_diagonal),
        lambda state, step, momentum: _precondition_and_multiply(
            _advance_state(state, step, momentum), multiply_off_diagonal
        ),
        has_converged,
        max_iterations,
    )
    return final_state.rows.select("id", "solution")


@contextmanager
def _cached_link_joiner(links: DataFrame) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins a DataFrame to the links on ``other``, reused across iterations.

    The links are partitioned, sorted and cached once. Hot-key links are not repartitioned.
    """
    regular_links, hot_links = split_hot_keys(materialize(links), ["other"])
    target_partitions = regular_links.count() // MIN_LINKS_PER_PARTITION + 1
    num_partitions = min(target_partitions, get_shuffle_partitions(links.sparkSession))
    regular_links = (
        regular_links.repartition(num_partitions, "other")
        .sortWithinPartitions("other")
        .persist()
    )

    def join_links(vector_df: DataFrame) -> DataFrame:
        joined = regular_links.join(vector_df, "other")
        if hot_links is None:
            return joined
        return joined.unionByName(skew_join(hot_links, vector_df, ["other"], "inner"))

    try:
        yield join_links
    finally:
        regular_links.unpersist()


def _advance_state(state: DataFrame, step: float, momentum: float) -> DataFrame:
    direction = col("correction") + momentum * col("direction")
    direction_product = col("product") + momentum * col("direction_product")
    return state.withColumns(
        {
            "solution": col("solution") + step * direction,
            "residual": col("residual") - step * direction_product,
            "direction": direction,
            "direction_product": direction_product,
        }
    )


def _precondition_and_multiply(
    state: DataFrame, multiply_off_diagonal: Callable[[DataFrame], DataFrame]
) -> ScratchTable:
    """Materialize the state with the scaled residual (``correction``) and its matrix ``product``."""
    scaled_residual = col("residual") / col("diagonal")
    vector_df = state.select(
        col("id").alias("other"), scaled_residual.alias("correction")
    )
    product_df = (
        state.select("id", *_STATE_COLUMNS)
        .unionByName(multiply_off_diagonal(vector_df), allowMissingColumns=True)
        .groupBy("id")
        .agg(
            *(F.max(name).alias(name) for name in _STATE_COLUMNS),
            (F.max("residual") - zeroifnull(F.sum("pull"))).alias("product"),
        )
        .withColumn("correction", scaled_residual)
    )
    return ScratchTable(
        product_df,
        norm=F.sum(col("correction") * col("residual")),
        curvature=F.sum(col("correction") * col("product")),
        worst=F.max(F.abs("residual")),
    )
