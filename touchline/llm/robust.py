"""Minimum covariance determinant (MCD) estimation for any number of groups, in pure Spark SQL.

The MCD is the mean and covariance of the fixed-size subset of points whose covariance has the
smallest determinant. A concentration step (C-step) refits on the points nearest to the current
estimate, which cannot increase the determinant (Rousseeuw and Van Driessen, 1999). C-steps run from
two deterministic initial estimates: the classical estimate and a sphere around the medians. The
result with the lower determinant is selected and refitted on all its inliers.

Each step is one aggregation over all groups and does not sort the points: moments are summed per
narrow distance bin (``shell``), and bins are included by increasing distance, the last with a
fractional weight. Coordinates are integers, so the sums are order-independent. Matrices are stored
as flat arrays.

Count-based coordinates are discrete, and most points may share a value in one dimension, giving it
zero variance. A point can therefore specify its ``grain``, the step size in each dimension. The
mean squared step size is added to each variance, as if the points were jittered.
"""

import math
from itertools import combinations_with_replacement, product
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    expr,
    floor,
    inline,
    least,
    lit,
    log,
    log2,
    median,
    min_by,
    posexplode,
    struct,
    transform,
    when,
)

from touchline.llm.frames import let, materialize
from touchline.operators.skew import skew_join
from touchline.operators.unions import union_all
from touchline.scratch import ScratchTable

_BINS_PER_DOUBLING = 16
_ESTIMATES_PER_FILE = 10_000
_REFIT_COVERAGE = 0.975
_POINTS_PER_AXIS = 3


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the squared distance containing ``probability`` of a multivariate normal's mass."""
    low = 0.0
    high = (math.sqrt(dof) + abs(NormalDist().inv_cdf(probability)) + 2) ** 2
    while high - low > 1e-9:
        middle = (low + high) / 2
        is_below = _chi_square_cdf(middle, dof) < probability
        low, high = (middle, high) if is_below else (low, middle)
    return high


def _chi_square_cdf(x: float, dof: int) -> float:
    exponents = (dof / 2 + k for k in range(int(x) + 50))
    return sum(
        math.exp(a * math.log(x / 2) - x / 2 - math.lgamma(a + 1)) for a in exponents
    )


def squared_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``point`` from ``centre`` under ``precision``."""
    deltas = [f"(point[{i}] - centre[{i}])" for i in range(dimensions)]
    terms = (
        f"{1 if i == j else 2} * precision[{i * dimensions + j}] * {deltas[i]} * {deltas[j]}"
        for i, j in combinations_with_replacement(range(dimensions), 2)
    )
    return expr(" + ".join(terms))


def fit_mcd(
    points: DataFrame,
    dimensions: int,
    min_spread: float,
    support: float = 0.5,
    tolerance: float = 0.05,
    refit: bool = True,
) -> DataFrame:
    """Return each group's MCD: ``group``, ``size``, ``centre``, ``covariance`` and ``precision``.

    ``points`` has columns ``group``, ``point`` and optionally ``grain``. ``min_spread`` squared is
    added to every variance to keep the covariance invertible. An estimate has converged when a step
    reduces its log-determinant by less than ``tolerance``; the determinant is bounded below, so
    convergence is guaranteed. If ``refit`` is false, the estimate uses only the selected subset.
    """
    estimator = _McdEstimator(points, dimensions, min_spread)
    initial = materialize(estimator.starts())

    def materialize_estimates(df: DataFrame) -> ScratchTable:
        # Coalescing would make the write task compute every partition of the step serially.
        return materialize(
            df.repartition(initial.count // _ESTIMATES_PER_FILE + 1), gain=F.max("gain")
        )

    with initial as initial_estimates:
        estimates = materialize_estimates(
            estimator.nearest_share(initial_estimates, support)
        )
    while (estimates.metrics["gain"] or 0) >= tolerance:
        with estimates as previous:
            is_improving = col("gain") >= tolerance
            refitted = estimator.nearest_share(previous.where(is_improving), support)
            estimates = materialize_estimates(
                union_all(refitted, previous.where(~is_improving))
            )

    with estimates as converged:
        best = converged.groupBy("group").agg(
            min_by(struct("*"), struct("log_determinant", "start")).alias("best")
        )
        best = best.select("best.*")
        final = materialize_estimates(
            estimator.within_coverage(best) if refit else best
        )
        return final.rows.select("group", "size", "centre", "covariance", "precision")


def shrink_estimates(
    estimates: Column, dimensions: int, half_weight_size: float
) -> Column:
    """Combine nested groups' ``estimates``, outermost first, into ``centre`` and ``precision``.

    Each group's estimate is shrunk towards that of its parent groups. Its weight grows smoothly
    with its size, from near zero where the MCD is not robust to any outlier, through 0.5 at
    ``half_weight_size``. The root group has no parent, so its covariance is instead inflated by a
    factor that decreases with its size.
    """

    def make_state(centre: Column, covariance: Column) -> Column:
        return struct(centre.alias("centre"), covariance.alias("covariance"))

    def blend(parent: Column, child: Column) -> Column:
        weight = 1 / (1 + (half_weight_size / child["size"]) ** 2)

        def centre_delta(axis: Column) -> Column:
            return child["centre"][axis] - parent["centre"][axis]

        def blend_covariance(value: Column, index: Column) -> Column:
            between_group = (
                weight
                * centre_delta((index / dimensions).cast("int"))
                * centre_delta(index % dimensions)
            )
            return weight * value + (1 - weight) * (
                parent["covariance"][index] + between_group
            )

        centre = transform(
            parent["centre"], lambda value, axis: value + weight * centre_delta(axis)
        )
        return make_state(centre, transform(child["covariance"], blend_covariance))

    def invert_covariance(estimate: Column) -> Column:
        precision = _invert(estimate["covariance"], dimensions)["precision"]
        return struct(estimate["centre"].alias("centre"), precision.alias("precision"))

    root = estimates[0]
    descendants = F.slice(estimates, 2, F.size(estimates))
    inflation = (1 + _POINTS_PER_AXIS * dimensions / root["size"]) ** 2
    initial = make_state(
        root["centre"], transform(root["covariance"], lambda value: value * inflation)
    )
    return aggregate(descendants, initial, blend, invert_covariance)


class _McdEstimator:
    """Computes initial and refitted MCD estimates, one row per ``group`` and ``start``."""

    def __init__(self, points: DataFrame, dimensions: int, min_spread: float):
        self._points = points
        self._dimensions = dimensions
        self._ridge = float(min_spread) ** 2
        axes = range(dimensions)
        self._sums = {"n": "1D"} | {f"s{i}": f"double(point[{i}])" for i in axes}
        for i, j in combinations_with_replacement(axes, 2):
            self._sums[f"s{i}_{j}"] = f"double(point[{i}]) * point[{j}]"
            if i == j and "grain" in points.columns:
                self._sums[f"s{i}_{i}"] += f" + double(grain[{i}]) * grain[{i}]"

    def starts(self) -> DataFrame:
        axes = range(self._dimensions)
        medians = array(*(median(col("point")[i]) for i in axes)).alias("medians")
        classical = self._estimate(
            self._points.groupBy("group").agg(*self._moments(), medians), 1
        )
        spherical_precision = lit(
            [(i == j) / self._ridge for i, j in product(axes, axes)]
        )
        candidates = array(
            struct("centre", "precision"),
            struct(
                col("medians").alias("centre"), spherical_precision.alias("precision")
            ),
        )
        initial_estimates = classical.select(
            "group", posexplode(candidates).alias("start", "estimate")
        )
        initial_log_det = lit(math.inf).alias("log_determinant")
        return initial_estimates.select("group", "start", "estimate.*", initial_log_det)

    def nearest_share(self, estimates: DataFrame, support: float) -> DataFrame:
        support_size = least("size", ceil(col("size") * support + self._dimensions / 2))
        return self._refit(
            estimates, (support_size - col("nearer")) / col("n"), support
        )

    def within_coverage(self, estimates: DataFrame) -> DataFrame:
        cutoff = lit(chi_square_quantile(_REFIT_COVERAGE, self._dimensions))
        is_inlier = (col("shell") <= _distance_bin(cutoff)) | (col("nearer") == 0)
        return self._refit(estimates, is_inlier.cast("double"), _REFIT_COVERAGE)

    def _moments(self) -> list[Column]:
        return [expr(f"sum({term})").alias(name) for name, term in self._sums.items()]

    def _refit(
        self, estimates: DataFrame, weight: Column, fraction: float
    ) -> DataFrame:
        """Refit on distance bins scaled by ``weight``, covering about ``fraction`` of points."""
        window = Window.partitionBy("group", "start")
        previous_log_det = col("log_determinant").alias("previous")
        distance_bin = _distance_bin(squared_distance(self._dimensions)).alias("shell")
        moments = (
            skew_join(self._points, estimates, ["group"], "inner")
            .groupBy("group", "start", previous_log_det, distance_bin)
            .agg(*self._moments())
            .withColumn("size", F.sum("n").over(window).cast("long"))
            .withColumn("nearer", F.sum("n").over(window.orderBy("shell")) - col("n"))
            .withColumn("weight", least(weight, lit(1.0)))
            .where("weight > 0")
            .groupBy("group", "start", "previous", "size")
            .agg(*(expr(f"sum(weight * {name})").alias(name) for name in self._sums))
        )
        # Apply a consistency correction, since a truncated normal sample underestimates covariance.
        cutoff = chi_square_quantile(fraction, self._dimensions)
        estimates = self._estimate(
            moments, fraction / _chi_square_cdf(cutoff, self._dimensions + 2)
        )
        gain = (col("previous") - col("log_determinant")).alias("gain")
        columns = (
            "group",
            "start",
            "size",
            "centre",
            "covariance",
            "precision",
            "log_determinant",
        )
        return estimates.select(*columns, gain)

    def _estimate(self, moments: DataFrame, correction: float) -> DataFrame:
        axes = range(self._dimensions)
        covariance = ", ".join(
            f"{correction}D * (s{min(i, j)}_{max(i, j)} / n - s{i} / n * s{j} / n)"
            f" + {self._ridge * (i == j)}D"
            for i, j in product(axes, axes)
        )
        return moments.withColumn("covariance", expr(f"array({covariance})")).select(
            "*",
            array(*(col(f"s{i}") / col("n") for i in axes)).alias("centre"),
            inline(array(_invert(col("covariance"), self._dimensions))),
        )


def _distance_bin(distance: Column) -> Column:
    return floor(log2(distance + 1) * _BINS_PER_DOUBLING)


def _invert(matrix: Column, size: int) -> Column:
    """Return ``precision`` and ``log_determinant`` of a positive definite matrix (Gauss-Jordan)."""

    def make_state(entries: Column, log_determinant: Column) -> Column:
        return struct(
            entries.alias("precision"), log_determinant.alias("log_determinant")
        )

    def apply_pivot(acc: Column, k: Column) -> Column:
        entries = acc["precision"]
        pivot = entries[k * size + k]

        def eliminate(value: Column, row: Column, column: Column) -> Column:
            scaled = when(column == k, 1).otherwise(entries[k * size + column]) / pivot
            reduced = (
                when(column == k, 0).otherwise(value) - entries[row * size + k] * scaled
            )
            return when(row == k, scaled).otherwise(reduced)

        def update_entry(value: Column, index: Column) -> Column:
            return let(
                (index / size).cast("int"),
                lambda row: eliminate(value, row, index % size),
            )

        return make_state(
            transform(entries, update_entry), acc["log_determinant"] + log(pivot)
        )

    return aggregate(lit(list(range(size))), make_state(matrix, lit(0.0)), apply_pivot)
