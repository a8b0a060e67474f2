"""Sample variance and standard deviation of integers, computed from exact sums.

``stddev_samp`` accumulates in floating point, so its rounding depends on row order and equal
variances may not compare equal. Integer sums are deterministic under any partitioning or batching.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, count, sqrt, struct, when

_EXACT_DECIMAL_TYPE = "decimal(38, 0)"

# Distinct fractions with denominators below 10^24 (samples of up to 10^12 values) differ within 48
# decimal places. Long division computes 12 places per step to stay within 38-digit precision.
_PLACES_PER_STEP = 12
_DIVISION_STEPS = 4


def moments(values: Column) -> Column:
    """Aggregate an integer column into a struct of its count, sum and sum of squares."""
    decimal_values = values.cast("decimal(19, 0)")
    return struct(
        count(values).alias("n"),
        F.sum(decimal_values).alias("total"),
        F.sum(decimal_values * decimal_values).alias("squares"),
    )


def _variance_fraction(stats: Column) -> tuple[Column, Column]:
    n = stats["n"].cast(_EXACT_DECIMAL_TYPE)
    numerator = n * stats["squares"] - stats["total"] * stats["total"]
    return numerator, when(n > 1, n * (n - 1))


def sample_stddev(stats: Column) -> Column:
    """Compute the sample standard deviation from a ``moments`` struct.

    The result is null for fewer than two values and exactly 0 if all values are equal.
    """
    numerator, denominator = _variance_fraction(stats)
    return sqrt(numerator.cast("double") / denominator.cast("double"))


def variance_sort_key(stats: Column) -> Column:
    """Build a sort key from ``moments`` that ties if and only if variances are exactly equal."""
    remainder, denominator = _variance_fraction(stats)
    digits = []
    for step in range(_DIVISION_STEPS + 1):
        digits.append(
            call_function("div", remainder, denominator).alias(f"digits_{step}")
        )
        remainder = remainder % denominator * 10**_PLACES_PER_STEP
    return struct(*digits)
