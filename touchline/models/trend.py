"""Least-squares trend line fitting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    covar_pop,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from touchline.scratch import ScratchTable


def with_trend_line(df: DataFrame, x: str, y: str) -> DataFrame:
    """Add ``fitted_<y>`` and the trend line's ``slope``, ``intercept`` and ``correlation``.

    All four are null if ``x`` is constant; the correlation is also null if ``y`` is constant.
    """

    def variance_or_null(name: str) -> Column:
        return when(F.min(name) < F.max(name), var_pop(name))

    slope = try_divide(covar_pop(x, y), variance_or_null(x))
    scratch_table = ScratchTable(
        df,
        slope=slope,
        intercept=avg(y) - slope * avg(x),
        correlation=try_divide(
            covar_pop(x, y), sqrt(variance_or_null(x) * variance_or_null(y))
        ),
    )
    fit_stats = {
        name: lit(scratch_table.metrics[name]).cast("double")
        for name in ("slope", "intercept", "correlation")
    }
    fitted = fit_stats["intercept"] + fit_stats["slope"] * col(x)
    return scratch_table.rows.withColumns({f"fitted_{y}": fitted, **fit_stats})
