"""Column expressions for seasons and weeks. A season runs from 1 July to 30 June."""

from pyspark.sql import Column
from pyspark.sql.functions import date_sub, month, substring, weekday, when, year

SEASON_FIRST_MONTH = 7


def label_start_year(season: Column) -> Column:
    """Extract the start year from a season label, e.g. 2015 from ``2015/2016``.

    The result is null unless the label is two consecutive four-digit years in exactly this format.
    """
    start_year, end_year = (substring(season, pos, 4).try_cast("int") for pos in (1, 6))
    return when(
        season.rlike(r"\A\d{4}/\d{4}\z") & (end_year == start_year + 1), start_year
    )


def season_start_year(timestamp: Column) -> Column:
    """Return the start year of the season containing ``timestamp``."""
    return year(timestamp) - (month(timestamp) < SEASON_FIRST_MONTH).cast("int")


def week_start(timestamp: Column) -> Column:
    """Truncate to Monday 00:00 without ``date_trunc``, which depends on the session time zone."""
    day = timestamp.cast("date")
    return date_sub(day, weekday(day)).cast("timestamp_ntz")
