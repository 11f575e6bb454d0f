"""Date arithmetic on epoch seconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, when

from rollcall.functions.integers import floor_div

HOUR_S = 3600
DAY_S = 24 * HOUR_S
YEAR_S = 365 * DAY_S

# First second of the year 1 and last second of the year 9999.
EPOCH_SECONDS_RANGE = (-62135596800, 253402300799)


def utc_date(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date, or null outside the years 1 to 9999."""
    epoch_day = when(
        epoch_seconds.between(*EPOCH_SECONDS_RANGE), floor_div(epoch_seconds, DAY_S)
    )
    return date_from_unix_date(epoch_day.cast("int"))


def year_ignoring_leap_days(epoch_seconds: Column) -> Column:
    """Return the year using 365-day years since 1970; it rolls over a day earlier per leap year."""
    return (floor_div(epoch_seconds, YEAR_S) + 1970).cast("int")
