"""UTC date and time arithmetic on epoch seconds.

These functions use integer arithmetic, so results do not depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    trunc,
    weekday,
)

MINUTE = 60
HOUR = 3_600
DAY = 86_400
WEEK = 7 * DAY

EPOCH_DAY = dt.date(1970, 1, 1)
END_OF_YEAR_9999 = 253_402_300_800


def fits_64_bits(ts: Column) -> Column:
    """Return whether the integer part of ``ts`` fits in a bigint; false for NaN and infinities."""
    return (ts >= -(2.0**63)) & (ts < 2.0**63)


def is_in_date_range(ts: Column) -> Column:
    """Return whether ``ts`` is in the years 1970 to 9999, the supported range for deriving dates and hours."""
    return (ts >= 0) & (ts < END_OF_YEAR_9999)


def time_bucket_index(second: Column | str, width: int) -> Column:
    """Return the number of complete ``width``-second buckets between the epoch and ``second``."""
    return call_function("div", second, lit(width))


def time_bucket_start(second: Column | str, width: int) -> Column:
    """Round an epoch second in the supported date range down to the start of its ``width``-second bucket."""
    return time_bucket_index(second, width) * width


def to_utc_date(second: Column | str) -> Column:
    """Return the UTC date for an epoch second in the supported date range."""
    return date_from_unix_date(time_bucket_index(second, DAY).try_cast("int"))


def to_utc_month(second: Column | str) -> Column:
    """Return the first day of the UTC month for an epoch second in the supported date range."""
    return trunc(to_utc_date(second), "month")


def hour_of_day(second: Column | str) -> Column:
    """Return the UTC hour (0 to 23) for an epoch second in the supported date range."""
    return (time_bucket_index(second, HOUR) % 24).cast("int")


def is_weekend(day: Column | str) -> Column:
    """Return whether ``day`` is a Saturday or a Sunday."""
    return weekday(day) >= 5


def midnight(day: dt.date) -> int:
    """Return the epoch second at the start of a UTC day."""
    return (day - EPOCH_DAY).days * DAY


def date_of(second: int) -> dt.date:
    """Convert an epoch second to a Python date in UTC, capped at 9999-12-31."""
    return EPOCH_DAY + dt.timedelta(days=int(min(second, END_OF_YEAR_9999 - 1) / DAY))
